"""Structured Streaming jobs over arriving N-Quads lines and TriG documents.

Every job keeps its progress in checkpoint folders next to its output, so
stopping and restarting it at any point gives the same final rows:

* append-only outputs use the file sink, whose commit log makes them
  exactly-once;
* running aggregates use a stateful aggregation in ``update`` mode; each
  micro-batch writes the changed rows to a folder of its own, and
  readers keep the row of the latest batch per key.  A batch replayed
  after a failure writes identical rows, so reading stays exact.  Every so
  many batches their latest rows are written as one summary, so readers
  never look at more than a summary and the batches after it.

No watermark is set: late files count like any other, so state is kept per
key for the life of the query (one row per subject and context, or per
file), which the RocksDB state store provider holds off-heap at scale.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from kgcube.functions.terms import long_total, strict_long, whole_sum
from kgcube.schema import LINE_SCHEMA, QUAD_SCHEMA, TRIG_SCHEMA
from kgcube.sources import export, nquads, trig, versions
from kgcube.sources.store import path_exists

LINE_KEYS = ["file", "line_no", "arrived"]
PARSED_LINE_SCHEMA = StructType([LINE_SCHEMA["file"], LINE_SCHEMA["line_no"], LINE_SCHEMA["arrived"], *QUAD_SCHEMA.fields])
QUARANTINE_SCHEMA = StructType([LINE_SCHEMA["file"], LINE_SCHEMA["line_no"], LINE_SCHEMA["arrived"], LINE_SCHEMA["line"]])
SUM_UPDATES_SCHEMA = StructType([
    StructField("s", StringType()), StructField("g", StringType()), StructField("total", DecimalType(30, 0)),
    StructField("n", LongType()), StructField("batch", LongType()),
])
DAY_UPDATES_SCHEMA = StructType([
    StructField("day", DateType()), StructField("file", StringType()), StructField("n_valid", LongType()),
    StructField("n_malformed", LongType()), StructField("batch", LongType()),
])
WINGSPAN = "http://onto.example.org/airfield#wingspan"
#: A running aggregate writes a summary after this many batches.
BATCHES_PER_SUMMARY = 50


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is, a single file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(file, line_no, line, arrived)`` rows from Parquet files arriving anywhere under ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def read_trig_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(doc_id, path, body, arrived)`` rows from Parquet files arriving anywhere under ``path``."""
    reader = spark.readStream.schema(TRIG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _file_sink(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
               partition_by: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


def _latest_batch_sink(df: DataFrame, out: str, keys: list[str], schema: StructType, batches_per_summary: int,
                       trigger: dict | None = None) -> StreamingQuery:
    made: list[str] = []
    outdated: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out}/updates/batch={batch_id}"
        if not path_exists(spark, folder):
            made.append(folder)
        batch.write.mode("append").parquet(folder)
        if (batch_id + 1) % batches_per_summary == 0:
            summary = summarize_updates(spark, out, keys, schema, batch_id)
            # Folders of earlier runs stay, and so does what readers of the summary before this one may be reading.
            for path in outdated:
                versions.remove(spark, path)
            outdated[:], made[:] = made, [summary]

    writer = df.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/updates").foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def summarize_updates(spark: SparkSession, out: str, keys: list[str], schema: StructType, through: int) -> str:
    """Write the latest rows of all batches up to ``through`` to one folder, which readers then use in their place."""
    version, _ = versions.latest(spark, out)
    folder = f"{out}/summaries/{uuid.uuid4().hex}"
    rows = latest_rows(update_log(spark, out, schema), keys)
    rows.withColumn("batch", F.lit(through).cast("bigint")).write.parquet(folder)
    versions.commit(spark, out, version, {"summary": folder, "through": through})
    return folder


def update_log(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows of the last summary and of every batch after it."""
    log, (_, last) = spark.createDataFrame([], schema), versions.latest(spark, out)
    if path_exists(spark, f"{out}/updates"):
        updates = spark.read.schema(schema).parquet(f"{out}/updates")
        log = updates.filter(F.col("batch") > F.lit(last.get("through", -1))).select(*schema.names)
    return log.union(spark.read.schema(schema).parquet(last["summary"])) if last else log


def latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest micro-batch for each key of an update log.

    An aggregate (``max_by`` on the batch id) rather than a window, so rows
    of a frequently updated key are reduced on the map side.  A replayed
    batch wrote identical rows, so ties on the batch id are harmless.
    """
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ----------------------------------------------------------- N-Quads ingest
def start_nquads_ingest(lines: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append parsed quads to ``<out>/parsed/part=quads`` and malformed lines to ``part=quarantine``, in one pass."""
    parsed = nquads.split_lines(nquads.classify_lines(lines), LINE_KEYS)
    return [_file_sink(parsed, f"{out}/parsed", f"{out}/_checkpoints/parsed", trigger=trigger, partition_by="part")]


def _parsed_part(spark: SparkSession, out: str, part: str) -> DataFrame:
    schema = StructType([*PARSED_LINE_SCHEMA.fields, LINE_SCHEMA["line"], StructField("part", StringType())])
    return spark.read.schema(schema).parquet(f"{out}/parsed").filter(F.col("part") == F.lit(part))


def nquads_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return _parsed_part(spark, out, "quads").select(*PARSED_LINE_SCHEMA.names)


def nquads_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _parsed_part(spark, out, "quarantine").select(*QUARANTINE_SCHEMA.names)


# ------------------------------------------------------------- wingspan sum
def start_wingspan_sum(lines: DataFrame, out: str, predicate: str = WINGSPAN, trigger: dict | None = None,
                       batches_per_summary: int = BATCHES_PER_SUMMARY) -> StreamingQuery:
    """A running SUM and COUNT of ``predicate`` values per subject and context.

    Totals are kept as decimals; whether one fits 64 bits shows when the result is read.
    """
    quads = nquads.parse_lines(lines)
    inputs = quads.filter(F.col("p") == F.lit(predicate))
    v = strict_long(F.col("o"), what=f"value of {predicate}")
    sums = inputs.groupBy("s", "g").agg(whole_sum(v).alias("total"), F.count(F.lit(1)).alias("n"))
    return _latest_batch_sink(sums, out, ["s", "g"], SUM_UPDATES_SCHEMA, batches_per_summary, trigger)


def wingspan_sum_result(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_rows(update_log(spark, out, SUM_UPDATES_SCHEMA), ["s", "g"])
    return latest.select("s", "g", long_total(F.col("total"), "running total").alias("total"), "n")


# --------------------------------------------------------- daily feed counts
ISSUE_DAY = r"incoming/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def start_daily_counts(lines: DataFrame, out: str, trigger: dict | None = None,
                       batches_per_summary: int = BATCHES_PER_SUMMARY) -> StreamingQuery:
    """Running counts of valid and malformed lines per issue day and file; a path without a valid day counts under null."""
    classified = nquads.classify_lines(lines).filter(F.col("_status") != F.lit("skip"))
    day = F.try_to_date(F.regexp_extract(F.col("file"), ISSUE_DAY, 1), "yyyy/MM/dd")
    counts = classified.withColumn("day", day).groupBy("day", "file").agg(
        F.count_if(F.col("_status") == F.lit("ok")).alias("n_valid"),
        F.count_if(F.col("_status") == F.lit("bad")).alias("n_malformed"),
    )
    return _latest_batch_sink(counts, out, ["day", "file"], DAY_UPDATES_SCHEMA, batches_per_summary, trigger)


def daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    per_file = latest_rows(update_log(spark, out, DAY_UPDATES_SCHEMA), ["day", "file"])
    return per_file.groupBy("day").agg(
        F.sum("n_valid").cast("bigint").alias("n_valid"),
        F.sum("n_malformed").cast("bigint").alias("n_malformed"),
        F.count(F.lit(1)).alias("n_files"),
    )


# ------------------------------------------------------------ TriG convert
def start_trig_convert(docs: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """N-Quads lines of arriving TriG documents, each distinct quad once, and the documents that do not parse.

    Each document is parsed once: lines go to ``<out>/converted/part=nquads``, failures as JSON to ``part=quarantine``.
    """
    parsed = trig.parse_documents(docs)
    rows = export.nquads_lines(parsed, "ok", "doc_id", "error").select(
        F.when(F.col("ok"), F.col("line")).otherwise(F.to_json(F.struct("doc_id", "error"))).alias("value"),
        F.when(F.col("ok"), F.lit("nquads")).otherwise(F.lit("quarantine")).alias("part"))
    rows = rows.withColumn("_key", F.sha2(F.concat("part", "value"), 256)).dropDuplicates(["_key"]).drop("_key")
    return _file_sink(rows, f"{out}/converted", f"{out}/_checkpoints/converted", fmt="text", trigger=trigger, partition_by="part")


def _converted(spark: SparkSession, out: str, part: str) -> DataFrame:
    return spark.read.schema("value string, part string").text(f"{out}/converted").filter(F.col("part") == F.lit(part))


def trig_convert_result(spark: SparkSession, out: str) -> DataFrame:
    return _converted(spark, out, "nquads").select(F.col("value").alias("line"))


def trig_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, error`` of the documents that did not parse."""
    return _converted(spark, out, "quarantine").select(F.from_json("value", "doc_id bigint, error string").alias("r")).select("r.*")


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def output_exists(spark: SparkSession, out: str) -> bool:
    return path_exists(spark, out)
