"""One saved graph that follows a feed of N-Quads files.

A delivery is all lines of one file that arrived together.  Each refresh writes
the new deliveries as one segment and leaves earlier segments as they are, so its
cost follows the size of what arrived, not that of the graph.  For each file only the
newest delivery counts; readers look it up in a small table of deliveries.

Vertices are kept as counts of their uses.  A refresh adds the uses of the new
lines and takes off those of the lines they replace, so a vertex goes with its last use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.functions.literals import canonical_literals
from kgcube.graph import QuadGraph
from kgcube.operators import vertices as vx
from kgcube.schema import EDGE_COLUMNS, QUAD_COLUMNS
from kgcube.sources import nquads, versions

DELIVERY = ["file", "arrived"]
LINE_KEYS = ["file", "line_no", "arrived"]
FILES = "file string, arrived timestamp_ntz, segment string"
USES = "value string, resources long, literals long, segment string"
LINES = ("file string, line_no long, arrived timestamp_ntz, line string, s string, p string, o string, g string, "
         "o_kind string, datatype string, lang string, segment string, part string")
#: A refresh that finds this many segments writes one new segment in place of all.
MOST_SEGMENTS = 16


def _read(spark: SparkSession, root: str, table: str, schema: str, segments: list[str]) -> DataFrame:
    """The rows of the committed segments; the filter leaves out all other folders."""
    if not segments:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}").filter(F.col("segment").isin(segments))


def _segments(spark: SparkSession, root: str) -> list[str]:
    return versions.latest(spark, root)[1].get("segments", [])


def _deliveries(spark: SparkSession, root: str, segments: list[str]) -> DataFrame:
    """``file, arrived``: the delivery that counts for each file."""
    return _read(spark, root, "files", FILES, segments).groupBy("file").agg(F.max("arrived").alias("arrived"))


def _current_lines(spark: SparkSession, root: str, segments: list[str], part: str) -> DataFrame:
    lines = _read(spark, root, "lines", LINES, segments).filter(F.col("part") == F.lit(part))
    return lines.join(_deliveries(spark, root, segments), DELIVERY, "left_semi")


def _uses(quads: DataFrame, sign: int) -> DataFrame:
    """How often each text is used as a resource and as a literal vertex."""
    uses = vx.vertex_uses(vx.graph_edges(quads), vx.type_assertions(quads))
    return uses.groupBy("value").agg((F.count_if("_res") * sign).alias("resources"), (F.count_if(~F.col("_res")) * sign).alias("literals"))


def _summed(uses: DataFrame) -> DataFrame:
    total = uses.groupBy("value").agg(F.sum("resources").alias("resources"), F.sum("literals").alias("literals"))
    return total.filter((F.col("resources") != 0) | (F.col("literals") != 0))


def refresh(lines: DataFrame, root: str) -> int:
    """Apply deliveries (``file, line_no, line, arrived``) to the graph saved under ``root``; returns its version.

    A file's newest delivery replaces all that its earlier ones brought.  Deliveries that are
    not newer than the stored ones change nothing, so they can come in any order, in any groups and more than
    once; each must come whole.  A refresh that stops halfway leaves the graph as it was, and of two
    refreshes at the same time one fails.
    """
    spark = lines.sparkSession
    version, state = versions.latest(spark, root)
    segments, segment = state.get("segments", []), uuid.uuid4().hex
    folder = lambda table: f"{root}/{table}/segment={segment}"

    stored = _deliveries(spark, root, segments).withColumnRenamed("arrived", "stored")
    arrived = lines.groupBy("file").agg(F.max("arrived").alias("arrived")).join(stored, "file", "left")
    arrived.filter(F.col("stored").isNull() | (F.col("arrived") > F.col("stored"))).select(*DELIVERY).write.parquet(folder("files"))
    newer = spark.read.parquet(folder("files"))
    if newer.isEmpty():
        return version

    parsed = nquads.split_lines(nquads.classify_lines(lines.join(newer, DELIVERY, "left_semi")), LINE_KEYS)
    canonical_literals(parsed).write.partitionBy("part").parquet(folder("lines"))
    added = _read(spark, root, "lines", LINES, [segment]).filter("part = 'quads'")
    replaced = _current_lines(spark, root, segments, "quads").join(newer, "file", "left_semi")
    _summed(_uses(added, 1).union(_uses(replaced, -1))).write.parquet(folder("uses"))
    version = versions.commit(spark, root, version, {"segments": [*segments, segment]})
    return compact(spark, root) if len(segments) + 1 >= MOST_SEGMENTS else version


def compact(spark: SparkSession, root: str) -> int:
    """Write what counts of all segments as a single one; the graph stays the same.

    Folders of earlier segments are no longer read, and may be removed once no job reads an older version.
    """
    version, state = versions.latest(spark, root)
    segments, segment = state["segments"], uuid.uuid4().hex
    folder = lambda table: f"{root}/{table}/segment={segment}"
    _deliveries(spark, root, segments).write.parquet(folder("files"))
    _summed(_read(spark, root, "uses", USES, segments)).write.parquet(folder("uses"))
    lines = _read(spark, root, "lines", LINES, segments).join(_deliveries(spark, root, segments), DELIVERY, "left_semi")
    lines.drop("segment").write.partitionBy("part").parquet(folder("lines"))
    return versions.commit(spark, root, version, {"segments": [segment]})


def current_edges(spark: SparkSession, root: str) -> DataFrame:
    """The graph's edges with the ``file`` and ``line_no`` that each comes from."""
    quads = _current_lines(spark, root, _segments(spark, root), "quads")
    return quads.filter(~vx.is_type_quad()).select("file", "line_no", *EDGE_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file, line_no, arrived, line`` of the malformed lines in the deliveries that count."""
    return _current_lines(spark, root, _segments(spark, root), "quarantine").select(*LINE_KEYS, "line")


def load(spark: SparkSession, root: str) -> QuadGraph:
    """The graph as of the last refresh: its edges, type assertions and vertices."""
    segments = _segments(spark, root)
    quads = _current_lines(spark, root, segments, "quads").select(*QUAD_COLUMNS)
    uses = _summed(_read(spark, root, "uses", USES, segments)).select("value", (F.col("resources") > 0).alias("_res"))
    return QuadGraph(vx.graph_edges(quads), vx.type_assertions(quads), [uses])
