"""Ingest, export and storage jobs.

* N-Quads lines (``nq_lines``: file, line number, line, arrival time) are
  parsed into quads; malformed lines go to a quarantine table.
* A graph is saved as Parquet (edges, types, vertices) and read back.
* Snapshots are saved under ``<label>_<run_id>`` and never overwritten.
* Quad tables are exported as N-Quads text.

Outputs go to fresh folders under the session's shared checkpoint folder
(``spark.checkpoint.dir``); each job returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.functions.literals import canonical_literals
from kgcube.graph import QuadGraph
from kgcube.operators.compare import graph_profile, statement_changes
from kgcube.plans import airfield
from kgcube.plans.workspace import new_run_dir, new_run_id, read_table, shared_dir, spread_documents
from kgcube.schema import EDGE_COLUMNS, QUAD_COLUMNS, SPOG
from kgcube.sources import export, feed_graph, nquads, store, trig
from kgcube.sources.tables import write_table

LINE_KEYS = ["file", "line_no", "arrived"]


def normalize_literals(quads: DataFrame) -> DataFrame:
    """Quads with literal objects in canonical value form; other columns unchanged."""
    return canonical_literals(quads)


def parse_with_quarantine(lines: DataFrame, out: str, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse lines in one pass into ``<out>/part=quads`` and ``<out>/part=quarantine``; returns both.

    ``keys`` are the columns that identify a line (by default file, line
    number and arrival time); they are kept on quads and quarantined lines.
    Both outputs come from a single write partitioned by ``part``, so the
    input is read and parsed once and nothing is cached.
    """
    keys = LINE_KEYS if keys is None else keys
    staged = nquads.split_lines(nquads.classify_lines(lines), keys)
    staged.write.mode("errorifexists").partitionBy("part").parquet(out)
    stored = lines.sparkSession.read.schema(staged.schema).parquet(out)
    quads = stored.filter(F.col("part") == F.lit("quads")).select(*keys, *QUAD_COLUMNS)
    quarantine = stored.filter(F.col("part") == F.lit("quarantine")).select(*keys, "line")
    return quads, quarantine


def nquads_read(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered N-Quads lines parsed into quads, malformed lines quarantined."""
    lines = read_table(spark, tables, "nq_lines")
    quads, _ = parse_with_quarantine(lines, new_run_dir(spark, "nquads-read"))
    return quads


def nquads_line_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine report: delivered lines that are not valid statements."""
    lines = read_table(spark, tables, "nq_lines")
    return nquads.malformed_lines(lines, keep=["file", "line_no", "arrived", "line"])


def literal_values(spark: SparkSession, tables: str) -> DataFrame:
    """The quad table with literal values in canonical form."""
    return normalize_literals(airfield.quads_of(spark, tables))


def nquads_export(spark: SparkSession, tables: str) -> DataFrame:
    """The quad table written as N-Quads text files; returns the lines read back."""
    out = new_run_dir(spark, "nquads-export")
    export.write_lines(export.nquads_lines(airfield.quads_of(spark, tables)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def graph_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Save the graph's edges and vertices and load them back; returns the reloaded edges."""
    out = new_run_dir(spark, "graph")
    store.save_graph(airfield.graph_of(spark, tables), out)
    return store.load_graph(spark, out).edges


def snapshot_root(spark: SparkSession) -> str:
    """The one folder that holds every snapshot."""
    return f"{shared_dir(spark)}/snapshots"


def graph_snapshot(spark: SparkSession, tables: str, label: str = "notices", run_id: str | None = None) -> DataFrame:
    """Save the graph as the snapshot ``<label>_<run_id>``; returns its edges read back.

    All snapshots share one folder, so a second call with the same label and run id fails.
    """
    path = store.save_snapshot(airfield.graph_of(spark, tables), snapshot_root(spark), label, run_id or new_run_id())
    return store.load_graph(spark, path).edges


def ingest_lines(lines: DataFrame, out: str, keys: list[str] | None = None) -> QuadGraph:
    """Parse, quarantine, normalize and save a graph under ``out``; returns the saved graph."""
    if store.path_exists(lines.sparkSession, out):
        raise FileExistsError(f"ingest output already exists: {out}")
    quads, _ = parse_with_quarantine(lines, f"{out}/parsed", keys)
    graph = QuadGraph.from_quads(normalize_literals(quads.select(*QUAD_COLUMNS)))
    store.save_graph(graph, f"{out}/graph")
    return store.load_graph(lines.sparkSession, f"{out}/graph")


def ingest_nquads_files(spark: SparkSession, path: str, out: str) -> QuadGraph:
    """N-Quads text files under ``path`` ingested into a graph saved under ``out``.

    Large files are split across tasks; malformed lines are quarantined
    with their file name under ``<out>/parsed/part=quarantine``.
    """
    return ingest_lines(nquads.read_nquads_text(spark, path), out, keys=["file"])


def ingest_nquads_graph(spark: SparkSession, tables: str) -> DataFrame:
    """N-Quads lines ingested into a saved graph; returns its edges."""
    lines = read_table(spark, tables, "nq_lines")
    return ingest_lines(lines, new_run_dir(spark, "ingest")).edges


def feed_graph_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """A saved graph kept current with a feed; returns its edges with the file and line of each.

    The earliest deliveries build the graph, and a refresh then applies all the others.
    """
    lines, root = read_table(spark, tables, "nq_lines"), new_run_dir(spark, "feed-graph")
    earliest = lines.agg(F.min("arrived").alias("arrived"))
    feed_graph.refresh(lines.join(earliest, "arrived", "left_semi"), root)
    feed_graph.refresh(lines, root)
    return feed_graph.current_edges(spark, root)


def _pair_paths(root: str, label: str, run_id: str) -> list[str]:
    """The folders of a query's result and of the original graph saved with it."""
    return [store.snapshot_path(root, name, run_id) for name in (label, f"{label}-original")]


def group_saved_graph(spark: SparkSession, path: str, root: str, label: str, run_id: str) -> tuple[str, str]:
    """Load the graph saved at ``path``, group it by operational status, and save the result and the original.

    Both snapshots go under ``root``, and nothing is written if either exists.  Returns both folders.
    """
    result, original = _pair_paths(root, label, run_id)
    store.check_free(spark, result, original)
    graph = store.load_graph(spark, path)
    store.save_graph(graph.group_by_property("operationalStatus", airfield.GROUPING_LINK), result)
    store.save_graph(graph, original)
    return result, original


def _saved_grouping(spark: SparkSession, tables: str, label: str, run_id: str) -> tuple[QuadGraph, QuadGraph]:
    """The quad table saved as a graph and grouped from there: the stored result and the stored original."""
    store.check_free(spark, *_pair_paths(snapshot_root(spark), label, run_id))
    saved = new_run_dir(spark, "graph")
    store.save_graph(airfield.graph_of(spark, tables), saved)
    result, original = group_saved_graph(spark, saved, snapshot_root(spark), label, run_id)
    return store.load_graph(spark, result), store.load_graph(spark, original)


def group_status_snapshot(spark: SparkSession, tables: str, label: str = "grouped-status", run_id: str | None = None) -> DataFrame:
    """Save the quad table as a graph, then run the batch query job on it: group by operational status and save."""
    return _saved_grouping(spark, tables, label, run_id or new_run_id())[0].edges.select(*SPOG)


def snapshot_diff(spark: SparkSession, tables: str, label: str = "audited-status", run_id: str | None = None) -> DataFrame:
    """Which statements grouping by operational status takes away, adds or repeats, read from both saved graphs."""
    result, original = _saved_grouping(spark, tables, label, run_id or new_run_id())
    return write_table(statement_changes(original.edges, result.edges), new_run_dir(spark, "changes"))


def query_saved_graph(spark: SparkSession, path: str, out: str, queries: dict[str, Callable[[QuadGraph], QuadGraph]]) -> None:
    """Run several queries on the graph saved at ``path`` and save their results and the ``original`` under ``out``.

    Each query gets the loaded graph, never another one's result.  Nothing is written if ``out``
    exists, and if one query fails no result can be loaded.
    """
    store.check_free(spark, out)
    graph = store.load_graph(spark, path)
    store.save_graphs({**{name: query(graph) for name, query in queries.items()}, "original": graph}, out)


def five_queries(contexts: DataFrame) -> dict[str, Callable[[QuadGraph], QuadGraph]]:
    """One query with each graph operator; all but the grouping work within ``contexts``."""
    return {
        "group": lambda graph: graph.group_by_property("operationalStatus", airfield.GROUPING_LINK),
        "replace": lambda graph: graph.replace_by_grouping("ManoeuvringAreaUsage", "usageType", contexts),
        "reify": lambda graph: graph.reify(predicate=airfield.EX + "usage", type_iri=airfield.USAGE_TYPE_NODE, contexts=contexts),
        "pivot": lambda graph: graph.pivot("hasLocation", airfield.HAS_LOCATION, "ManoeuvringAreaAvailability", contexts),
        "sum": lambda graph: graph.aggregate(airfield.WINGSPAN, "SUM", contexts),
    }


def saved_graph_queries(spark: SparkSession, tables: str, label: str = "queries", run_id: str | None = None) -> DataFrame:
    """Load a saved graph, run each of the five operators on it, and save all results and the original together.

    Returns what each saved graph holds: edges and distinct ends by context and predicate.
    """
    out = store.snapshot_path(snapshot_root(spark), label, run_id or new_run_id())
    store.check_free(spark, out)
    saved, queries = new_run_dir(spark, "graph"), five_queries(airfield.scope_of(spark, tables, "hub"))
    store.save_graph(airfield.graph_of(spark, tables), saved)
    query_saved_graph(spark, saved, out, queries)
    # One graph after another, so that the shuffle files of only one are on disk.
    root = new_run_dir(spark, "profiles")
    profiles = [write_table(graph_profile(store.load_graph(spark, out, name=name).edges), f"{root}/{name}")
                .select(F.lit(name).alias("operator"), "*") for name in (*queries, "original")]
    return reduce(DataFrame.unionByName, profiles)


def export_grouped_nquads(spark: SparkSession, tables: str) -> DataFrame:
    """Availabilities grouped by status, exported as valid N-Quads with group nodes encoded."""
    edges = airfield.graph_of(spark, tables).edges
    result = airfield.group_status(spark, tables).edges
    members = edges.filter(F.col("p").contains("operationalStatus"))
    group_nodes = members.select(F.concat(F.col("o"), F.lit("-Group")).alias("value"))
    out = new_run_dir(spark, "grouped-export")
    export.write_lines(export.nquads_lines_encoding(result.select(*EDGE_COLUMNS), group_nodes), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# -------------------------------------------------------------------- TriG
def parse_corpus(docs: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse documents once; write ``<out>/quads`` (distinct) and ``<out>/quarantine``; returns both.

    The parse output is stored first (``<out>/parsed``, partitioned by
    whether the document parsed), so the Python parser runs once per
    document and the two outputs are derived from stored rows.
    """
    parsed = trig.parse_documents(spread_documents(docs)).withColumn(
        "part", F.when(F.col("ok"), F.lit("quads")).otherwise(F.lit("failed")))
    parsed.write.mode("errorifexists").partitionBy("part").parquet(f"{out}/parsed")
    spark = docs.sparkSession
    stored = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")
    trig.parsed_quads(stored.filter(F.col("part") == F.lit("quads"))).write.mode("errorifexists").parquet(f"{out}/quads")
    failed = trig.failed_documents(stored.filter(F.col("part") == F.lit("failed")), docs)
    failed.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quads"), spark.read.parquet(f"{out}/quarantine")


def trig_read(spark: SparkSession, tables: str) -> DataFrame:
    """A corpus of TriG documents read into one set of quads; failures quarantined."""
    quads, _ = parse_corpus(read_table(spark, tables, "trig_files"), new_run_dir(spark, "trig-read"))
    return quads


def trig_parse_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that do not parse as TriG: ``(doc_id, path)``."""
    return trig.unparsable_documents(spread_documents(read_table(spark, tables, "trig_files")))


def convert_trig_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """A TriG corpus converted to N-Quads text, one line per distinct quad."""
    out = new_run_dir(spark, "trig-convert")
    quads, _ = parse_corpus(read_table(spark, tables, "trig_files"), f"{out}/parsed")
    export.write_lines(export.nquads_lines(quads), f"{out}/nquads")
    return spark.read.text(f"{out}/nquads").select(F.col("value").alias("line"))


def ingest_documents(docs: DataFrame, out: str) -> QuadGraph:
    """TriG documents ingested into a graph saved under ``out``, which must not exist; failures are quarantined there."""
    spark = docs.sparkSession
    store.check_free(spark, out)
    quads, _ = parse_corpus(docs, f"{out}/parsed")
    store.save_graph(QuadGraph.from_quads(normalize_literals(quads.select(*QUAD_COLUMNS))), f"{out}/graph")
    return store.load_graph(spark, f"{out}/graph")


def trig_ingest_graph(spark: SparkSession, tables: str) -> DataFrame:
    """A TriG corpus ingested into a saved graph; returns its edges."""
    return ingest_documents(read_table(spark, tables, "trig_files"), new_run_dir(spark, "trig-ingest")).edges


def convert_trig_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """TriG files under ``path`` converted to N-Quads text under ``<out>/nquads``, one line per distinct quad.

    Each file is one document (files are never split); documents that do
    not parse are listed under ``<out>/parsed/quarantine``.
    """
    if store.path_exists(spark, out):
        raise FileExistsError(f"conversion output already exists: {out}")
    quads, _ = parse_corpus(trig.read_trig_files(spark, path), f"{out}/parsed")
    export.write_lines(export.nquads_lines(quads), f"{out}/nquads")
    return spark.read.text(f"{out}/nquads").select(F.col("value").alias("line"))
