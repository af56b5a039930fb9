"""Jobs over the airfield-notice knowledge graph.

Each cube cell is a resource whose dimension values (location, date,
importance) sit in a global context and whose facts sit in the context
``<cell>-mod``.  Facts describe manoeuvring-area availabilities (status,
warnings, usages), usages (usage type, operation, aircraft) and aircraft
characteristics (wingspan, its interpretation, weight).

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``quads.parquet`` and, where needed, ``scopes.parquet`` (named context
lists) and ``context_renames.parquet``.  Jobs return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.functions.terms import is_long_text, long_total, strict_long, text_match, whole_sum
from kgcube.graph import QuadGraph
from kgcube.operators import cube
from kgcube.operators import scope as scopes_ops
from kgcube.operators import vertices as vx
from kgcube.operators.lookup import lookup_table
from kgcube.operators.relabel import rename_conflicts as rename_conflict_report
from kgcube.plans.workspace import new_run_dir, read_table
from kgcube.schema import EDGE_COLUMNS, LITERAL, QUAD_COLUMNS, RESOURCE, SPOG

# Vocabulary of the airfield notices.
EX = "http://onto.example.org/airfield#"
WINGSPAN = EX + "wingspan"
GROUPING_LINK = EX + "grouping"
HAS_LOCATION = EX + "hasLocation"
USAGE_TYPE_NODE = EX + "usage-type"


def quads_of(spark: SparkSession, tables: str) -> DataFrame:
    """The quad table of ``tables``."""
    return read_table(spark, tables, "quads").select(*QUAD_COLUMNS)


def graph_of(spark: SparkSession, tables: str) -> QuadGraph:
    return QuadGraph.from_quads(quads_of(spark, tables))


def scope_of(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return scopes_ops.from_table(read_table(spark, tables, "scopes"), name)


def _spog(graph: QuadGraph) -> DataFrame:
    return graph.edges.select(*SPOG)


# ------------------------------------------------------------- aggregation
def _wingspan(spark: SparkSession, tables: str, fn: str, scope: str | None = None) -> DataFrame:
    graph = graph_of(spark, tables)
    contexts = scope_of(spark, tables, scope) if scope else None
    return _spog(graph.aggregate(WINGSPAN, fn, contexts))


def aggregate_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's wingspans replaced by their SUM per context."""
    return _wingspan(spark, tables, "SUM")


def aggregate_count(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's wingspans replaced by their COUNT per context."""
    return _wingspan(spark, tables, "COUNT")


def aggregate_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's wingspans replaced by their integer mean per context."""
    return _wingspan(spark, tables, "AVG")


def aggregate_max(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's wingspans replaced by their maximum per context."""
    return _wingspan(spark, tables, "MAX")


def aggregate_min(spark: SparkSession, tables: str) -> DataFrame:
    """Each subject's wingspans replaced by their minimum per context."""
    return _wingspan(spark, tables, "MIN")


def aggregate_sum_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """SUM of wingspans inside the 'winter' contexts; other statements pass through."""
    return _wingspan(spark, tables, "SUM", "winter")


def aggregate_count_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """COUNT of wingspans inside the 'winter' contexts."""
    return _wingspan(spark, tables, "COUNT", "winter")


def aggregate_avg_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """Integer mean of wingspans inside the 'winter' contexts."""
    return _wingspan(spark, tables, "AVG", "winter")


def aggregate_max_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """Maximum wingspan inside the 'winter' contexts."""
    return _wingspan(spark, tables, "MAX", "winter")


def aggregate_min_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum wingspan inside the 'winter' contexts."""
    return _wingspan(spark, tables, "MIN", "winter")


def scope_sweep_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Wingspan sums per subject and context, for every named scope at once.

    The scope table is joined to the inputs on the context, so one pass over
    the edges serves every scope; a context in two scopes counts in both.
    """
    edges = graph_of(spark, tables).edges.filter(F.col("p") == F.lit(WINGSPAN))
    lists = lookup_table(read_table(spark, tables, "scopes").select("scope", "g").distinct(), "g")
    tagged = edges.join(lists, "g")
    v = strict_long(F.col("o"), what=f"value of {WINGSPAN}")
    out = tagged.groupBy("scope", "s", "g").agg(whole_sum(v).alias("_t"))
    return out.select("scope", "s", "g", long_total(F.col("_t"), WINGSPAN).alias("total"))


# ---------------------------------------------------------------- grouping
def group_by_property(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft characteristics grouped by wingspan interpretation, whole graph."""
    return _spog(graph_of(spark, tables).group_by_property("wingspanInterpretation", GROUPING_LINK))


def group_by_property_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """Availabilities grouped by operational status in the 'hub' contexts; the rest dropped."""
    contexts = scope_of(spark, tables, "hub")
    return _spog(graph_of(spark, tables).group_by_property("operationalStatus", GROUPING_LINK, contexts))


def group_by_property_keep_scope(spark: SparkSession, tables: str) -> DataFrame:
    """As the scoped grouping, but statements outside the scope are kept unchanged."""
    contexts = scope_of(spark, tables, "hub")
    graph = graph_of(spark, tables).group_by_property(
        "operationalStatus", GROUPING_LINK, contexts, keep_out_of_scope=True
    )
    return _spog(graph)


def group_status(spark: SparkSession, tables: str) -> QuadGraph:
    """The batch query: availabilities grouped by operational status, whole graph."""
    return graph_of(spark, tables).group_by_property("operationalStatus", GROUPING_LINK)


def replace_by_grouping(spark: SparkSession, tables: str) -> DataFrame:
    """Manoeuvring-area usages replaced by their usage type, whole graph."""
    return _spog(graph_of(spark, tables).replace_by_grouping("ManoeuvringAreaUsage", "usageType"))


def replace_by_grouping_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """Usages replaced by their usage type in the 'winter' contexts; the rest passes."""
    contexts = scope_of(spark, tables, "winter")
    return _spog(graph_of(spark, tables).replace_by_grouping("ManoeuvringAreaUsage", "usageType", contexts))


def replace_by_grouping_redirect(spark: SparkSession, tables: str) -> DataFrame:
    """Usages replaced by their usage type, ordinary inbound statements redirected too."""
    graph = graph_of(spark, tables).replace_by_grouping("ManoeuvringAreaUsage", "usageType", redirect_inbound=True)
    return _spog(graph)


# ------------------------------------------------------------------- pivot
def _pivot_with_report(spark: SparkSession, tables: str, contexts, report_dir: str | None) -> DataFrame:
    graph = graph_of(spark, tables)
    report = graph.missing_dimensions("hasLocation", "ManoeuvringAreaAvailability", contexts)
    report.write.mode("errorifexists").parquet(report_dir or new_run_dir(spark, "pivot-missing-location"))
    return _spog(graph.pivot("hasLocation", HAS_LOCATION, "ManoeuvringAreaAvailability", contexts))


def pivot(spark: SparkSession, tables: str, report_dir: str | None = None) -> DataFrame:
    """Each cell's location copied onto the availabilities inside it, whole graph.

    Contexts whose availabilities have no cell location get no new edge;
    they are written as a ``(g, n_subjects)`` report to ``report_dir``.
    """
    return _pivot_with_report(spark, tables, None, report_dir)


def pivot_scoped(spark: SparkSession, tables: str, report_dir: str | None = None) -> DataFrame:
    """The location pivot restricted to the 'sample' contexts, with the same report."""
    return _pivot_with_report(spark, tables, scope_of(spark, tables, "sample"), report_dir)


def pivot_missing_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Contexts whose availabilities a location pivot selects but whose cell has no location."""
    return graph_of(spark, tables).missing_dimensions("hasLocation", "ManoeuvringAreaAvailability")


def pivot_then_group_location(spark: SparkSession, tables: str) -> DataFrame:
    """Availabilities sliced by aerodrome: location pivot, then grouping by that location."""
    graph = graph_of(spark, tables).pivot("hasLocation", HAS_LOCATION, "ManoeuvringAreaAvailability")
    graph = graph.materialize(new_run_dir(spark, "pivoted"))
    return _spog(graph.group_by_property(HAS_LOCATION, GROUPING_LINK))


# ------------------------------------------------------------------- reify
def reify(spark: SparkSession, tables: str) -> DataFrame:
    """A statement node for every usage statement, whole graph."""
    graph = graph_of(spark, tables).reify(predicate=EX + "usage", type_iri=USAGE_TYPE_NODE)
    return _spog(graph)


def reify_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """A statement node for every usage statement in the 'busy-day' contexts."""
    contexts = scope_of(spark, tables, "busy-day")
    graph = graph_of(spark, tables).reify(predicate=EX + "usage", type_iri=USAGE_TYPE_NODE, contexts=contexts)
    return _spog(graph)


# ------------------------------------------------------------------ chains
def _hub_grouped(spark: SparkSession, tables: str) -> QuadGraph:
    """Grouping drops all other contexts, so later steps need no scope."""
    return graph_of(spark, tables).group_by_property("wingspanInterpretation", GROUPING_LINK, scope_of(spark, tables, "hub"))


def _hub_replaced(spark: SparkSession, tables: str) -> tuple[QuadGraph, DataFrame]:
    contexts = scope_of(spark, tables, "hub")
    graph = graph_of(spark, tables).replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation", contexts)
    return graph, contexts


def group_then_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """GROUP BY in graph form: group by wingspan interpretation in 'hub', then SUM wingspans."""
    return _spog(_hub_grouped(spark, tables).aggregate(WINGSPAN, "SUM"))


def group_then_count(spark: SparkSession, tables: str) -> DataFrame:
    """Group by wingspan interpretation in 'hub', then COUNT wingspan statements."""
    return _spog(_hub_grouped(spark, tables).aggregate(WINGSPAN, "COUNT"))


def replace_then_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Replace aircraft by wingspan interpretation in 'hub', then SUM wingspans."""
    graph, contexts = _hub_replaced(spark, tables)
    return _spog(graph.aggregate(WINGSPAN, "SUM", contexts))


def replace_then_count(spark: SparkSession, tables: str) -> DataFrame:
    """Replace aircraft by wingspan interpretation in 'hub', then COUNT wingspans."""
    graph, contexts = _hub_replaced(spark, tables)
    return _spog(graph.aggregate(WINGSPAN, "COUNT", contexts))


def operator_chain_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Two replacements, a grouping and a count, as ``(s, g, total)``."""
    work = new_run_dir(spark, "operator-chain")
    graph = graph_of(spark, tables).replace_by_grouping("ManoeuvringAreaUsage", "usageType").materialize(f"{work}/step1")
    graph = graph.replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation").materialize(f"{work}/step2")
    graph = graph.group_by_property("operationalStatus", GROUPING_LINK)
    return graph.aggregate_values(WINGSPAN, "COUNT").withColumnRenamed("value", "total")


def rollup_cells_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Cells rolled up to aerodrome-month contexts, aircraft replaced by interpretation, wingspans summed."""
    renames = read_table(spark, tables, "context_renames")
    # The replacement's mapping reads only interpretation edges (the predicate filter reaches the
    # scan below the relabelling join), so relabelling twice is cheaper than storing the graph.
    graph = graph_of(spark, tables).relabel_contexts(renames)
    graph = graph.replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation")
    return graph.aggregate_values(WINGSPAN, "SUM").withColumnRenamed("value", "total")


def wingspan_avg_by_interpretation(spark: SparkSession, tables: str) -> DataFrame:
    """Mean wingspan per interpretation code and cell: replace aircraft by interpretation, then AVG.

    Returns ``(s, g, avg)`` for every interpretation node (or unreplaced
    aircraft) with wingspans in a context.
    """
    graph = graph_of(spark, tables).replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation")
    return graph.aggregate_values(WINGSPAN, "AVG").withColumnRenamed("value", "avg")


def operation_counts_by_usage_type(spark: SparkSession, tables: str) -> DataFrame:
    """Operations per usage type and cell: replace usages by usage type, then COUNT operations.

    Returns ``(s, g, n_operations)``; ``s`` is the usage type (or the usage
    itself when it has none).
    """
    graph = graph_of(spark, tables).replace_by_grouping("ManoeuvringAreaUsage", "usageType")
    return graph.aggregate_values(EX + "operation", "COUNT").withColumnRenamed("value", "n_operations")


def status_counts_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Availabilities per operational status and cell: pivot the location, group by status, count.

    Each availability gets its cell's location (pivot), availabilities are
    merged into status group nodes (group by property), and the pivoted
    location edges are counted per group and context: ``(s, g, n)`` where
    ``s`` is ``<status>-Group`` (or an availability without status).
    """
    graph = graph_of(spark, tables).pivot("hasLocation", HAS_LOCATION, "ManoeuvringAreaAvailability")
    graph = graph.materialize(new_run_dir(spark, "status-pivot"))
    graph = graph.group_by_property("operationalStatus", GROUPING_LINK)
    return graph.aggregate_values(HAS_LOCATION, "COUNT").withColumnRenamed("value", "n")


def pivot_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each cell's date copied onto its availabilities: a pivot onto a typed literal.

    Returns only the new edges with their kind, datatype and language.
    """
    from kgcube.operators.pivot import pivot_edges

    graph = graph_of(spark, tables)
    return pivot_edges(graph.edges, graph.types, "hasDate", EX + "hasDate", "ManoeuvringAreaAvailability")


def relabel_context(spark: SparkSession, tables: str) -> DataFrame:
    """Statements moved into new contexts by the rename table, latest decision winning."""
    renames = read_table(spark, tables, "context_renames")
    return _spog(graph_of(spark, tables).relabel_contexts(renames))


# -------------------------------------------------------------------- cube
def cube_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Availabilities and wingspans by location, month and importance, with every subtotal and the grand total.

    ``level`` names the dimensions of a row; an availability found in several cells counts once in each row.
    """
    graph, dimensions = graph_of(spark, tables), ["location", "month", "importance"]
    cells = cube.cell_dimensions(graph.edges, {"location": "hasLocation", "date": "hasDate", "importance": "hasImportance"})
    cells = cells.select("g", "location", F.substring("date", 1, 7).alias("month"), "importance")
    members = cube.members_of_type(graph.edges, graph.types, "ManoeuvringAreaAvailability")
    found = cube.subtotals(members, cube.context_sums(graph.edges, WINGSPAN), cells, dimensions, WINGSPAN)
    return found.withColumnsRenamed({"n_members": "n_availabilities", "total": "total_wingspan"})


def availability_facts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """A fact table for SQL tools, written to ``out``: one row per availability and cube cell.

    The cell's location, day and importance are columns, and so are sorted lists of the
    availability's statuses, elements, warnings and usage types.  A date that is no calendar day is null.
    """
    graph = graph_of(spark, tables)
    cells = cube.cell_dimensions(graph.edges, {"location": "hasLocation", "date": "hasDate", "importance": "hasImportance"})
    lists = cube.property_lists(
        graph.edges, graph.types, "ManoeuvringAreaAvailability",
        {"statuses": EX + "operationalStatus", "elements": EX + "element", "warnings": EX + "warning"},
        {"usage_types": (EX + "usage", EX + "usageType")})
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    facts = lists.join(cells, "g", "left").select(
        "s", "g", "location", day.alias("day"), "importance", "statuses", "elements", "warnings", "usage_types")
    out = out or new_run_dir(spark, "availability-facts")
    facts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def element_restrictions(spark: SparkSession, tables: str) -> DataFrame:
    """For each runway, taxiway or apron in each cube cell, which usage types apply to which wingspans."""
    names = ["element", "usage", "usageType", "aircraft", "wingspanInterpretation", "wingspan"]
    return cube.restrictions(graph_of(spark, tables).edges, *(EX + name for name in names))


# --------------------------------------------------------- filters, counts
def filter_predicate_contains(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose predicate contains the usage property IRI (so also usageType)."""
    edges = graph_of(spark, tables).edges
    return edges.filter(text_match(F.col("p"), EX + "usage", "contains"))


def filter_predicate_equals(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose predicate is exactly the wingspan IRI."""
    edges = graph_of(spark, tables).edges
    return edges.filter(text_match(F.col("p"), WINGSPAN, "exact"))


def filter_contexts(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose context is in the 'sample' list."""
    edges = graph_of(spark, tables).edges
    return scopes_ops.restrict(edges, scope_of(spark, tables, "sample"))


def filter_subject_type(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose subject has a type containing 'ManoeuvringAreaUsage', asserted anywhere."""
    from kgcube.operators.grouping import typed_subjects

    graph = graph_of(spark, tables)
    return graph.edges.join(typed_subjects(graph.types, "ManoeuvringAreaUsage"), "s", "left_semi").select(*EDGE_COLUMNS)


def filter_term_value(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose subject or object contains '/RWY-' (runway elements)."""
    edges = graph_of(spark, tables).edges
    return edges.filter(F.col("s").contains("/RWY-") | F.col("o").contains("/RWY-"))


def split_type_quads(spark: SparkSession, tables: str) -> DataFrame:
    """Type assertions split off the statements: ``(s, type, g)``."""
    return graph_of(spark, tables).types


def graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The edge table: every statement that is not a type assertion."""
    return graph_of(spark, tables).edges


def count_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Edges per context and predicate, repeats counted."""
    return graph_of(spark, tables).edges.groupBy("g", "p").agg(F.count(F.lit(1)).alias("n_edges"))


def count_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct subjects, distinct edges and all edges per context.

    The edges are first reduced to distinct rows with their multiplicity
    (a map-side combined aggregate), so the per-context counts work on the
    smaller table and no context is ever collected into one task.
    """
    edges = graph_of(spark, tables).edges
    keys = ["g", "s", "p", "o", "o_kind", "datatype", "lang"]
    distinct = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_subject = distinct.groupBy("g", "s").agg(F.count(F.lit(1)).alias("_d"), F.sum("_n").alias("_n"))
    return per_subject.groupBy("g").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("_d").cast("bigint").alias("n_distinct_edges"),
        F.sum("_n").cast("bigint").alias("n_edges"),
    )


def approx_distinct_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct subjects per context (theta sketch, about 1% error, exact up to thousands)."""
    edges = graph_of(spark, tables).edges
    return edges.groupBy("g").agg(F.theta_sketch_estimate(F.theta_sketch_agg("s", 14)).cast("double").alias("n_subjects"))


def approx_distinct_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct object texts per predicate (theta sketch)."""
    edges = graph_of(spark, tables).edges
    return edges.groupBy("p").agg(F.theta_sketch_estimate(F.theta_sketch_agg("o", 14)).cast("double").alias("n_objects"))


# ---------------------------------------------------------------- vertices
def untyped_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct subject and object texts of edges with their kind."""
    return vx.untyped_vertices(graph_of(spark, tables).edges)


def typed_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Subjects of type assertions with their greatest type and number of types."""
    return vx.typed_vertices(graph_of(spark, tables).types)


def graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """The full vertex table: value, kind and greatest type."""
    return graph_of(spark, tables).vertices


def vertex_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every vertex value with its 64-bit id."""
    return graph_of(spark, tables).vertex_ids().select("value", "id")


def edge_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Edges encoded by the ids of both ends."""
    return graph_of(spark, tables).edge_ids()


def triplets(spark: SparkSession, tables: str) -> DataFrame:
    """Each edge with the types of both of its ends."""
    return graph_of(spark, tables).triplets()


def orphan_vertices_after_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices left without any statement once wingspans are summed."""
    return graph_of(spark, tables).aggregate(WINGSPAN, "SUM").orphans()


# ----------------------------------------------------------------- reports
def duplicate_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Statements occurring more than once, with their number of occurrences."""
    edges = graph_of(spark, tables).edges
    return edges.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)


def integer_value_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per predicate: literal values, how many are whole 64-bit integers, how many not."""
    lits = graph_of(spark, tables).edges.filter(F.col("o_kind") == F.lit(LITERAL))
    out = lits.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_literals"),
        F.count_if(is_long_text(F.col("o"))).alias("n_integers"),
    )
    return out.select("p", "n_literals", "n_integers", (F.col("n_literals") - F.col("n_integers")).alias("n_other"))


def multi_typed_resources(spark: SparkSession, tables: str) -> DataFrame:
    """Resources asserted to have more than one type, with all their types."""
    types = graph_of(spark, tables).types.select("s", "type").distinct()
    out = types.groupBy("s").agg(F.count(F.lit(1)).alias("n_types"), F.array_sort(F.collect_list("type")).alias("types"))
    return out.filter(F.col("n_types") >= 2)


def resource_literal_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Texts used both as a resource and as a literal, with their literal uses."""
    quads = quads_of(spark, tables)
    edges = vx.graph_edges(quads)
    uses = (
        quads.select(F.col("s").alias("value"), F.lit(1).alias("_r"), F.lit(0).alias("_l"))
        .unionByName(edges.select(
            F.col("o").alias("value"),
            (F.col("o_kind") == F.lit(RESOURCE)).cast("int").alias("_r"),
            (F.col("o_kind") == F.lit(LITERAL)).cast("int").alias("_l"),
        ))
    )
    out = uses.groupBy("value").agg(F.max("_r").alias("_r"), F.sum("_l").cast("bigint").alias("n_literal"))
    return out.filter((F.col("_r") == 1) & (F.col("n_literal") > 0)).select("value", "n_literal")


def multi_valued_groupings(spark: SparkSession, tables: str) -> DataFrame:
    """Subjects with several operational statuses and the one grouping picks."""
    members = graph_of(spark, tables).edges.filter(F.col("p").contains("operationalStatus")).select("s", "o").distinct()
    out = members.groupBy("s").agg(F.count(F.lit(1)).alias("n_values"), F.max("o").alias("chosen"))
    return out.filter(F.col("n_values") >= 2)


def scope_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Every scope entry with the number of edges its context holds (0 when none)."""
    lists = read_table(spark, tables, "scopes").select("scope", "g").distinct()
    counts = graph_of(spark, tables).edges.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    out = lists.join(counts, "g", "left")
    return out.select("scope", "g", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_edges"))


def rename_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Contexts the rename table sends to more than one new name, and the winner."""
    return rename_conflict_report(read_table(spark, tables, "context_renames"))

