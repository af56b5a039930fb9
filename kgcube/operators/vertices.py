"""Graph construction: edges, type assertions, vertices, triplets and ids.

A type assertion (predicate containing ``rdf:type``) is a vertex attribute,
not an edge.  Vertices are keyed by their text alone, so an IRI and a
literal with equal text are one vertex (``resource`` wins).  Their type is
the greatest asserted type, whatever the context of the assertion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import vertex_id
from kgcube.operators.lookup import lookup_table
from kgcube.schema import EDGE_COLUMNS, LITERAL, RDF_TYPE, RESOURCE


def is_type_quad() -> F.Column:
    return F.col("p").contains(F.lit(RDF_TYPE))


def graph_edges(quads: DataFrame) -> DataFrame:
    """Every quad that is not a type assertion; a bag, columns unchanged."""
    return quads.filter(~is_type_quad()).select(*EDGE_COLUMNS)


def type_assertions(quads: DataFrame) -> DataFrame:
    """One ``(s, type, g)`` row per type quad, repeats kept."""
    return quads.filter(is_type_quad()).select("s", F.col("o").alias("type"), "g")


def vertex_uses(edges: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """``(value, _res)``: every place a text is used as a vertex, and whether as a resource."""
    ends = F.array(F.struct(F.col("s").alias("value"), F.lit(True).alias("_res")),
                   F.struct(F.col("o").alias("value"), (F.col("o_kind") == F.lit(RESOURCE)).alias("_res")))
    parts = [edges.select(F.inline(ends))]
    if types is not None:
        parts.append(types.select(F.col("s").alias("value"), F.lit(True).alias("_res")))
    return reduce(DataFrame.unionByName, parts)


def untyped_vertices(edges: DataFrame) -> DataFrame:
    """``(value, kind)`` for every distinct subject or object text of the edges."""
    return _kinds(vertex_uses(edges))


def _kinds(uses: DataFrame) -> DataFrame:
    return uses.groupBy("value").agg(F.max("_res").alias("_res")).select(
        "value", F.when(F.col("_res"), F.lit(RESOURCE)).otherwise(F.lit(LITERAL)).alias("kind")
    )


def typed_vertices(types: DataFrame) -> DataFrame:
    """``(value, type, n_types)`` for each subject of a type assertion."""
    return types.groupBy("s").agg(
        F.max("type").alias("type"), F.count_distinct("type").alias("n_types")
    ).withColumnRenamed("s", "value")


def greatest_types(types: DataFrame) -> DataFrame:
    """``(_ts, _type)``: the greatest type of each typed subject, as a lookup table."""
    return lookup_table(types.groupBy("s").agg(F.max("type").alias("_type")).withColumnRenamed("s", "_ts"), "_ts")


def vertex_table(uses: DataFrame, types: DataFrame) -> DataFrame:
    """``(value, kind, type)``: one row per distinct used text.

    Kinds are reduced with a hash aggregate; the string ``max`` for types
    runs only over the (smaller) type assertions and is joined on the
    vertex key, which both sides are already partitioned by.
    """
    kinds = _kinds(uses)
    typ = greatest_types(types)
    return kinds.join(typ, kinds["value"] == typ["_ts"], "left").select(
        "value", "kind", F.col("_type").alias("type")
    )


def triplets(edges: DataFrame, types: DataFrame) -> DataFrame:
    """Each edge with the greatest type of both ends (null when untyped)."""
    typ = greatest_types(types)
    ts = typ.select(F.col("_ts").alias("_s_key"), F.col("_type").alias("s_type"))
    to = typ.select(F.col("_ts").alias("_o_key"), F.col("_type").alias("o_type"))
    out = edges.join(ts, edges["s"] == ts["_s_key"], "left")
    out = out.join(to, out["o"] == to["_o_key"], "left")
    return out.select("s", "p", "o", "g", "s_type", "o_type")


def with_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Vertex rows with their 64-bit ``id``."""
    return vertices.withColumn("id", vertex_id(F.col("value")))


def edge_ids(edges: DataFrame) -> DataFrame:
    """``(src, p, dst, g)``: edges encoded by the ids of their end texts."""
    return edges.select(vertex_id(F.col("s")).alias("src"), "p", vertex_id(F.col("o")).alias("dst"), "g")


def orphans(vertices: DataFrame, edges: DataFrame, types: DataFrame) -> DataFrame:
    """Vertices that no edge end and no type assertion subject uses any more."""
    used = reduce(
        DataFrame.unionByName,
        [edges.select(F.col("s").alias("_u")), edges.select(F.col("o").alias("_u")), types.select(F.col("s").alias("_u"))],
    ).distinct()
    return vertices.join(used, vertices["value"] == used["_u"], "left_anti")
