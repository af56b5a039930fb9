"""Reification: give each matching statement occurrence a node of its own.

Every occurrence of a matching edge (each repeat separately) gets a fresh
``urn:uuid:`` node ``n`` and three edges ``(n, subject_predicate, s, g)``,
``(n, object_predicate, o, g)`` and ``(n, type_iri, type_iri, g)``.

Node names are a hash of the edge, the type and the occurrence's ordinal
among identical copies, so they are the same on every run and after a lost
task is recomputed.  Copies are first counted with a map-side combined
aggregate; ordinals are then generated in bounded chunks that are spread
over tasks, so a statement repeated a billion times never lands in a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import text_match, uuid_urn
from kgcube.operators import scope
from kgcube.operators.scope import Contexts
from kgcube.schema import EDGE_COLUMNS, RESOURCE

# Ordinals generated per task-sized chunk of identical copies.
ORDINAL_CHUNK = 1 << 16


def occurrences(matches: DataFrame, chunk: int = ORDINAL_CHUNK) -> DataFrame:
    """One row per occurrence of each distinct edge, with its ordinal ``_k`` (1-based)."""
    counted = matches.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))))
    # An explicit partition count: adaptive execution would otherwise coalesce these tiny rows into one task.
    spread = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(spread, F.xxhash64(*EDGE_COLUMNS, "_c"))
    first = F.col("_c") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_c") + 1) * chunk)
    return chunks.withColumn("_k", F.explode(F.sequence(first, last))).drop("_n", "_c")


def reify_edges(
    edges: DataFrame,
    *,
    predicate: str,
    type_iri: str,
    subject_predicate: str,
    object_predicate: str,
    contexts: Contexts = None,
    match: str = "contains",
) -> DataFrame:
    """Only the three new edges per matching occurrence."""
    matches = scope.restrict(edges.filter(text_match(F.col("p"), predicate, match)), contexts)
    occ = occurrences(matches.select(*EDGE_COLUMNS))
    node = uuid_urn(*[F.col(c) for c in EDGE_COLUMNS], F.lit(type_iri), F.col("_k"))
    null = F.lit(None).cast("string")
    triples = F.array(
        F.struct(F.lit(subject_predicate).alias("p"), F.col("s").alias("o"), F.lit(RESOURCE).alias("o_kind"),
                 null.alias("datatype"), null.alias("lang")),
        F.struct(F.lit(object_predicate).alias("p"), F.col("o").alias("o"), F.col("o_kind").alias("o_kind"),
                 F.col("datatype").alias("datatype"), F.col("lang").alias("lang")),
        F.struct(F.lit(type_iri).alias("p"), F.lit(type_iri).alias("o"), F.lit(RESOURCE).alias("o_kind"),
                 null.alias("datatype"), null.alias("lang")),
    )
    out = occ.select(node.alias("_node"), F.col("g"), F.explode(triples).alias("_t"))
    return out.select(
        F.col("_node").alias("s"), F.col("_t.p").alias("p"), F.col("_t.o").alias("o"), "g",
        F.col("_t.o_kind").alias("o_kind"), F.col("_t.datatype").alias("datatype"), F.col("_t.lang").alias("lang"),
    )


def reify(
    edges: DataFrame,
    *,
    predicate: str,
    type_iri: str,
    subject_predicate: str,
    object_predicate: str,
    contexts: Contexts = None,
    match: str = "contains",
) -> DataFrame:
    """All edges unchanged plus the reification edges.  Arguments are keyword-only."""
    new = reify_edges(
        edges, predicate=predicate, type_iri=type_iri, subject_predicate=subject_predicate,
        object_predicate=object_predicate, contexts=contexts, match=match,
    )
    return edges.select(*EDGE_COLUMNS).unionByName(new)
