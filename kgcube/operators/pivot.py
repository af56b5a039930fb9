"""Pivot: copy a cube cell's dimension value onto the individuals inside it.

A cube cell ``c`` keeps its dimension values as its own edges (usually in a
global context) and its facts in the context ``c-mod``.  Pivoting adds, for
every selected individual of a fact context, an edge carrying the cell's
value of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import text_match
from kgcube.operators import scope
from kgcube.operators.grouping import typed_subjects
from kgcube.operators.lookup import lookup_table
from kgcube.operators.scope import Contexts
from kgcube.schema import CELL_CONTEXT_SUFFIX, EDGE_COLUMNS


def dimension_values(edges: DataFrame, dimension: str, contexts: Contexts = None, match: str = "contains") -> DataFrame:
    """``(_cell_g, _d)``: the greatest dimension value of each cell, keyed by its fact context.

    The dimension edge's own context is not tested; for a scoped pivot the
    fact context ``c-mod`` must be selected.
    """
    dims = edges.filter(text_match(F.col("p"), dimension, match)).withColumn(
        "_cell_g", F.concat(F.col("s"), F.lit(CELL_CONTEXT_SUFFIX))
    )
    dims = scope.restrict(dims, contexts, column="_cell_g")
    best = dims.groupBy("_cell_g").agg(F.max(F.struct("o", "o_kind", "datatype", "lang")).alias("_d"))
    return lookup_table(best, "_cell_g")


def selected_pairs(
    edges: DataFrame, types: DataFrame, subject_type: str | None, contexts: Contexts = None, match: str = "contains"
) -> DataFrame:
    """Distinct ``(s, g)`` of in-scope edges whose subject has a matching type.

    A typed individual without an outgoing edge in a context is not selected there.
    """
    chosen = scope.restrict(edges.select("s", "g"), contexts)
    chosen = chosen.join(typed_subjects(types, subject_type, match), "s", "left_semi")
    return chosen.distinct()


def pivot_edges(
    edges: DataFrame,
    types: DataFrame,
    dimension: str,
    output_predicate: str,
    subject_type: str | None,
    contexts: Contexts = None,
    match: str = "contains",
    on_missing: str = "skip",
) -> DataFrame:
    """Only the new edges ``(s, output_predicate, D[g], g)`` of a pivot.

    With ``on_missing='skip'`` a selected pair whose context has no
    dimension value gets no edge; ``'raise'`` stops the job naming the
    context instead.
    """
    if on_missing not in ("skip", "raise"):
        raise ValueError("on_missing must be 'skip' or 'raise'")
    pairs = selected_pairs(edges, types, subject_type, contexts, match)
    dims = dimension_values(edges, dimension, contexts, match)
    how = "inner" if on_missing == "skip" else "left"
    joined = pairs.join(dims, pairs["g"] == dims["_cell_g"], how)
    o = F.col("_d.o")
    if on_missing == "raise":
        o = F.when(F.col("_d").isNull(), F.raise_error(F.concat(F.lit("no dimension value for context "), F.col("g")))).otherwise(o)
    return joined.select(
        "s",
        F.lit(output_predicate).alias("p"),
        o.alias("o"),
        "g",
        F.col("_d.o_kind").alias("o_kind"),
        F.col("_d.datatype").alias("datatype"),
        F.col("_d.lang").alias("lang"),
    )


def pivot(
    edges: DataFrame,
    types: DataFrame,
    dimension: str,
    output_predicate: str,
    subject_type: str | None,
    contexts: Contexts = None,
    match: str = "contains",
    on_missing: str = "skip",
) -> DataFrame:
    """All edges unchanged plus the pivoted dimension edges."""
    new = pivot_edges(edges, types, dimension, output_predicate, subject_type, contexts, match, on_missing)
    return edges.select(*EDGE_COLUMNS).unionByName(new)


def missing_dimensions(
    edges: DataFrame,
    types: DataFrame,
    dimension: str,
    subject_type: str | None,
    contexts: Contexts = None,
    match: str = "contains",
) -> DataFrame:
    """``(g, n_subjects)`` for contexts with selected individuals but no dimension value."""
    pairs = selected_pairs(edges, types, subject_type, contexts, match)
    dims = dimension_values(edges, dimension, contexts, match)
    lacking = pairs.join(dims, pairs["g"] == dims["_cell_g"], "left_anti")
    return lacking.groupBy("g").agg(F.count(F.lit(1)).alias("n_subjects"))
