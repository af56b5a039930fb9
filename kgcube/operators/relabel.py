"""Context relabelling: move statements into new contexts by a rename table.

A rename table ``(old_g, new_g, renamed_at)`` may hold several decisions for
one context; the latest one wins, and among decisions made at the same
time the greatest new name.  Reducing the table to one row per ``old_g``
before joining keeps the edge count unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.operators.lookup import lookup_table


def winning_renames(renames: DataFrame) -> DataFrame:
    """``(old_g, new_g)``: one row per renamed context, latest decision winning."""
    win = renames.groupBy("old_g").agg(F.max(F.struct("renamed_at", "new_g")).alias("_w"))
    return lookup_table(win.select("old_g", F.col("_w.new_g").alias("new_g")), "old_g")


def rename_conflicts(renames: DataFrame) -> DataFrame:
    """``(old_g, n_names, chosen)`` for contexts sent to more than one new name."""
    return (
        renames.groupBy("old_g")
        .agg(F.count_distinct("new_g").alias("n_names"), F.max(F.struct("renamed_at", "new_g")).alias("_w"))
        .filter(F.col("n_names") >= 2)
        .select("old_g", "n_names", F.col("_w.new_g").alias("chosen"))
    )


def relabel_contexts(edges: DataFrame, renames: DataFrame, column: str = "g") -> DataFrame:
    """Edges with ``column`` replaced by its winning new name, when it has one."""
    win = winning_renames(renames)
    joined = edges.join(win, edges[column] == win["old_g"], "left")
    cols = [F.coalesce(F.col("new_g"), F.col(column)).alias(column) if c == column else F.col(c) for c in edges.columns]
    return joined.select(*cols)
