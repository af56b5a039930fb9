"""Context selections ("scopes") shared by every scoped operator.

A selection is ``None`` (the whole graph), a Python list of context names, or
a DataFrame with a column ``g``.  Names are compared exactly; repeats have no
effect and an empty selection matches nothing.  Lists become an ``IN`` test
that Catalyst can push into the Parquet scan; DataFrames become a join with
their distinct names, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.operators.lookup import lookup_table

Contexts = Union[None, list, tuple, set, DataFrame]


def _names(contexts: DataFrame) -> DataFrame:
    return lookup_table(contexts.select(F.col("g").alias("_scope_g")).distinct(), "_scope_g")


def restrict(df: DataFrame, contexts: Contexts, column: str = "g") -> DataFrame:
    """Rows whose ``column`` is one of the selected contexts."""
    if contexts is None:
        return df
    if isinstance(contexts, DataFrame):
        names = _names(contexts)
        return df.join(names, df[column] == names["_scope_g"], "left_semi")
    names = sorted(set(contexts))
    if not names:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(names))


def exclude(df: DataFrame, contexts: Contexts, column: str = "g") -> DataFrame:
    """Rows whose ``column`` is not one of the selected contexts."""
    if contexts is None:
        return df.filter(F.lit(False))
    if isinstance(contexts, DataFrame):
        names = _names(contexts)
        return df.join(names, df[column] == names["_scope_g"], "left_anti")
    names = sorted(set(contexts))
    if not names:
        return df
    return df.filter(~F.col(column).isin(names))


def flag(df: DataFrame, contexts: Contexts, column: str = "g", name: str = "_in") -> DataFrame:
    """Add a boolean column ``name`` telling whether ``column`` is selected."""
    if contexts is None:
        return df.withColumn(name, F.lit(True))
    if isinstance(contexts, DataFrame):
        names = _names(contexts).withColumn("_scope_hit", F.lit(True))
        joined = df.join(names, df[column] == names["_scope_g"], "left")
        return joined.withColumn(name, F.coalesce(F.col("_scope_hit"), F.lit(False))).drop("_scope_g", "_scope_hit")
    names = sorted(set(contexts))
    cond: Column = F.col(column).isin(names) if names else F.lit(False)
    return df.withColumn(name, cond)


def from_table(scopes: DataFrame, scope: str) -> DataFrame:
    """The contexts of one named list of a ``(scope, g)`` table, as a selection."""
    return scopes.filter(F.col("scope") == F.lit(scope)).select("g")
