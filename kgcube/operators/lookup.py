"""Lookup tables joined to edges, shaped so that hot keys on the edge side can be split.

A table just aggregated on its key is already hash-partitioned by that key,
so Spark joins it inside the aggregation's stage.  Adaptive execution can
only split an oversized partition of the other side (a hot subject, object
or context) when both sides of the join come straight from a shuffle.
Re-deriving the key (an identity on its text) gives the lookup table a small
shuffle of its own and leaves the edge side splittable; when the lookup
table is small enough to broadcast, nothing extra happens at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(table: DataFrame, key: str) -> DataFrame:
    """``table`` with its join key ``key`` re-derived for a skew-splittable join."""
    return table.withColumn(key, F.concat(F.col(key), F.lit("")))
