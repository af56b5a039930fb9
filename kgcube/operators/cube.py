"""The cube behind a graph: each fact context belongs to a cell with dimension values.

A cell is a resource, its facts lie in the context ``<cell>-mod``, and its
dimension values are statements about the cell, in any context.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import long_total, strict_long, whole_sum
from kgcube.operators.grouping import typed_subjects
from kgcube.operators.lookup import lookup_table
from kgcube.schema import CELL_CONTEXT_SUFFIX


def cell_dimensions(edges: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """``g`` and one column per dimension, for every context whose cell has any of them.

    ``dimensions`` maps column names to a text that the dimension's predicate
    contains.  Of several values the greatest counts; a missing one is null.
    """
    is_one = {name: F.col("p").contains(text) for name, text in dimensions.items()}
    any_of = F.greatest(*is_one.values()) if len(is_one) > 1 else next(iter(is_one.values()))
    cells = edges.filter(any_of).groupBy(F.concat("s", F.lit(CELL_CONTEXT_SUFFIX)).alias("g")).agg(
        *(F.max(F.when(holds, F.col("o"))).alias(name) for name, holds in is_one.items()))
    return lookup_table(cells, "g")


def subtotals(members: DataFrame, sums: DataFrame, cells: DataFrame, dimensions: list[str], total: str) -> DataFrame:
    """``level``, the dimensions, ``n_members`` and ``total`` for every subset of the dimensions.

    ``members`` has ``s, g``, ``sums`` one row ``g, v`` with a decimal for each context, and ``cells`` the
    dimensions of each ``g``.  ``level`` names the dimensions that a row keeps; the others are null in it, as is a
    kept dimension that its contexts lack.  A member in several contexts counts once in each
    row.  ``total`` names the summed property in the error for a sum beyond 64 bits.
    """
    levels = [kept for n in range(len(dimensions), -1, -1) for kept in combinations(dimensions, n)]

    def at_every_level(rows: DataFrame, *others: str) -> DataFrame:
        """Each row once for every level, under the columns that identify a result row."""
        level = lambda kept: F.struct(F.lit(",".join(kept)).alias("level"),
                                      *((F.col(d) if d in kept else F.lit(None).cast("string")).alias(d) for d in dimensions))
        return rows.select(F.explode(F.array(*map(level, levels))).alias("at"), *others).select("at.*", *others)

    keys = ["level", *dimensions]
    # Repeats go before rows are multiplied, and members are made distinct by key, so no level is one task's work.
    apart = members.distinct().join(cells, "g", "left").select("s", *dimensions).distinct()
    counts = at_every_level(apart, "s").distinct().groupBy(*keys).agg(F.count("*").alias("n"))
    added = sums.join(cells, "g", "left").groupBy(*dimensions).agg(F.sum("v").alias("v"))
    totals = at_every_level(added, "v").groupBy(*keys).agg(F.sum("v").alias("v"))
    rows = counts.withColumn("v", F.lit(None).cast("decimal(38,0)")).unionByName(
        totals.select(*keys, F.lit(None).cast("long").alias("n"), F.col("v").cast("decimal(38,0)").alias("v")))
    return rows.groupBy(*keys).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n_members"),
        long_total(F.coalesce(F.max("v"), F.lit(0).cast("decimal(38,0)")), total).alias("total"))


def members_of_type(edges: DataFrame, types: DataFrame, subject_type: str) -> DataFrame:
    """``s, g`` of every edge whose subject has a type containing ``subject_type``, repeats included."""
    return edges.select("s", "g").join(typed_subjects(types, subject_type), "s", "left_semi")


def property_lists(edges: DataFrame, types: DataFrame, subject_type: str, own: dict[str, str],
                   linked: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per subject of a type and context, with sorted lists of distinct values.

    ``own`` maps list names to exact predicates of the subject; ``linked`` maps them to two
    predicates, one to a resource and one from there, within the same context.  A list without values is empty.
    """
    used = [*own.values(), *(first for first, _ in linked.values())]
    subjects = edges.join(typed_subjects(types, subject_type), "s", "left_semi").select(
        "s", "g", F.when(F.col("p").isin(used), F.col("p")).alias("p"), F.when(F.col("p").isin(used), F.col("o")).alias("o")).distinct()
    found = subjects.select("s", "g", F.create_map(*(x for name, p in own.items() for x in (F.lit(p), F.lit(name))))[F.col("p")].alias("list"), "o")
    for name, (first, second) in linked.items():
        ends = edges.filter(F.col("p") == second).select(F.col("s").alias("o"), "g", F.col("o").alias("end")).distinct()
        links = subjects.filter(F.col("p") == first).join(ends, ["o", "g"])
        found = found.union(links.select("s", "g", F.lit(name), "end"))
    values = lambda name: F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("o")))).alias(name)
    return found.groupBy("s", "g").agg(*map(values, [*own, *linked]))


def restrictions(edges: DataFrame, element: str, usage: str, usage_type: str, aircraft: str, interpretation: str, wingspan: str) -> DataFrame:
    """``element, g, usage_type, interpretation, n_usages, min_wingspan, max_wingspan``.

    A subject links each of its usages to each of its elements.  A usage counts once for
    every combination of its types with the interpretations of its aircraft; whatever it lacks is null, so it
    still counts.  All statements of one combination lie in one context, and repeats change nothing.
    """
    def pairs(predicate: str, s: str, o: str) -> DataFrame:
        return edges.filter(F.col("p") == predicate).select("g", F.col("s").alias(s), F.col("o").alias(o)).distinct()

    value = strict_long(F.col("w"), f"value of {wingspan}")
    spans = pairs(wingspan, "a", "w").groupBy("g", "a").agg(F.min(value).alias("low"), F.max(value).alias("high"))
    # Reduced to one row per usage, type and interpretation before elements multiply them.
    planes = pairs(aircraft, "u", "a").join(pairs(interpretation, "a", "interpretation"), ["g", "a"], "left").join(
        spans, ["g", "a"], "left").groupBy("g", "u", "interpretation").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    links = pairs(element, "s", "element").join(pairs(usage, "s", "u"), ["g", "s"]).select("g", "u", "element").distinct()
    rows = links.join(pairs(usage_type, "u", "usage_type"), ["g", "u"], "left").join(planes, ["g", "u"], "left")
    return rows.groupBy("element", "g", "usage_type", "interpretation").agg(
        F.count("*").alias("n_usages"), F.min("low").alias("min_wingspan"), F.max("high").alias("max_wingspan"))


def context_sums(edges: DataFrame, predicate: str) -> DataFrame:
    """``g, v``: the sum of one property's whole numbers in each context, as a decimal that cannot overflow."""
    return edges.filter(F.col("p") == predicate).groupBy("g").agg(whole_sum(strict_long(F.col("o"), f"value of {predicate}")).alias("v"))
