"""What each filter of a chain removes, for every order in which the chain can run.

A document is removed by the first filter of the order that it fails.  Only the
set of filters that it fails matters, so documents are first counted by that
set.  In the lexicographic list of all orders, those that begin with the same
filters are neighbours: a set's removal at one step therefore covers a few whole
intervals of ranks.  Its counts are added where an interval starts and taken off
where it ends, and running sums over the ranks give the counts for each order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed

COUNTS = ["n", "good", "toxic"]


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: the ranks of the orders that remove a document at a step.

    Bit ``i`` of ``mask`` says that the document fails ``filters[i]``; ``end`` is the first rank behind the interval.
    """
    found = []
    for step in range(1, len(filters) + 1):
        width = factorial(len(filters) - step)
        # Prefixes of one length come in the order of the whole permutations that begin with them.
        for place, prefix in enumerate(permutations(range(len(filters)), step)):
            for mask in range(1, 1 << len(filters)):
                if mask >> prefix[-1] & 1 and not any(mask >> i & 1 for i in prefix[:-1]):
                    found.append((mask, step, place * width, (place + 1) * width))
    return found


def audit_filters(docs: DataFrame, part: Column, failed: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``failed`` maps one-letter filter names, in alphabetical order, to conditions
    that hold for documents failing that filter.  The counts within a part are
    ``kept`` (after the step), ``removed`` (at it), ``redundant`` (failing the
    step's filter but removed earlier), ``unique_fails`` (failing that filter and
    no other), ``good_lost`` and ``toxic_lost`` (removed at it, where ``good`` or
    ``toxic`` holds) and ``shapley`` (removed by that filter, summed over all orders).

    A null condition counts as false and a null part as the empty string; every row
    counts, repeated ones too.  A table without rows gives no rows.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failed.values())), F.lit(0))
    one = lambda holds: F.count_if(F.coalesce(holds, F.lit(False)))
    sets = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       good.alias("good"), toxic.alias("toxic")).groupBy("part", "mask").agg(
        F.count("*").alias("n"), one(F.col("good")).alias("good"), one(F.col("toxic")).alias("toxic"))
    return audit_sets(checkpointed(sets), "".join(failed))


def audit_sets(sets: DataFrame, filters: str) -> DataFrame:
    """The audit from the counts of each set of failed filters (``part, mask, n, good, toxic``)."""
    spark, orders, steps = sets.sparkSession, factorial(len(filters)), len(filters)
    ends = spark.createDataFrame(
        [(mask, step, rank, sign) for mask, step, first, end in removal_intervals(filters)
         for rank, sign in ((first, 1), (end, -1)) if rank < orders], "mask int, step int, rank int, sign int")
    names = spark.createDataFrame([(rank, "".join(order)) for rank, order in enumerate(permutations(filters))],
                                  "rank int, filter_order string")
    letters = F.array(*(F.lit(f) for f in filters))
    fails = lambda i: F.col("mask").bitwiseAND(F.shiftleft(F.lit(1), i)) > 0
    totals = sets.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*(F.sum(F.when(fails(i), F.col("n")).otherwise(0)) for i in range(steps))).alias("failing"),
        F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(steps))).alias("alone"))

    changes = sets.join(F.broadcast(ends), "mask").select("part", "step", "rank", *((F.col(c) * F.col("sign")).alias(c) for c in COUNTS))
    # Ranks at which nothing changes need a row as well.
    grid = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in COUNTS))
    changes = changes.union(grid).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in COUNTS))

    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *(F.sum(c).over(up_to_rank).alias(c) for c in COUNTS))
    named = removed.join(F.broadcast(names), "rank").join(totals, "part").withColumn(
        "at", F.array_position(letters, F.substring("filter_order", F.col("step"), F.lit(1))).cast("int"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return named.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("n").over(so_far)).alias("kept"),
        F.col("n").alias("removed"),
        (F.element_at("failing", F.col("at")) - F.col("n")).alias("redundant"),
        F.element_at("alone", F.col("at")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "at")).alias("shapley"))


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """``docs`` with ``is_copy``: whether a smaller ``doc_id`` has the same ``digest``.

    Rows that repeat one ``doc_id`` do not make each other copies, and a row without ``doc_id`` is never one.
    """
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by both columns, the many copies of one text spread over all tasks.
    return docs.join(firsts, ["doc_id", "digest"], "left").withColumn("is_copy", F.col("first").isNull() & F.col("doc_id").isNotNull())


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five text filters, with one part for each ``source``.

    A document fails A with under 200 words, B if under half of its words are
    different, C if over 2% of its characters are capitals A-Z, D with any of
    ``#$%&*|``, and E if a document with a smaller ``doc_id`` has the same text.
    Words are runs without ASCII white space, and a null text is an empty one.  A
    document is good (or toxic) if any of its ``labels`` has ``quality`` (``toxic``) 1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", F.col("source").alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    measured = checkpointed(words.select(
        "doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        (F.size("words") < 200).alias("few_words"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("same_words"),
        (100 * (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))) > 2 * F.length("text")).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("symbols")))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = {"A": "few_words", "B": "same_words", "C": "capitals", "D": "symbols", "E": "is_copy"}
    return audit_filters(copies_of_earlier(measured).join(known, "doc_id", "left"), F.col("part"),
                         {name: F.col(column) for name, column in failed.items()}, F.col("good"), F.col("toxic"))
