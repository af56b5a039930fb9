"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.plans.workspace import new_run_dir, shared_dir


def utf8_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, which tells Spark its size before it plans a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def by_document(make: Callable[[], Callable[[int | None, bytes], Iterable[tuple]]], schema: pa.Schema,
                flush_rows: int = 20_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that turns each (doc_id, text) into rows.

    ``make`` runs once in every task and returns the function applied to each
    document, so tables and caches are built once.  Rows leave in small batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = make()
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                rows.extend(rows_of(doc_id.as_py(), text.as_py()))
                if len(rows) >= flush_rows:
                    yield _batch(rows, schema)
                    rows = []
        if rows:
            yield _batch(rows, schema)
    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (smallest index of each component) after linking ``a[i]`` with ``b[i]``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its smallest node.

    Alternates large-star and small-star steps: each node's links move to its
    smallest neighbour until every component is one star.  The links of a
    chain of any length shrink to a star in a logarithmic number of steps.
    """
    def oriented(e: DataFrame) -> DataFrame:
        return (e.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def rewired(e: DataFrame, least: DataFrame) -> DataFrame:
        return e.join(least, "a")

    stars, before = checkpointed(oriented(links)), None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        before = size
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = oriented(rewired(both, least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = rewired(large, least)
        stars = checkpointed(oriented(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                                      .union(small.select("a", "least"))))
