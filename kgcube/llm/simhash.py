"""Near-duplicate documents by SimHash fingerprints, matched through Golay codes.

A fingerprint of 64 bits is cut into three segments of at most 23 bits.  The
binary Golay code assigns every 23-bit word to the one codeword within three
bits of it.  A segment's neighbours (itself and its one-bit changes) decode to
at most six codewords, and two segments that differ in up to two bits share
one of them.  If two fingerprints differ in at most four bits, then either two
segments differ in at most one bit each, or one segment is equal and the others
differ in two bits each; both cases give the pair a common key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed, connected_components
from kgcube.plans.workspace import new_run_dir

MOST_BITS = 4
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def text_fingerprint(text: bytes, words: int) -> int:
    """SimHash of the ``words``-word shingles (repeats included) of a text in lower case; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends[:-1]]
    last = ends[min(words, len(tokens)) - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts[part], last[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """The fingerprint of each text as a 64-bit integer; a null text counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words) for t in texts], pa.int64())
    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


class GolayKeys:
    """Keys of fingerprints such that any two within four bits of each other share one."""

    def __init__(self) -> None:
        bits = np.arange(23)
        self._flips = np.concatenate([[0], 1 << bits])
        self._errors = np.zeros(2048, np.int64)
        one = 1 << bits
        two = (one[:, None] | one[None, :]).ravel()
        for errors in ((two[:, None] | one[None, :]).ravel(), two, one, np.zeros(1, np.int64)):
            self._errors[self._syndrome(errors)] = errors

    @staticmethod
    def _syndrome(words: np.ndarray) -> np.ndarray:
        """The remainder of each word, read as a polynomial over two elements, by the generator."""
        rest = words.copy()
        for i in range(22, 10, -1):
            rest ^= np.where(rest >> i & 1, GENERATOR << (i - 11), 0)
        return rest

    def codewords(self, words: np.ndarray) -> np.ndarray:
        """The number (0 to 4095) of the codeword nearest to each word."""
        return (words ^ self._errors[self._syndrome(words)]) >> 11

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, codeword) for each word's distinct codewords around it."""
        found = np.sort(self.codewords(words[:, None] ^ self._flips[None, :]), axis=1)
        fresh = np.concatenate([np.ones((len(words), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
        return np.nonzero(fresh)[0], found[fresh]

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, key) for all keys of each fingerprint."""
        parts = [(fingerprints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
        nearest, around = [self.codewords(p) for p in parts], [self.nearby(p) for p in parts]
        index, keys = [], []
        for i in range(3):
            j = (i + 1) % 3
            (at_i, near_i), (at_j, near_j) = around[i], around[j]
            index += [at_i, at_j, at_j]
            keys += [i << 48 | near_i << 24 | nearest[j][at_i],
                     i << 48 | nearest[i][at_j] << 24 | near_j,
                     (3 + i) << 48 | parts[i][at_j] << 24 | near_j]
        return np.concatenate(index), np.concatenate(keys)


def spanning_links(fingerprints: np.ndarray, most_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links (index, indices) that connect all fingerprints within ``most_bits`` of each other, fewer than there are fingerprints."""
    links, rest = [], np.arange(len(fingerprints))
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            group = reached.pop()
            for one in group:
                near = np.bitwise_count(fingerprints[rest] ^ fingerprints[one]) <= most_bits
                if near.any():
                    links.append((one, rest[near]))
                    reached.append(rest[near])
                    rest = rest[~near]
    return links


def near_fingerprints(marks: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in up to ``most_bits`` bits.

    ``marks`` holds distinct fingerprints with an id each.  All links connect
    what belongs together, but a crowded key does not emit all of its pairs.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = GolayKeys()
        for batch in batches:
            ids, marks = (np.asarray(c) for c in batch.columns)
            for at in range(0, len(ids), 5_000):
                index, keys = keys_of(marks[at:at + 5_000])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, ids[at:][index], marks[at:][index])], names=["key", "id", "mark"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.array([np.asarray(c) for c in batch.columns])], axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rest = rows[:, cut:]
            yield links_of(rows[:, :cut])
        yield links_of(rest)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        keys, ids, marks = rows[0], rows[1], rows[2].astype(np.uint64)
        starts = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0] if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        pair = starts[sizes == 2]
        pair = pair[np.bitwise_count(marks[pair] ^ marks[pair + 1]) <= most_bits]
        a, b = [ids[pair]], [ids[pair + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = ids[start:start + size]
            for one, others in spanning_links(marks[start:start + size], most_bits):
                a.append(np.full(len(others), own[one]))
                b.append(own[others])
        links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    keys = marks.select("id", "mark").mapInArrow(keyed, "key long, id long, mark long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(matched, "a long, b long")


def _with_component(marks: DataFrame, most_bits: int) -> DataFrame:
    """``marks`` (distinct ``mark`` with an ``id`` each) with the smallest ``id`` reachable over links as ``component_id``."""
    groups = connected_components(near_fingerprints(marks, most_bits))
    return (marks.join(groups, marks.id == groups.node, "left")
            .select(*(marks[c] for c in marks.columns), F.coalesce("component", "id").alias("component_id")))


def _check_bits(most_bits: int) -> None:
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")


def simhash_groups(docs: DataFrame, words: int, most_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by fingerprints within ``most_bits`` bits.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (null, empty, white space) have fingerprint 0 and link like
    any other.  Repeated rows each give a row.  Rows with a null ``doc_id`` get
    the component of their fingerprint, null if nothing else has it.  Other
    columns are ignored.
    """
    _check_bits(most_bits)
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), words).alias("mark")))
    marks = checkpointed(marked.groupBy("mark").agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL"))
    named = checkpointed(_with_component(marks, most_bits).drop("id"))
    return marked.join(named, "mark", "left").select("doc_id", F.col("mark").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, words: int, most_bits: int) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``.

    Groups are made of rows, so of several rows with one ``doc_id`` and like
    texts only the first stays, and unlike texts all stay.  A row with a null
    ``doc_id`` stays if no row of its group has an id and no such row precedes
    it.  Texts without words are near duplicates of each other.

    Rows are numbered and stored in the cluster's shared folder, since a number
    must mean the same row each time it is read.
    """
    _check_bits(most_bits)
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "numbered-documents")
    (docs.select(F.struct(*docs.columns).alias("doc"), fingerprint(F.col("text"), words).alias("mark"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    numbered = spark.read.parquet(path)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    marks = checkpointed(numbered.groupBy("mark").agg(F.min(order).alias("first")).select("mark", F.col("first.row").alias("id"), "first"))
    kept = _with_component(marks, most_bits).groupBy("component_id").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
