"""Finding benchmark passages in documents, with a bounded number of edits.

A passage of n characters that occurs with at most k edits shares at least
n + 1 - q(k + 1) of its character q-grams with the document (the q-gram lemma),
and all of them lie on neighbouring diagonals, since edits shift positions by at
most k.  Shared q-grams are counted in overlapping bands of diagonals.  Only
bands that reach the bound are aligned, and the alignment decides.

Texts are compared in lower case (ASCII letters) with each run of white space
as one space, as UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a q-gram; shorter passages have none and cannot be searched.
Q = 12
#: Shorter passages are common phrases, too little evidence to drop a document.
LEAST_LENGTH = 40
#: Passages are searched in blocks of about so many bytes, which bounds what is sent to executors.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def qgrams(text: bytes) -> np.ndarray:
    """A 64-bit hash of every q-gram, by position."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eights = np.empty(len(text) - 7, np.uint64)
    for i in range(min(8, len(eights))):
        eights[i::8] = np.frombuffer(text, "<u8", (len(text) - i) // 8, i)
    return (eights[:n] * _SPREAD ^ eights[Q - 8:]) * _SPREAD


class PassageIndex:
    """The q-grams of a block of passages, for searching documents."""

    def __init__(self, passages: list[tuple[int, bytes]], edit_rate: float, least_length: int = Q):
        self.passages = [(i, t) for i, t in ((i, normalized(t)) for i, t in passages) if len(t) >= max(least_length, Q)]
        lengths = np.array([len(t) for _, t in self.passages], np.int64)
        self._edits = np.minimum((edit_rate * lengths).astype(np.int64), lengths // Q - 1)
        self._least = lengths + 1 - Q * (self._edits + 1)
        self._shift = np.array([int(k).bit_length() for k in self._edits], np.int64)
        grams = [qgrams(t) for _, t in self.passages]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self._owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self._place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order].astype(np.int64)
        self._grams, self._first, self._count = np.unique(every[order], return_index=True, return_counts=True)
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._grams >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, text: bytes) -> list[tuple[int, int]]:
        """(passage, first diagonal) of every band with enough shared q-grams."""
        grams = qgrams(text)
        at = np.nonzero(self._maybe[grams >> np.uint64(64 - _FILTER_BITS)])[0]
        if not len(at) or not len(self._grams):
            return []
        found = np.minimum(np.searchsorted(self._grams, grams[at]), len(self._grams) - 1)
        same = self._grams[found] == grams[at]
        at, found = at[same], found[same]
        count = self._count[found]
        hits = np.repeat(self._first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner = self._owner[hits]
        # Diagonals start below zero when a passage is cut at the start of the document.
        band = np.repeat(at, count) - self._place[hits] + (1 << 40) >> self._shift[owner]
        keys, totals = np.unique(np.concatenate([owner << 42 | band, owner << 42 | band - 1]), return_counts=True)
        owner, band = keys >> 42, keys & (1 << 42) - 1
        enough = totals >= self._least[owner]
        return [(int(p), (int(b) << int(self._shift[p])) - (1 << 40)) for p, b in zip(owner[enough], band[enough])]

    def align(self, text: bytes, passage: int, diagonal: int) -> tuple[int, int, int]:
        """(edits, start, end) of the passage's best place on the band's diagonals."""
        item, width = np.frombuffer(self.passages[passage][1], np.uint8), 2 << int(self._shift[passage])
        low, high = diagonal, diagonal + width + len(item)
        around = np.zeros(high - low, np.int64) - 1
        a, b = max(low, 0), min(high, len(text))
        around[a - low:b - low] = np.frombuffer(text, np.uint8, max(0, b - a), a)
        # A cell holds its edits and, in the low half, where its alignment starts on the first row.
        edit, steps = 1 << 32, np.arange(width) << 32
        row = np.arange(width, dtype=np.int64)
        for i, letter in enumerate(item):
            above, row = row, row + np.where(around[i:i + width] == letter, 0, edit)
            row[:-1] = np.minimum(row[:-1], above[1:] + edit)
            row = np.minimum.accumulate(row - steps) + steps
        end = int(np.argmin(row))
        edits, start = int(row[end]) >> 32, int(row[end]) & edit - 1
        return edits, max(0, low + start), min(len(text), low + end + len(item))

    def search(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every passage found; one entry where bands overlap."""
        flat, best = normalized(text), []
        for passage, diagonal in self.candidates(flat):
            edits, start, end = self.align(flat, passage, diagonal)
            if edits <= self._edits[passage]:
                best.append((edits, start, end, passage))
        kept: list[tuple[int, int, int, int]] = []
        for edits, start, end, passage in sorted(best):
            if all(p != passage or start >= e or end <= s for _, s, e, p in kept):
                kept.append((edits, start, end, passage))
        if not kept:
            return []
        places = _original_places(text)
        return sorted((self.passages[p][0], int(places[s]), int(places[e - 1]) + 1, k) for k, s, e, p in kept)


def _original_places(text: bytes) -> np.ndarray:
    """For each byte of the normalized text, the code point it has in the original text."""
    places = [np.arange(m.start(), m.end() + 1) for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    points = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return np.append(points, len(points))[np.concatenate(places)]


def _blocks(passages: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The passages in blocks of bounded size, split by a hash of their text."""
    items = passages.select("item_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for i in range(blocks):
        yield [(r.item_id, bytes(r.text)) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()]


def _passages_in(text: Column, block: list[tuple[int, bytes]], edit_rate: float, least_length: int = Q) -> Column:
    match = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])

    @F.arrow_udf("array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(block, edit_rate, least_length)
        for texts in batches:
            yield pa.array([[dict(zip(("item_id", "start", "end", "edits"), m)) for m in index.search(t.as_py())] for t in texts],
                           pa.list_(match))
    return search(F.coalesce(text, F.lit("")).cast("binary"))


def find_passages(docs: DataFrame, passages: DataFrame, edit_rate: float = 0.05) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: a row for each place where a passage occurs in a document.

    ``passages`` has ``item_id`` and ``text``; a passage of n bytes may have up
    to ``edit_rate * n`` edits, but fewer than ``n / 12`` rounded down.  ``start``
    and ``end`` count code points of the document's text.  Null texts and
    passages under 12 bytes match nothing.  A
    passage listed under several ids is found under each.  Repeated documents
    each give their rows, a null ``doc_id`` stays null, and other columns are
    ignored.
    """
    found = None
    for block in _blocks(passages):
        rows = (docs.select("doc_id", F.explode(_passages_in(F.col("text"), block, edit_rate)).alias("match"))
                .select("doc_id", "match.*"))
        found = rows if found is None else found.union(rows)
    if found is None:
        return docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("item_id", "start", "end", "edits"))).limit(0)
    return found


def drop_contaminated(docs: DataFrame, passages: DataFrame, edit_rate: float = 0.05, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The rows of ``docs`` that hold none of the passages of ``least_length`` bytes or more; nothing is shuffled."""
    for block in _blocks(passages):
        docs = docs.filter(F.size(_passages_in(F.col("text"), block, edit_rate, least_length)) == 0)
    return docs
