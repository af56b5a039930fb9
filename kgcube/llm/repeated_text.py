"""Removing passages that an earlier document already has, exactly and at byte level.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id.  A document whose whole text an earlier one has goes as a whole and
takes no further part.  Three steps find the strings of all others without comparing documents:

1. Every string of 50 bytes is filed under the smallest hash of its 20-byte
   grams.  Equal strings share this mark, and neighbours mostly do too, so a
   document has one mark for some 16 bytes.  Marks of a single document end here.
2. The stretches of text under repeated marks go to the tasks of their marks.
   Each task builds a run-length index of its stretches: the runs of their
   Burrows-Wheeler transform, and samples at the ends of runs of suffixes that
   agree in 50 bytes, with the smallest document of each.  Repetitive text has
   few runs, and after the build nothing is held but runs and samples.
3. All stretches stream backward through the index at once; the sample at each
   step tells the first document that holds the string starting there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgcube.operators.lookup import lookup_table

LENGTH = 50
GRAM = 20
#: Stretches are cut at so many strings; texts that repeat a few bytes would else give stretches without end.
LONGEST_STRETCH = 400
#: Bytes of stretches in one index; smaller ones stay in a core's cache while they are built and read.
INDEX_BYTES = 1 << 17
#: Marks with more documents are filed again by whole strings, which need no index and no memory.
CROWDED = 20_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _SPREAD
    return values ^ values >> np.uint64(29)


def _grams(text: bytes) -> np.ndarray:
    """A hash of every 20-byte gram."""
    eights = np.empty(len(text) - 7, np.uint64)
    for i in range(min(8, len(eights))):
        eights[i::8] = np.frombuffer(text, "<u8", (len(text) - i) // 8, i)
    n = len(text) - GRAM + 1
    return _mix(_mix(_mix(eights[:n]) ^ eights[8:8 + n]) ^ eights[GRAM - 8:GRAM - 8 + n])


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mark, first string, end) of every stretch of neighbouring 50-byte strings with one mark; marks are even."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, width = _grams(text), LENGTH - GRAM + 1
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    cuts = np.nonzero(least[1:] != least[:-1])[0] + 1
    starts = np.concatenate([[0], cuts])
    ends = np.append(cuts, len(least))
    if (ends - starts).max() > LONGEST_STRETCH:
        starts = np.concatenate([np.arange(a, b, LONGEST_STRETCH) for a, b in zip(starts, ends)])
        ends = np.append(starts[1:], len(least))
    return least[starts].view(np.int64) & ~1, starts, ends


def _sorted(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys of so many bits, equal ones by place, and the keys in it."""
    place = np.uint64(len(keys).bit_length())
    if bits + int(place) > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # With its place in the low bits a key can be sorted by value, which is much faster than sorting places.
    ordered = np.sort(keys << place | np.arange(len(keys), dtype=np.uint64))
    return (ordered & (np.uint64(1) << place) - np.uint64(1)).view(np.int64), ordered >> place


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])


def _sorted_suffixes(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, equal ones by place, and whether each differs in its first 50 bytes from the one before.

    Symbol 0 ends a string, and ``left`` tells how far away it is.  The first
    round sorts by as many symbols as fit a key; each later one doubles how many
    count, and takes only the suffixes that still agree with others.
    """
    bits, place = int(symbols.max()).bit_length(), len(symbols).bit_length()
    known = max(1, min((64 - place) // bits, LENGTH))
    keys = single = symbols.astype(np.uint64)
    for i in range(1, known):
        keys = (single << np.uint64(i * bits) | np.append(keys[1:], np.uint64(0))) * (symbols > 0)
    bits *= known
    order, tied = np.arange(len(symbols)), np.arange(len(symbols))
    rank, fresh, differs = np.empty(len(symbols), np.uint32), np.empty(len(symbols), bool), None
    while True:
        by, keys = _sorted(keys, bits)
        own, new = order[tied][by], _changes(keys)
        order[tied], fresh[tied] = own, new
        rank[own] = np.maximum.accumulate(tied * new)
        if known == LENGTH:
            differs = fresh.copy()
        tied = tied[~(new & np.append(new[1:], True))]
        tied = tied[left[order[tied]] >= known]
        if not len(tied):
            return order, fresh if differs is None else differs
        step = min(known, LENGTH - known) if known < LENGTH else known
        own = order[tied]
        keys, bits = rank[own].astype(np.uint64) << np.uint64(place) | rank[own + step], 2 * place
        known += step


class _Heads:
    """The first rows of runs as one bit a row, with counts that tell the run of any row."""

    def __init__(self, heads: np.ndarray):
        self._bits = np.packbits(np.append(heads, np.zeros(-len(heads) % 64, bool)), bitorder="little").view("<u8")
        counts = np.bitwise_count(self._bits)
        self._before = np.cumsum(counts, dtype=np.int64) - counts - 1

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        word = rows >> 6
        return self._before[word] + np.bitwise_count(self._bits[word] << (~rows & 63).view(np.uint64))


class RunLengthIndex:
    """Run-length Burrows-Wheeler index of several strings, with the first document of every 50-byte string."""

    def __init__(self, strings: list[bytes], documents: np.ndarray):
        """``documents`` holds the smallest document of each string."""
        lengths = np.array([len(s) for s in strings], np.int64)
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        ends = np.cumsum(lengths + 1) - 1
        # Only the bytes that occur get a symbol, so that more symbols fit a key.
        symbols = np.cumsum(np.bincount(text, minlength=256) > 0).astype(np.uint16)[text]
        symbols[ends] = 0
        order, differs = _sorted_suffixes(symbols, (np.repeat(ends, lengths + 1) - np.arange(len(text))).astype(np.int32))
        before = symbols[order - 1]
        # Within a run of equal preceding bytes, the step to the byte before moves all rows alike.
        heads = _changes(before)
        runs = np.nonzero(heads)[0]
        sizes = np.diff(np.append(runs, len(order)))
        by_symbol = np.argsort(before[runs], kind="stable")
        target = np.empty(len(runs), np.int64)
        target[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self._runs, self._shift = _Heads(heads), target - runs
        self._samples = _Heads(differs)
        self._first = np.minimum.reduceat(np.repeat(documents, lengths + 1)[order], np.nonzero(differs)[0])
        self.runs, self._lengths = len(runs), lengths

    def first_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """For every 50-byte string, by string and place: its first document; and where each string's part starts."""
        counts = self._lengths - LENGTH + 1
        offsets = np.cumsum(counts) - counts
        first = np.empty(counts.sum(), np.int64)
        # Longest first, so that those still going are always the foremost.
        rows = np.argsort(-self._lengths, kind="stable")
        ends = (offsets + self._lengths)[rows]
        going = len(rows) - np.cumsum(np.bincount(self._lengths))
        for step, n in enumerate(going[:-1].tolist(), 1):
            rows = rows[:n]
            rows = rows + self._shift[self._runs.run_of(rows)]
            if step >= LENGTH:
                first[ends[:n] - step] = self._first[self._samples.run_of(rows)]
        return first, offsets


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed tightly, as they are shuffled whole."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([pack(t.as_py()) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], texts, batch["digest"]], names=["doc_id", "text", "digest"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mark, doc_id``: every mark of every document once."""
    for batch in batches:
        marks, ids, size = [], [], 0
        for doc_id, text, is_copy in zip(batch["doc_id"], batch["text"], batch["is_copy"]):
            if is_copy.as_py() or not doc_id.is_valid:
                continue
            own = np.unique(stretches(zstandard.decompress(text.as_py()))[0])
            marks.append(own)
            ids.append(np.full(len(own), doc_id.as_py(), np.int64))
            size += len(own)
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(np.concatenate(ids))], names=["mark", "doc_id"])
                marks, ids, size = [], [], 0
        if marks:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(np.concatenate(ids))], names=["mark", "doc_id"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mark, part, doc_id, row, place``: the text of every stretch under a repeated mark."""
    names = ["mark", "part", "doc_id", "row", "place"]
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, row, text, is_copy, repeated, crowded in zip(*batch.columns):
            if is_copy.as_py() or not repeated.is_valid:
                continue
            doc_id, row, text = doc_id.as_py(), row.as_py(), zstandard.decompress(text.as_py())
            marks, starts, ends = stretches(text)
            known = np.asarray(repeated.values)
            hot = known[np.asarray(crowded.values).astype(bool)]
            own = np.isin(marks, known)
            for mark, start, end, is_hot in zip(marks[own].tolist(), starts[own].tolist(), ends[own].tolist(), np.isin(marks[own], hot).tolist()):
                if is_hot:
                    strings = [text[i:i + LENGTH] for i in range(start, end)]
                    rows += [(xxhash.xxh64_intdigest(s) - (1 << 63) | 1, s, doc_id, row, start + i) for i, s in enumerate(strings)]
                else:
                    rows.append((mark, text[start:end - 1 + LENGTH], doc_id, row, start))
            if len(rows) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, row, start, end``: the bytes covered by strings that an earlier document has.

    Rows come sorted by mark, text and document.  An index takes all stretches
    of some marks.  An odd mark has a single string, which may go on and on;
    only its first document is held.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in (whole.slice(at, 2_000) for whole in batches for at in range(0, len(whole), 2_000)):
        held.append(batch)
        size += batch.column(1).nbytes
        if size > INDEX_BYTES:
            rows = pa.Table.from_batches(held).combine_chunks()
            marks = np.asarray(rows.column(0).combine_chunks())
            cut = int(np.searchsorted(marks, marks[-1]))
            if cut:
                yield _spans_of(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), rows.slice(cut).nbytes
            elif marks[0] & 1 and rows.column(1)[0] == rows.column(1)[-1]:
                yield _spans_of(rows)
                held, size = rows.slice(0, 1).to_batches(), 0
    if held:
        yield _spans_of(pa.Table.from_batches(held).combine_chunks())


def _spans_of(rows: pa.Table) -> pa.RecordBatch:
    ids, sources, places = (np.asarray(rows.column(i).combine_chunks()) for i in (2, 3, 4))
    parts = rows.column(1).combine_chunks().dictionary_encode()
    owner = np.asarray(parts.indices)
    strings, earliest = parts.dictionary.to_pylist(), np.full(len(parts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, owner, ids)
    first, offsets = RunLengthIndex(strings, earliest).first_documents() if strings else (np.empty(0, np.int64),) * 2
    counts = np.array([len(s) - LENGTH + 1 for s in strings], np.int64)[owner]
    begins = np.cumsum(counts) - counts
    string = np.repeat(offsets[owner] - begins, counts) + np.arange(counts.sum())
    gone = first[string] < np.repeat(ids, counts)
    row = np.repeat(np.arange(len(ids)), counts)
    fresh = gone & np.concatenate([[True], ~gone[:-1] | (row[1:] != row[:-1])])[:len(gone)]
    final = gone & np.concatenate([~gone[1:] | (row[1:] != row[:-1]), [True]])[:len(gone)]
    at = np.arange(len(gone)) - np.repeat(begins, counts) + np.repeat(places, counts)
    own = row[fresh]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[own], sources[own], at[fresh], at[final] + LENGTH)],
                                      names=["doc_id", "row", "start", "end"])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, len(batch), 2_000):
            ids, texts, found, copies = batch.slice(at, 2_000).columns
            removed, kept, sizes = [], [], []
            for text, spans, is_copy in zip(texts, found, copies):
                text, ends = zstandard.decompress(text.as_py()), 0
                sizes.append(len(text))
                spans = [(s["start"], s["end"]) for s in spans.as_py() or ()]
                spans = [(0, len(text))] if is_copy.as_py() and len(text) >= LENGTH else _merged(spans)
                parts = []
                for start, end in spans:
                    parts.append(text[ends:start])
                    ends = end
                removed.append([{"start": s, "end": e} for s, e in spans])
                kept.append(b"".join(parts) + text[ends:])
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    ``removed`` lists the maximal removed runs (start, end) in bytes of the
    UTF-8 text and ``kept`` holds the other bytes; a run may cut a character of
    several bytes.  Strings are judged on the input, overlaps count, and no
    string crosses documents.  A null text counts as empty.  Rows of one
    ``doc_id`` never remove text from each other; rows without one keep theirs
    and remove none.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("digest", F.md5("text"))
    texts = rows.mapInArrow(_compressed, "doc_id long, text binary, digest string").withColumn("row", F.monotonically_increasing_id())
    texts = (texts.join(_copies(rows.select("doc_id", "digest")), "doc_id", "left")
             .select("doc_id", "row", "text", F.expr("coalesce(array_contains(copies, digest), false)").alias("is_copy")))
    mark = Window.partitionBy("mark")
    # All three uses of the texts take the same columns and rows, so that they share one shuffle.
    repeated = (texts.mapInArrow(_marked, "mark long, doc_id long")
                .withColumns({"low": F.min("doc_id").over(mark), "high": F.max("doc_id").over(mark), "n": F.count("*").over(mark)})
                .filter("low < high").groupBy("doc_id")
                .agg(F.collect_list("mark").alias("marks"), F.collect_list(F.expr(f"int(n > {CROWDED})")).alias("crowded")))
    spans = (texts.join(repeated, "doc_id", "left").select("doc_id", "row", "text", "is_copy", "marks", "crowded")
             .mapInArrow(_cut_out, "mark long, part binary, doc_id long, row long, place long")
             .repartition("mark").sortWithinPartitions("mark", "part", "doc_id")
             .mapInArrow(_repeated_spans, "doc_id long, row long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("row", "start", "end")).alias("spans")))
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", F.expr("filter(spans, s -> s.row = row)").alias("spans"), "is_copy")
            .mapInArrow(_without_spans, "doc_id long, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary"))


def _copies(digests: DataFrame) -> DataFrame:
    """``doc_id, copies``: the digests of its texts that a document with a smaller id has too."""
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return (digests.join(lookup_table(firsts, "digest"), "digest").filter("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("digest").alias("copies")))
