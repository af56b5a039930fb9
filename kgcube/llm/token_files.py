"""Token ids as flat binary files that training jobs can map into memory.

A file holds the ids of consecutive documents as little-endian unsigned
integers (two bytes each for vocabularies of up to 65,536 ids, else four),
every document closed by id 0.  Behind them come one 16-byte record per
document (``doc_id``, end of the document in ids from the file's start) and a
last record (a mark, number of documents), all 64-bit little-endian.  Files are
numbered in ascending ``doc_id`` order; a file's base is the sum of the ids of
the files before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.llm.common import utf8_texts
from kgcube.llm.tokens import word_encoder

MARKS = {2: b"flatids2", 4: b"flatids4"}
#: Stands for a null doc_id.
NO_ID = -(1 << 63)


def _id_width(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text and write the files to the new folder ``path``.

    A null or empty text has only its closing id.  Repeated rows are written
    each time; null ids come first.  Other columns are ignored.  An empty
    table gives a folder without token files.
    """
    width = _id_width(tokenizer_file)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The text writer closes each line with zero bytes: the closing id of a document,
        # and the high bytes, always zero, of a record's second number.
        encoder, index, end = word_encoder(tokenizer_file, f"<u{width}"), [], 0
        batch_of = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=["value"])
        for batch in batches:
            ids, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(encoder.encode(text.as_py().decode("utf-8", "replace")))
                size += len(ids[-1])
                end += len(ids[-1]) // width + 1
                index.append((NO_ID if doc_id is None else doc_id, end))
                if size > 8 << 20:
                    yield batch_of(ids)
                    ids, size = [], 0
            yield batch_of(ids)
        if index:
            records = np.array(index, dtype="<i8").tobytes() + MARKS[width] + len(index).to_bytes(8, "little")
            yield batch_of([records[i:i + 16 - width] for i in range(0, len(records), 16)])

    ordered = utf8_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(lines, "value binary").select(F.col("value").cast("string"))
     .write.text(path, lineSep="\0" * width))


def split_file(content) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document ids and document ends of one file, as views of ``content`` without copies."""
    mark, n = bytes(content[-16:-8]), int.from_bytes(bytes(content[-8:]), "little")
    width = next(w for w, m in MARKS.items() if m == mark)
    at = len(content) - 16 * (n + 1)
    index = np.frombuffer(content, "<i8", 2 * n, at).reshape(n, 2)
    return np.frombuffer(content, f"<u{width}", at // width), index[:, 0], index[:, 1]


def map_file(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``split_file`` over a file on a mounted disk, mapped into memory instead of read."""
    return split_file(np.memmap(path, mode="r"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit, little-endian).

    ``start`` counts the ids of all documents before it.  Only one number per
    file reaches the Spark driver, to add up the files' bases.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    number = lambda p: int(re.search(r"part-(\d+)", p.rsplit("/", 1)[1])[1])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(number(p.as_py()), len(split_file(c.as_buffer())[0])) for p, c in zip(*batch.columns) if len(c.as_buffer())]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["file", "n"])

    counts = sorted(map(tuple, files.mapInArrow(sizes, "file long, n long").collect()))
    bases = dict(zip([f for f, _ in counts], np.cumsum([0, *(n for _, n in counts)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, c in zip(*batch.columns):
                if not len(c.as_buffer()):
                    continue
                ids, doc_ids, ends = split_file(c.as_buffer())
                starts, base = np.concatenate([[0], ends[:-1]]), bases[number(p.as_py())]
                for i in range(0, len(ends), 2_000):
                    part = slice(i, i + 2_000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if d == NO_ID else d for d in doc_ids[part].tolist()], pa.int64()),
                        pa.array(starts[part] + base, pa.int64()),
                        pa.array(ends[part] - starts[part], pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
