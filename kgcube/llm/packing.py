"""Packing documents into training sequences without padding or mixed documents.

Each document's tokens are cut into pieces whose lengths are powers of two
(its length written in binary, with full-length pieces first).  A piece is a
sequence of its own, so no sequence crosses documents and none is padded;
batches are drawn from one length at a time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.llm.common import by_document, utf8_texts
from kgcube.llm.tokens import word_encoder


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in range(longest.bit_length() - 1, -1, -1) if rest >> i & 1]


def pack_powers_of_two(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``start`` is the
    piece's place in its document and ``length`` names its bucket.  Every
    document ends with ``end_id``, so an empty or null text gives one sequence
    of length 1.  Repeated documents are packed each time they occur, and a
    null ``doc_id`` stays null.  Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def make():
        encoder = word_encoder(tokenizer_file)

        def pieces(doc_id, text):
            ids = encoder.encode(text.decode("utf-8", "replace")) + end
            n, start = len(ids) // 4, 0
            for length in binary_lengths(n, longest):
                yield doc_id, start, length, ids[4 * start:4 * (start + length)], n
                start += length
        return pieces

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])
    pieces = utf8_texts(docs).mapInArrow(by_document(make, schema, 4_000),
                                         "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_sequences(packed: DataFrame, path: str) -> None:
    """Write sequences to a new folder, one subfolder per length, for batches of equal length."""
    packed.write.partitionBy("length").parquet(path)
