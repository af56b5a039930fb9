"""Packed sequences and token files hold exactly the ids of the tokenizer, for every kind of text."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kgcube.llm.packing import binary_lengths, pack_powers_of_two, write_sequences
from kgcube.llm.token_files import map_file, read_token_files, write_token_files
from kgcube.llm.tokens import word_encoder
from tests.llm.brute import documents

FILES = Path(os.environ["TOKENIZER_DIR"])
TEXTS = ["Plain words, and more words.", "", None, "  two  spaces \n\n and\tlines \n", "don't we'll 123 +42", "é è é  x y \x1c z",
         "<|endoftext|> is text", "word " * 3000, "x" * 20_000, "!!!", "!", " ", "\n", "日本語 テキスト", "Plain words, and more words."]


def expected_ids(name, text, end):
    tokenizer = Tokenizer.from_file(str(FILES / name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_pieces_are_powers_of_two_and_rebuild_each_document(spark, scratch):
    packed = pack_powers_of_two(documents(spark, TEXTS).withColumn("length", F.lit("clash")), str(FILES / "word_bpe_49k.json"), 1)
    rows = packed.collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = expected_ids("word_bpe_49k.json", text, 1)
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)]).tolist()[:-1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0 and p.doc_tokens == len(ids) for p in pieces)
    assert len({r.sequence_id for r in rows}) == len(rows)
    write_sequences(packed, f"{scratch}/sequences")
    assert spark.read.parquet(f"{scratch}/sequences").filter("octet_length(ids) <> 4 * length").count() == 0


def test_binary_lengths():
    assert binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert binary_lengths(1, 2048) == [1]
    with pytest.raises(ValueError):
        pack_powers_of_two(None, "", 0, longest=1000)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip(spark, scratch, name):
    order = np.random.default_rng(1).permutation(len(TEXTS)).tolist()
    docs = spark.createDataFrame([(i * 10, TEXTS[i], "x") for i in order], "doc_id long, text string, value string")
    write_token_files(docs, str(FILES / name), f"{scratch}/ids")
    rows = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = expected_ids(name, text, 0)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    mapped = [map_file(str(f)) for f in sorted(Path(f"{scratch}/ids").glob("part-*")) if f.stat().st_size]
    assert np.concatenate([m[0] for m in mapped]).astype("<u4").tobytes() == b"".join(bytes(r.ids) for r in rows)


def test_token_files_with_null_and_repeated_ids_or_no_rows(spark, scratch):
    docs = spark.createDataFrame([(7, "a b"), (None, "c"), (7, "a b"), (-3, None)], "doc_id long, text string")
    write_token_files(docs, str(FILES / "byte_bpe_50k.json"), f"{scratch}/odd")
    rows = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (-3, 2, 1), (7, 3, 3), (7, 6, 3)]
    write_token_files(docs.limit(0), str(FILES / "byte_bpe_50k.json"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack_powers_of_two(docs.limit(0), str(FILES / "word_bpe_49k.json"), 1).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_of_mixed_parts_are_encoded_as_a_whole(name):
    parts = [" ", " ", " ", "\n", "\t", "a", "B", "é", "É", "İ", "Σ", "1", ".", "!", "'s", "don't", "\x01", "\x1c", "\xa0", "日", "the", "x,y"]
    tokenizer, rng = Tokenizer.from_file(str(FILES / name)), np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 14)))
        assert word_encoder(str(FILES / name)).encode(text) == np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_tasks_of_a_worker_share_the_words_they_know():
    assert word_encoder(str(FILES / "byte_bpe_50k.json"), "<u2") is word_encoder(str(FILES / "byte_bpe_50k.json"), "<u2")
