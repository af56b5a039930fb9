"""Word probabilities against every segmentation written out, and text scores against word counts."""

import os
from collections import Counter
from math import exp, log, log10

import pytest
from pyspark.sql import functions as F

from kgcube.llm.lattice import BYTES, END, Lattice, SubwordModel, score_texts, score_words, vocabulary_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_segmentation(text, score):
    if not text:
        return 1.0
    whole = sum(score[text[:n]] * every_segmentation(text[n:], score) for n in range(1, len(text) + 1) if text[:n] in score)
    own = 1.0
    for b in text[0].encode():
        own *= score[BYTES[b]]
    return whole + own * every_segmentation(text[1:], score)


def test_words_sum_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "é"]
    score = {p: 0.5 / 256 for p in BYTES} | {p: 0.05 for p in pieces} | {END: 0.1}
    lattice = Lattice(score)
    for word in ("a", "abab", "ababéba", "c", "日a"):
        assert exp(lattice.word(word.encode())) == pytest.approx(every_segmentation("▁" + word, score))
    counts = Counter()
    lattice.expect(b"abab", 2, counts)
    letters = sum(n * (1 if p in BYTES[:256] and p != "▁" else len(p)) for p, n in counts.items() if p not in BYTES)
    assert letters + sum(n for p, n in counts.items() if p == BYTES["a".encode()[0]] or p == BYTES["b".encode()[0]]) + counts[BYTES[0xE2]] == pytest.approx(10)


def test_words_in_arrays_equal_words_one_by_one():
    pieces = vocabulary_pieces(VOCABULARY)
    weights = {p: 1 / (i + 3) for i, p in enumerate(pieces)}
    lattice = Lattice({p: w / sum(weights.values()) for p, w in weights.items()})
    words = ["a", "the", "cat", "café", "日本語", "𝄞x", "</s>", "<0x41>", "retention", "stations", "x" * 63, "x" * 64, "retention" * 40]
    words = [w.encode() for w in words] + [b"\xff\xfe"]
    assert lattice.words(words) == pytest.approx([lattice.word(w) for w in words])
    assert list(lattice.words([])) == []
    counts, together, single = list(range(1, len(words) + 1)), Counter(), Counter()
    lattice.expect_all(words, counts, together)
    for word, count in zip(words, counts):
        lattice.expect(word, count, single)
    assert {p: n for p, n in together.items() if n > 1e-9} == pytest.approx({p: n for p, n in single.items() if n > 1e-9})


def test_scores(spark):
    texts = ["The cat sat on the mat", "the dog\tsat", "", None, "a zebra sat", "The cat sat on the mat", "long " * 20_000, "x" * 5_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "the cat", "x")], "doc_id long, text string, word string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") == 4, VOCABULARY).collect()}
    words = {i: (t or "").lower().split() for i, t in enumerate(texts)} | {None: ["the", "cat"]}
    counts = Counter(w for i, ws in words.items() if i != 4 for w in [*ws, END])
    for i, ws in words.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i == 4, len(ws) + 1, sum(counts[w] > 0 for w in [*ws, END]), counts.total())
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in [*ws, END]))
        assert r.score < 0
    assert score_texts(docs.limit(0), F.lit(False), VOCABULARY).count() == 0


def test_learning_raises_the_probability_of_unseen_text(spark):
    words = spark.createDataFrame([(b"retention", 50), (b"station", 40), (b"ration", 30)], "word binary, count long")
    plain = {p: 1 / (i + 3) for i, p in enumerate(vocabulary_pieces(VOCABULARY))}
    total = sum(plain.values())
    learned = Lattice(SubwordModel(words, 10, VOCABULARY).probabilities)
    assert learned.word(b"tention") > Lattice({p: w / total for p, w in plain.items()}).word(b"tention") + log(10)


def test_training_words_are_pieces_of_their_own(spark):
    counts = {b"zxqvkjwp": 60, b"the": 30, b"once": 1, b"unseen": 0}
    words = spark.createDataFrame(list(counts.items()), "word binary, count long")
    pieces = SubwordModel(words.filter("count > 0"), 5, VOCABULARY).probabilities
    lattice = Lattice(pieces)
    for r in score_words(words, pieces, 91, 3).collect():
        n = counts[bytes(r.word)]
        assert exp(r.score) == pytest.approx(3 / 94 * exp(lattice.word(bytes(r.word))) + n / 94 * (1 - pieces[END]))


def test_scores_follow_the_counts_of_whole_words(spark):
    docs = spark.createDataFrame([(i, "zxqvkjwp " * 20 + "pwjkvqxz") for i in range(10)] + [(10, "zxqvkjwp"), (11, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 10, VOCABULARY).collect()}
    assert score[10] - score[11] == pytest.approx(log10(200 / 212), abs=0.01)
