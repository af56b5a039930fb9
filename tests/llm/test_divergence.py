"""Counts of the base rules against a plain version; texts unlike their language are set apart."""

import math
import random
import re

from kgcube.llm.divergence import judge_texts
from tests.llm.brute import documents

WORDS = ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"]


def prose(rng, n, ending=""):
    made_up = lambda: "".join(rng.choice(["ba", "lo", "mi", "ter", "on", "sh"]) for _ in range(rng.randint(2, 5)))
    words = [rng.choice(WORDS) if rng.random() < 0.4 else made_up() for _ in range(n)]
    return " ".join(w + ending for w in words)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)),
            len(covered), failed)


def test_counts_match_and_odd_texts_go(spark):
    rng = random.Random(3)
    clean = [prose(rng, rng.randint(60, 400)) for _ in range(60)]
    junk = [prose(rng, 120, "###"), prose(rng, 200).upper(), " | ".join(prose(rng, 100).split()), "1 22 333 4444 " * 3 + prose(rng, 60, "7")]
    rare = [None, "", " \n\t", "one", "a b c a b c", "x\nx\n x\nx \n\nx", "Ünï cödé \U0001F600 " * 30, "same words here " * 40, "é" * 100_000, prose(rng, 30_000)]
    texts = clean + junk + rare
    docs = documents(spark, texts).selectExpr("*", "'clash' as known", "1 as n_words").repartition(3)
    found = {r.doc_id: r for r in judge_texts(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text) if i != len(texts) - 1 else r.n_words == 30_000
    assert all(found[i].kept for i in range(len(clean)))
    assert not any(found[i].kept for i in range(len(clean), len(clean) + len(junk)))
    assert found[len(texts) - 1].kept


def test_distance_of_two_histograms(spark):
    from pyspark.sql import functions as F

    from kgcube.llm.divergence import squared_distance
    row = spark.sql("SELECT array(1L, 1L, 0L) AS a, array(1.0D, 0.0D, 3.0D) AS b")
    p, q = (0.5, 0.5, 0.0), (0.25, 0.0, 0.75)
    want = sum((x * math.log2(2 * x / (x + y)) if x else 0) + (y * math.log2(2 * y / (x + y)) if y else 0) for x, y in zip(p, q)) / 2
    assert abs(row.select(squared_distance(F.col("a"), F.col("b"))).first()[0] - want) < 1e-12


def test_no_reference_and_no_rows(spark):
    assert judge_texts(documents(spark, [])).count() == 0
    few = documents(spark, [" ".join(f"w{i}" for i in range(70))] * 2).selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "CAST(NULL AS STRING) AS lang")
    rows = judge_texts(few).collect()
    assert [(r.doc_id, r.kept, r.word_distance) for r in rows] == [(None, True, None)] * 2
