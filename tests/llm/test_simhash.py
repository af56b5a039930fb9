"""SimHash groups against all pairs of fingerprints, and the guarantee of the Golay keys."""

import random

import numpy as np

from kgcube.llm.simhash import GolayKeys, first_of_each_group, near_fingerprints, simhash_groups
from tests.llm.brute import components, documents, simhash


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(3)
    marks = [rng.getrandbits(64) for _ in range(2000)]
    near = [m ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for m in marks]
    index, keys = GolayKeys()(np.array(marks + near, np.uint64).view(np.int64))
    keys_of = [set() for _ in marks + near]
    for i, k in zip(index, keys):
        keys_of[i].add(k)
    assert all(keys_of[i] & keys_of[i + 2000] for i in range(2000))


def test_links_join_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for m in list(marks):
        for _ in range(6):
            m ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            marks.add(m)
    marks = sorted(marks)
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "id long, mark long").repartition(5)
    links = [(r.a, r.b) for r in near_fingerprints(df, 4).collect()]
    close = lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4
    assert all(close(a, b) for a, b in links)
    linked = {frozenset(x) for x in links}
    ids = list(range(len(marks)))
    assert components(ids, close) == components(ids, lambda a, b: frozenset((a, b)) in linked)


def test_groups_match_all_pairs(spark):
    rng = random.Random(9)
    words = [f"w{i}é" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(25)]
    for t in texts[:12]:
        for _ in range(3):
            own = t.split()
            own[rng.randrange(200)] = "changed"
            texts.append(" ".join(own))
    texts += ["", None, " \t\n", "One Two", "one  two\n", "one two three four five", texts[0].upper().replace("É", "é"), "long " * 50_000]
    rows = simhash_groups(documents(spark, texts), 4, 4).collect()
    marks = [simhash(t, 4) for t in texts]
    root = components(range(len(texts)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == {(i, m, root[i]) for i, m in enumerate(marks)}


def test_filter_keeps_the_first_of_each_group_with_all_columns(spark):
    docs = documents(spark, ["same text here now", "other words stand here", "same text here now"])
    kept = first_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert first_of_each_group(docs.limit(0), 4, 4).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "lone text")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(docs, 4, 4).collect())
    assert rows == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]


def test_filter_keeps_one_row_of_each_group_with_or_without_ids(spark):
    long = " ".join(f"w{i}" for i in range(3_000))
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "unlike text of one id"), (2, "another text, same id"),
            (None, "lone text"), (None, "seen twice without id"), (None, "seen twice without id"), (None, long), (None, long + " end")]
    assert (simhash(long, 4) ^ simhash(long + " end", 4)).bit_count() <= 4
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text[:21]) for r in first_of_each_group(docs, 4, 4).collect()]
    assert sorted(kept, key=str) == sorted([(4, "a b c d"), (2, "unlike text of one id"), (2, "another text, same id"),
                                            (None, "lone text"), (None, "seen twice without id"), (None, long[:21])], key=str)
