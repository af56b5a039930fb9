"""Filter orders against running every order over every document."""

import re
from itertools import permutations

from kgcube.llm.filter_audit import audit_text_filters
from tests.llm.brute import documents

LABELS = "doc_id long, quality int, toxic int, text string"


def expected(rows, labels):
    """Rows (doc_id, text, source) sent through each of the 120 orders."""
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        earlier = any(t == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in rows)
        return found | ({"E"} if earlier else set())

    rows = [(i, t or "", s or "") for i, t, s in rows]
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    failing = [(i, s, fails(i, t)) for i, t, s in rows]
    found = {}
    for part in {s for _, s, _ in failing}:
        own = [(i, f) for i, s, f in failing if s == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {(*key, *counts) for key, counts in found.items()}


def test_every_order_matches_running_it(spark):
    words = " ".join(f"w{i}" for i in range(250))
    texts = [words, words, words + " #", "Big " * 260, "few words", "few words", "", None, "  \t\n", words.upper(), "few words", "a|b " * 300,
             words + " x", "é" * 40_000, words + " more"]
    rows = [(i, t, None if i % 5 == 0 else f"src{i % 2}") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "src1"), (None, words, "src0"), (None, "odd", "")]
    labels = [(0, 1, 0, "x"), (1, 1, 1, "x"), (2, None, 1, None), (4, 0, 1, "x"), (4, 1, None, "x"), (5, 1, 1, "x"), (99, 1, 1, "x"), (None, 1, 1, "x")]
    docs = spark.createDataFrame([(*r, "clash", True) for r in rows], "doc_id long, text string, source string, part string, is_copy boolean")
    audit = audit_text_filters(docs.repartition(3), spark.createDataFrame(labels, LABELS))
    found = [tuple(r) for r in audit.collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == expected(rows, [x for x in labels if x[0] is not None])


def test_no_documents(spark):
    assert audit_text_filters(documents(spark, []), spark.createDataFrame([], LABELS)).count() == 0
