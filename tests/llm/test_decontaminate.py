"""Benchmark passages in documents, against edit distances computed cell by cell."""

import random

from kgcube.llm import decontaminate
from kgcube.llm.decontaminate import drop_contaminated, find_passages, normalized
from tests.llm.brute import documents


def fewest_edits(passage, text):
    """The edits between ``passage`` and the part of ``text`` most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[j - 1] + 1))
    return min(row)


def inputs():
    rng = random.Random(6)
    phrase = lambda n: " ".join("".join(rng.choices("aeinorsté", k=rng.randint(2, 7))) for _ in range(n))
    passages = [phrase(rng.randint(9, 30)) for _ in range(6)] + ["too short", "", None]
    texts = []
    for p in passages[:6]:
        for edits in (0, 1, 3, 5, 8, 12):
            letters = list(p)
            for _ in range(edits):
                at = rng.randrange(len(letters))
                letters[at:at + 1] = rng.choice([[], ["x"], ["x", letters[at]]])
            texts.append(phrase(rng.randint(0, 10)) + "\n" + "".join(letters).upper().replace("É", "é").replace(" ", "  ", 2) + " " + phrase(3))
    return passages, texts + [None, "", "short", passages[0], passages[0] + " and " + passages[0], passages[1][:-2], phrase(4_000) + " " + passages[2]]


def test_finds_exactly_the_passages_within_the_budget(spark):
    passages, texts = inputs()
    items = spark.createDataFrame([(i, p, "x") for i, p in enumerate(passages)], "item_id long, text string, doc_id string")
    docs = documents(spark, texts)
    rows = find_passages(docs, items).collect()
    want = set()
    for i, text in enumerate(texts):
        for j, p in enumerate(passages[:6]):
            flat = normalized(p.encode())
            edits = fewest_edits(flat, normalized((text or "").encode())[-2000:])
            if edits <= int(0.05 * len(flat)):
                want.add((i, j, edits))
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == want
    assert len(rows) == len(want) + 1
    for r in rows:
        if r.edits == 0:
            assert " ".join(texts[r.doc_id][r.start:r.end].lower().split()) == passages[r.item_id]
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _, _ in want}


def test_blocks_and_empty_tables(spark, monkeypatch):
    passages, texts = inputs()
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    docs = documents(spark, texts)
    whole = sorted(find_passages(docs, items).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
    assert sorted(find_passages(docs, items).collect()) == whole
    assert find_passages(docs, items.limit(0)).count() == 0
    assert find_passages(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_short_passages_are_found_and_drop_documents_on_request(spark):
    items = spark.createDataFrame([(0, "Who wrote it?"), (1, "What is the boiling point?"), (2, "tiny")], "item_id long, text string")
    docs = documents(spark, ["so who  wrote it? they", "what is the boilng point?", "who wrote that? tiny", "what is the point?"])
    assert sorted(tuple(r) for r in find_passages(docs, items).collect()) == [(0, 0, 3, 17, 0), (1, 1, 0, 25, 1)]
    assert drop_contaminated(docs, items).count() == 4
    assert sorted(r.doc_id for r in drop_contaminated(docs, items, least_length=12).collect()) == [2, 3]
