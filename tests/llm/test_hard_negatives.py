"""Hard negatives against scoring every row for every anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgcube.llm import hard_negatives
from kgcube.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, point string, size int"


def expected(rows):
    sound = [(i, x, [math.floor(256 * float(np.float32(c))) for c in v]) for i, x, v, *_ in rows
             if None not in (i, x, v) and v and all(c is not None and math.isfinite(c) for c in v)]
    found = set()
    for anchor, label, v in sound:
        if anchor % 5:
            continue
        score = lambda w: sum(a * b for a, b in zip(v, w))
        near = sorted((-score(w), i, x == label) for i, x, w in sound if i != anchor and len(w) == len(v))
        for s, positive, _ in [n for n in near if n[2]][:5]:
            fitting = [(-t, i) for t, i, same in near if not same and 50 * -s <= 100 * -t <= 95 * -s][:3]
            found |= {(anchor, positive, rank, i, -s, t) for rank, (t, i) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"TREE": 3, "TILE": 10, "ANCHOR_BLOCK": 8, "CANDIDATE_BLOCK": 30}])
@pytest.mark.parametrize("spread, length", [(0.02, 1), (1.0, 1), (0.1, 3000)])
def test_matches_scoring_everything(spark, monkeypatch, sizes, spread, length):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    points = [(length * (centres[i % 6] + spread * rng.normal(size=8))).astype(np.float32).tolist() for i in range(150)]
    rows = [(i, int(rng.integers(4)), p, "x", 1) for i, p in enumerate(points)] + [(200 + i, i % 3, points[0], None, 1) for i in range(12)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3, [2.0] * 3, [0.9] * 3]
    rows += [(300 + 5 * i, i % 2, p, None, None) for i, p in enumerate(odd)] + [(400, None, points[0], "x", 1), (None, 1, points[0], "x", 1)]
    df = spark.createDataFrame(rows + rows[:7], SCHEMA).repartition(4)
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_no_rows_no_anchors_and_huge_vectors(spark):
    rows = [(1, 0, [3e38, 1.0], "x", 1), (2, 0, [1.0, 1.0], "x", 1), (3, 0, [1.0, 0.5], "x", 1), (4, 1, [0.5, 0.5], "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
    best = mine_hard_negatives(df, F.col("vec_id") <= 2).collect()
    assert [tuple(r) for r in best] == [(2, 3, 1, 4, 256 * 256 * 3 // 2, 256 * 256)]


def test_near_anchors_save_scores(monkeypatch):
    """With anchors close together, most candidates are ruled out without a score."""
    rng = np.random.default_rng(1)
    anchors = np.round(1000 * np.eye(16)[0] + rng.normal(size=(50, 16))).astype(np.int64)
    others = np.round(300 * rng.normal(size=(2000, 16))).astype(np.int64)
    seen = []
    offer = hard_negatives.Wishes.offer
    monkeypatch.setattr(hard_negatives.Wishes, "offer", lambda self, scores, ids: (seen.append(len(ids)), offer(self, scores, ids))[1])
    wishes = [hard_negatives.Wishes([(500_000, 510_000)], 3) for _ in anchors]
    hard_negatives.search((np.arange(50), np.zeros(50), anchors), wishes, (np.arange(2000), np.ones(2000), others), False)
    assert sum(seen) < 0.25 * 50 * 2000
    for anchor, wish in zip(anchors, wishes):
        scores = others @ anchor
        fits = np.nonzero((scores >= 500_000) & (scores <= 510_000))[0]
        assert wish.best[0][1].tolist() == sorted(fits.tolist(), key=lambda i: (-scores[i], i))[:3]
