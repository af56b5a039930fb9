"""Vector links against all pairs in double precision."""

import numpy as np
import pytest

from kgcube.llm import vectors
from kgcube.llm.vectors import near_vectors
from tests.llm.brute import components

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def expected(rows, cosine):
    sound = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    unit = {i: np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) for i, v, *_ in rows if sound(v)}
    label = {i: x for i, _, x, _ in rows}
    linked = lambda a, b: (a in unit and b in unit and label[a] is not None and label[a] == label[b]
                           and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine)
    ids = [r[0] for r in rows]
    root = components(ids, linked)
    return {(i, sum(linked(i, j) for j in ids if j != i), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize("size", [64, 10])
@pytest.mark.parametrize("most_in_cell", [4_000, 20])
def test_links_match_all_pairs(spark, monkeypatch, size, most_in_cell):
    monkeypatch.setattr(vectors, "MOST_IN_CELL", most_in_cell)
    rng = np.random.default_rng(2)
    points = []
    for spread in (0.0, 0.1, 0.15, 0.2, 0.25):
        centre = rng.normal(size=size)
        points += [(centre * rng.uniform(0.5, 2) + spread * rng.normal(size=size)).astype(np.float32).tolist() for _ in range(25)]
    points += [points[0]] * 10
    rows = [(i, p, i % 2, "x") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0] * 3, [2.0] * 3]
    rows += [(1000 + i, p, 1, None) for i, p in enumerate(odd)] + [(2000, points[0], None, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {tuple(r) for r in near_vectors(df, 0.98).collect()} == expected(rows, 0.98)


def test_no_rows_and_no_id(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1, "x"), (5, [1.0, 0.0], 1, "x")], SCHEMA)
    assert near_vectors(df.limit(0), 0.98).count() == 0
    assert sorted(map(str, (tuple(r) for r in near_vectors(df, 0.98).collect()))) == ["(5, 0, 5, True)", "(None, 0, None, False)"]
