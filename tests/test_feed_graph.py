"""A graph that follows a feed: any order and grouping of deliveries ends in the same graph."""

from datetime import datetime

import pytest

from kgcube.graph import QuadGraph
from kgcube.schema import LINE_SCHEMA, QUAD_COLUMNS
from kgcube.sources import feed_graph, nquads

A = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

# Made-up deliveries; the lines marked bad are deliberately malformed.
DELIVERIES = [
    ("a.nq", 1, ["<urn:a> <urn:p> <urn:b> .", "# note", "<urn:a> <urn:p> <urn:b> .", f"<urn:a> <{A}> <urn:T> .", "bad one"]),
    ("a.nq", 3, ["<urn:a> <urn:p> \"007\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:g> .", "bad two"]),
    ("b.nq", 2, ["<urn:a> <urn:p> <urn:b> .", "<urn:c> <urn:p> \"urn:a\" ."]),
    ("c.nq", 2, [f"<urn:b> <{A}> <urn:T> ."]),
    ("c.nq", 5, ["# nothing is left of this file"]),
]


def lines(spark, deliveries):
    rows = [(file, i + 1, line, datetime(2026, 1, day)) for file, day, text in deliveries for i, line in enumerate(text)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def state(spark, root):
    graph = feed_graph.load(spark, root)
    tables = feed_graph.current_edges(spark, root), graph.types, graph.vertices, feed_graph.quarantined_lines(spark, root)
    return [sorted(map(repr, (tuple(r) for r in t.collect()))) for t in tables]


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    feed_graph.refresh(lines(spark, DELIVERIES), root)
    return state(spark, root)


def test_newest_deliveries_count(spark, whole):
    newest = QuadGraph.from_quads(nquads.parse_lines(lines(spark, [DELIVERIES[1], DELIVERIES[2]])).select(*QUAD_COLUMNS))
    edges, types, vertices, quarantine = whole
    assert edges == sorted(map(repr, [
        ("a.nq", 1, "urn:a", "urn:p", "7", "urn:g", "literal", "http://www.w3.org/2001/XMLSchema#integer", None),
        ("b.nq", 1, "urn:a", "urn:p", "urn:b", "", "resource", None, None),
        ("b.nq", 2, "urn:c", "urn:p", "urn:a", "", "literal", "http://www.w3.org/2001/XMLSchema#string", None)]))
    assert types == [] and newest.types.count() == 0
    assert vertices == sorted(map(repr, [("urn:a", "resource", None), ("7", "literal", None), ("urn:b", "resource", None), ("urn:c", "resource", None)]))
    assert quarantine == [repr(("a.nq", 2, datetime(2026, 1, 3), "bad two"))]


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 1, 0, 3, 2)])
def test_order_and_repeats_change_nothing(spark, scratch, whole, order, monkeypatch):
    monkeypatch.setattr(feed_graph, "MOST_SEGMENTS", 3)
    for i in order:
        version = feed_graph.refresh(lines(spark, [DELIVERIES[i]]), scratch)
    assert state(spark, scratch) == whole
    assert feed_graph.refresh(lines(spark, DELIVERIES), scratch) == version
    assert feed_graph.refresh(lines(spark, []), scratch) == version
    assert state(spark, scratch) == whole
