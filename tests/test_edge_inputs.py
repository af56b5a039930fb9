"""Readers, number parsing, snapshots and sketches on rare inputs, all written by hand for these tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kgcube import QuadGraph
from kgcube.functions.literals import canonical_literals
from kgcube.plans import ingest
from kgcube.schema import QUAD_SCHEMA, XSD
from kgcube.sources import nquads, trig
from kgcube.sources.trig_grammar import read_document
from kgcube.streaming import feeds

P = "urn:p"


def quads(spark, *rows):
    """Quads (s, p, o, g) with literal objects unless the object starts with ``urn:``."""
    full = [(s, p, o, g, *(("resource", None, None) if o.startswith("urn:") else ("literal", XSD + "string", None))) for s, p, o, g in rows]
    return spark.createDataFrame(full, QUAD_SCHEMA)


@pytest.mark.parametrize("line, status", [
    (r'<urn:a> <urn:p> "\uD800" .', "bad"), (r'<urn:a> <urn:p> "\UFFFFFFFF" .', "bad"), (r'<urn:a> <urn:p> "\U0000DFFF" .', "bad"),
    ("<urn:" + "\\" + "uD83D" + "\\" + "uDE00> <urn:p> <urn:b> .", "bad"), (r'<urn:a> <urn:p> "\U0010FFFF\U0001F600é" .', "ok"),
    (f"# a comment {chr(0x85)} goes on {chr(0x2028)} here", "skip"), (f'<urn:a> <urn:p> "x" . # note {chr(0x2028)} more', "ok"),
    ("\n\n\n\n\n\n\n", "skip"), ("a\nb\nc\nd\ne\nf\ng\nh", "bad"), ("\f", "skip"), (chr(0xA0), "skip"), ("# one\nline", "skip"), ("\f# a note", "skip"), (f"{chr(0xA0)}\t# a note", "skip"), ("a # note", "bad"),
])
def test_rare_lines(spark, line, status):
    lines = spark.createDataFrame([(line,), ('<urn:a> <urn:p> <urn:b> .',)], "line string")
    rows = {r.line: r._status for r in nquads.classify_lines(lines).collect()}
    assert rows[line] == status
    assert nquads.parse_lines(lines).count() == 1 + (status == "ok")


@pytest.mark.parametrize("text, kind, want", [
    ("+000123456789012345678901", "nonNegativeInteger", "123456789012345678901"), ("0" + "9" * 50, "positiveInteger", "9" * 50),
    ("-0" + "9" * 50, "negativeInteger", "-" + "9" * 50), ("-05", "nonNegativeInteger", "-05"), ("00", "positiveInteger", "00"), ("-00", "nonPositiveInteger", "0"),
    ("0" + "9" * 50, "long", "0" + "9" * 50), ("007\n", "integer", "007\n"), ("1.50\n", "decimal", "1.50\n"), ("1e1\n", "double", "1e1\n"), ("0255", "unsignedByte", "255"),
])
def test_rare_literals(spark, text, kind, want):
    row = spark.createDataFrame([("urn:s", P, text, "", "literal", XSD + kind, None)], QUAD_SCHEMA)
    assert canonical_literals(row).first().o == want


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 2, 0), (0, 2, 1)])
def test_sum_depends_on_the_total_only(spark, order):
    values = [str(2**63 - 1), "1", "-5"]
    graph = QuadGraph.from_quads(quads(spark, *[("urn:s", P, values[i], "urn:g") for i in order]).coalesce(1))
    assert graph.aggregate_values(P, "SUM").first().value == 2**63 - 5
    with pytest.raises(Exception, match="overflows 64 bits"):
        QuadGraph.from_quads(quads(spark, *[("urn:s", P, v, "urn:g") for v in values[:2]])).aggregate_values(P, "SUM").collect()
    with pytest.raises(Exception, match="not a 64-bit integer"):
        QuadGraph.from_quads(quads(spark, ("urn:s", P, "36\n", "urn:g"))).aggregate_values(P, "MAX").collect()


def test_running_sum_depends_on_the_total_only(spark, scratch):
    lines = [(f"f{i}", i, f'<urn:s> <{feeds.WINGSPAN}> "{v}" <urn:g> .', datetime(2026, 3, 1)) for i, v in enumerate([2**63 - 1, 1, -5])]
    spark.createDataFrame(lines, feeds.LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    feeds.run_to_end(feeds.start_wingspan_sum(feeds.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/out"))
    assert [tuple(r) for r in feeds.wingspan_sum_result(spark, f"{scratch}/out").collect()] == [("urn:s", "urn:g", 2**63 - 5, 3)]
    feeds.run_to_end(feeds.start_daily_counts(feeds.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/days"))
    assert [r.day for r in feeds.daily_counts_result(spark, f"{scratch}/days").collect()] == [None]


def test_deep_and_commented_documents():
    count = lambda text: sum(len(statements) for _, statements in read_document(text))
    assert count("<urn:s> <urn:p> " + "[ <urn:p> " * 2000 + "1" + " ]" * 2000 + " .") == 2001
    assert count("<urn:s> <urn:p> " + "( " * 2000 + ") " * 2000 + ".") == 2 * 1999 + 1
    assert count("<urn:s> <urn:p> [ # nothing ] here\n ] .") == 1


def test_bad_code_point_rejects_only_its_document(spark):
    docs = spark.createDataFrame([(1, "a", r"<urn:\uD800> <urn:p> 1 ."), (2, "b", "<urn:s> <urn:p> 1 .")], "doc_id long, path string, body string")
    assert [tuple(r) for r in trig.unparsable_documents(docs).collect()] == [(1, "a")]
    assert trig.parsed_quads(trig.parse_documents(docs)).count() == 1


def test_trig_ingest_refuses_an_existing_folder(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "<urn:s> <urn:p> 01 .")], "doc_id long, path string, body string")
    assert ingest.ingest_documents(docs, f"{scratch}/out").edges.first().o == "1"
    with pytest.raises(FileExistsError):
        ingest.ingest_documents(docs, f"{scratch}/out")


def test_small_distinct_counts_are_exact(spark):
    groups = spark.range(8_000_000).groupBy((F.col("id") % 80_000).alias("g")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col("id").cast("string"), 14)).alias("n"))
    assert groups.filter("n <> 100").count() == 0


def test_counts_filters_and_vertices_by_hand(spark, scratch):
    """Two contexts, one repeated edge, one typed subject and one literal."""
    type_iri = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    table = quads(spark, ("urn:a", P, "urn:b", "urn:g"), ("urn:a", P, "urn:b", "urn:g"), ("urn:b", P, "runway/1", "urn:h"), ("urn:a", type_iri, "urn:T", "urn:h"))
    graph = QuadGraph.from_quads(table)
    assert {tuple(r) for r in graph.vertices.collect()} == {("urn:a", "resource", "urn:T"), ("urn:b", "resource", None), ("runway/1", "literal", None)}
    assert sorted(tuple(r) for r in graph.triplets().collect()) == [
        ("urn:a", P, "urn:b", "urn:g", "urn:T", None)] * 2 + [("urn:b", P, "runway/1", "urn:h", None, None)]
    renames = spark.sql("""SELECT * FROM VALUES ('urn:g', 'urn:x', timestamp_ntz'2026-01-01'), ('urn:g', 'urn:y', timestamp_ntz'2026-01-02')
                           AS t(old_g, new_g, renamed_at)""")
    assert sorted(r.g for r in graph.relabel_contexts(renames).edges.collect()) == ["urn:h", "urn:y", "urn:y"]
    from kgcube.plans import airfield
    table.write.parquet(f"{scratch}/quads.parquet")
    assert {tuple(r) for r in airfield.count_edges(spark, scratch).collect()} == {("urn:g", P, 2), ("urn:h", P, 1)}
    assert {r.g: (r.n_distinct_edges, r.n_edges) for r in airfield.count_distinct(spark, scratch).collect()} == {"urn:g": (1, 2), "urn:h": (1, 1)}
