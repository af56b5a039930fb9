"""Readers and writers: N-Quads lines, literal values, TriG documents, Parquet graphs and snapshots."""

import datetime
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kgcube.functions.literals import canonical_literals
from kgcube.functions.trig_terms import resolved_iri
from kgcube.schema import LINE_SCHEMA, QUAD_COLUMNS, QUAD_SCHEMA
from kgcube.sources import export, nquads, trig
from kgcube.sources.trig_grammar import TrigSyntaxError, read_document

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
T0 = datetime.datetime(2026, 1, 1, 12, 0)


def lines_df(spark, lines):
    return spark.createDataFrame([("f.nq", i + 1, line, T0) for i, line in enumerate(lines)], LINE_SCHEMA)


def test_nquads_lines_parse_skip_and_quarantine(spark):
    # Made-up lines for the reader; the last four are deliberately malformed.
    lines = [
        "# a comment",
        "   # an indented comment",
        "",
        "  \t ",
        "<urn:a> <urn:p> <urn:b> <urn:g> .",
        "<urn:a> <urn:p> \"plain\" .\r",
        "<urn:a>\t<urn:p>  \"typed\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:g> .",
        "_:b1 <urn:p> \"hi\"@en-GB _:g1 . # trailing comment",
        '<urn:a> <urn:p> "q\\"uote \\\\ back \\n nl \\t tab \\u00E9 \\U0001F600" <urn:g> .',
        "<urn:a> <urn:p> <urn:b> <urn:g>",
        "<urn:a <urn:p> <urn:b> .",
        '<urn:a> <urn:p> broken" <urn:g> .',
        "<urn:a> <urn:p> <urn:b> <urn:g> . .",
    ]
    df = lines_df(spark, lines)
    parsed = {r.line_no: r for r in nquads.parse_lines(df, keep=["line_no"]).collect()}
    assert sorted(parsed) == [5, 6, 7, 8, 9]
    assert (parsed[5].s, parsed[5].p, parsed[5].o, parsed[5].g, parsed[5].o_kind) == ("urn:a", "urn:p", "urn:b", "urn:g", "resource")
    assert parsed[5].datatype is None and parsed[5].lang is None
    assert (parsed[6].o, parsed[6].g, parsed[6].datatype) == ("plain", "", XSD + "string")
    assert (parsed[7].o, parsed[7].datatype) == ("typed", XSD + "integer")
    assert (parsed[8].s, parsed[8].g, parsed[8].datatype, parsed[8].lang) == ("_:b1", "_:g1", RDF + "langString", "en-GB")
    assert parsed[9].o == 'q"uote \\ back \n nl \t tab é \U0001F600'
    bad = sorted(r.line_no for r in nquads.malformed_lines(df).collect())
    assert bad == [10, 11, 12, 13]
    with pytest.raises(Exception, match="malformed N-Quads line"):
        nquads.parse_nquads(df, on_error="raise").collect()
    assert nquads.parse_nquads(df, on_error="skip").count() == 5


def test_export_reads_back_unchanged(spark):
    long_text = "x" * 200_000
    rows = [
        ("urn:a", "urn:p", 'quote " back \\ nl \n cr \r tab \t # . ', "urn:g", "literal", XSD + "string", None),
        ("urn:a", "urn:p", "é\U0001F600", "", "literal", RDF + "langString", "fr"),
        ("_:b1", "urn:p", "036", "urn:g", "literal", XSD + "integer", None),
        ("urn:a", "urn:p", long_text, "urn:g", "literal", XSD + "string", None),
        ("urn:a", "urn:p", "_:b2", "_:g", "resource", None, None),
        ("urn:a", "urn:p", "urn:b", "urn:g", "resource", None, None),
        ("urn:a", "urn:p", "urn:b", "urn:g", "resource", None, None),
    ]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    lines = export.nquads_lines(quads).withColumnRenamed("line", "line")
    back = nquads.parse_nquads(lines, on_error="raise").select(*QUAD_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_export_writes_text_files(spark, scratch):
    quads = spark.createDataFrame([("urn:a", "urn:p", "v", "", "literal", XSD + "string", None)], QUAD_SCHEMA)
    export.write_lines(export.nquads_lines(quads), f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ['<urn:a> <urn:p> "v" .']
    with pytest.raises(Exception):
        export.write_lines(export.nquads_lines(quads), f"{scratch}/out")


def test_group_nodes_are_encoded_as_iris(spark):
    rows = [("Open -Group", "urn:p", "Zürich~x", "urn:g", "resource", None, None)]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    nodes = spark.createDataFrame([("Open -Group",), ("Zürich~x",)], "value string")
    line = export.nquads_lines_encoding(quads, nodes).first().line
    assert line == "<urn:ex:node:Open%20-Group> <urn:p> <urn:ex:node:Z%C3%BCrich~x> <urn:g> ."


@pytest.mark.parametrize("o,datatype,expected", [
    ("036", "integer", "36"), ("+12", "integer", "12"), ("-0", "integer", "0"), ("-007", "long", "-7"),
    ("300", "byte", "300"), ("12", "byte", "12"), ("1 2", "integer", "1 2"),
    ("012.50", "decimal", "12.5"), ("3", "decimal", "3.0"), ("-0.0", "decimal", "0.0"), (".5", "decimal", "0.5"),
    ("1.2E2", "double", "120.0"), ("1e7", "double", "1.0E7"), ("0.0001", "double", "1.0E-4"),
    ("INF", "double", "INF"), ("abc", "double", "abc"), ("0.1", "float", "0.1"),
    ("2e23", "double", "2.0E23"), ("8.41e21", "double", "8.41E21"), ("1e23", "double", "1.0E23"),
    ("9999999.999", "double", "9999999.999"), ("123456789012345678", "double", "1.2345678901234568E17"),
    ("100", "double", "100.0"), ("-0.5", "double", "-0.5"), ("1e-300", "double", "1.0E-300"),
    ("0.00099999", "double", "9.9999E-4"), ("-0", "double", "-0.0"), ("1e400", "double", "INF"),
    ("3.4028235E38", "float", "3.4028235E38"), ("1.1E7", "float", "1.1E7"),
    ("1", "boolean", "true"), ("0", "boolean", "false"), ("true", "boolean", "true"), ("yes", "boolean", "yes"),
    ("2026-01-01", "date", "2026-01-01"),
])
def test_canonical_literal_forms(spark, o, datatype, expected):
    df = spark.createDataFrame([(o, "literal", XSD + datatype)], "o string, o_kind string, datatype string")
    assert canonical_literals(df).first().o == expected


def test_resources_are_never_normalized(spark):
    df = spark.createDataFrame([("036", "resource", None)], "o string, o_kind string, datatype string")
    assert canonical_literals(df).first().o == "036"


# Made-up TriG documents for the reader.
DOC_A = """
@prefix ex: <http://ex.org/> .
@base <http://base.org/dir/> .
PREFIX xsd: <http://www.w3.org/2001/XMLSchema#>
ex:s0 ex:p "default graph" .
<g1> {
  <rel> a ex:Thing , ex:Other ;
     ex:n 007 , +1.50 , 1.2E2 , true ;
     ex:long \"\"\"line one
line "two\"\"\" ;
     ex:lang "hallo"@de ;
     ex:typed "5"^^xsd:integer ;
     ex:list ( 1 ex:x ) ;
     ex:anon [ ex:q "inner" ] ;
     ex:b _:b1 .
  _:b1 ex:p ex:o .
}
GRAPH ex:g2 { ex:s ex:p <../up> . }
"""

DOC_B = """
@prefix ex: <http://ex.org/> .
ex:g3 { _:b1 ex:p ex:o . ex:s0 ex:p "default graph" . }
ex:s0 ex:p "default graph" .
"""


def test_trig_document_parses(spark):
    parsed = trig.parse_documents(spark.createDataFrame([(1, DOC_A)], "doc_id long, body string"))
    quads = [tuple(r) for r in parsed.select(*QUAD_COLUMNS).collect()]
    by_p = Counter(q[1] for q in quads)
    rel = "http://base.org/dir/rel"
    assert ("http://ex.org/s0", "http://ex.org/p", "default graph", "", "literal", XSD + "string", None) in quads
    assert (rel, RDF + "type", "http://ex.org/Thing", "http://base.org/dir/g1", "resource", None, None) in quads
    nums = {(q[2], q[5]) for q in quads if q[1] == "http://ex.org/n"}
    assert nums == {("007", XSD + "integer"), ("+1.50", XSD + "decimal"), ("1.2E2", XSD + "double"),
                    ("true", XSD + "boolean")}
    assert [q[2] for q in quads if q[1] == "http://ex.org/long"] == ['line one\nline "two']
    assert [(q[2], q[6]) for q in quads if q[1] == "http://ex.org/lang"] == [("hallo", "de")]
    assert by_p[RDF + "first"] == 2 and by_p[RDF + "rest"] == 2
    assert ("http://ex.org/s", "http://ex.org/p", "http://base.org/up", "http://ex.org/g2", "resource", None, None) in quads
    b1 = [q for q in quads if q[1] == "http://ex.org/b"][0][2]
    assert any(q[0] == b1 and q[1] == "http://ex.org/p" for q in quads)


@pytest.mark.parametrize("bad", [DOC_A[:-40], "ex:s ex:p ex:o .", "<a> <b> .", '<a> <b> "open .'])
def test_broken_trig_is_rejected(bad):
    with pytest.raises(TrigSyntaxError):
        read_document(bad)


# Some of the examples of RFC 3986, section 5.4, and their results.
RELATIVE = {
    "g": "http://a/b/c/g", "../g": "http://a/b/g", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s", "urn:x": "urn:x", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/",
    "../../../g": "http://a/g", "/./g": "http://a/g", "g.": "http://a/b/c/g.", "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x",
}


def test_relative_iri_resolution(spark):
    refs = spark.createDataFrame([(ref,) for ref in RELATIVE], "ref string")
    resolved = refs.select("ref", resolved_iri(F.lit("http://a/b/c/d;p?q"), F.col("ref")).alias("iri"))
    assert dict(map(tuple, resolved.collect())) == RELATIVE


def test_names_mean_what_the_latest_declaration_says(spark):
    body = """@base <http://x.org/a/> . @prefix p: <one#> . p:s p:p p:o .
        BASE <../b/> PREFIX p: <two#> p:s p:p <o> ."""
    parsed = trig.parse_documents(spark.createDataFrame([(1, body)], "doc_id long, body string"))
    one, two = "http://x.org/a/one#", "http://x.org/b/two#"
    assert {tuple(r) for r in parsed.select("s", "p", "o").collect()} == {(one + "s", one + "p", one + "o"), (two + "s", two + "p", "http://x.org/b/o")}


def test_trig_corpus_scopes_blank_nodes_and_deduplicates(spark):
    docs = spark.createDataFrame(
        [(1, "a.trig", DOC_B), (2, "b.trig", DOC_B), (3, "c.trig", DOC_A[:-40])], "doc_id bigint, path string, body string"
    )
    parsed = trig.parse_documents(docs)
    quads = trig.parsed_quads(parsed).collect()
    bnode_rows = [q for q in quads if q.s.startswith("_:")]
    assert len(bnode_rows) == 2 and len({q.s for q in bnode_rows}) == 2
    assert sum(1 for q in quads if q.s == "http://ex.org/s0" and q.g == "") == 1
    assert [(r.doc_id, r.path) for r in trig.failed_documents(parsed, docs).collect()] == [(3, "c.trig")]


def graph_rows(spark):
    rows = [
        ("urn:a", "urn:p", "multi\nline \"quoted\" \t tab é", "urn:g", "literal", XSD + "string", None),
        ("urn:a", "urn:p", "urn:b", "urn:g", "resource", None, None),
        ("urn:a", "urn:p", "urn:b", "urn:g", "resource", None, None),
        ("urn:a", RDF + "type", "urn:T", "urn:g", "resource", None, None),
    ]
    return spark.createDataFrame(rows, QUAD_SCHEMA)


def test_nquads_and_trig_files_are_ingested(spark, scratch):
    from kgcube.plans import ingest

    src = f"{scratch}/nq"
    # Made-up N-Quads files; one line is deliberately malformed.
    spark.createDataFrame([
        ("<urn:a> <urn:p> \"036\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:g> .",),
        ("<urn:a> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:T> <urn:g> .",),
        ("<urn:a> <urn:p> <urn:b>",),
        ("# comment",),
    ], "value string").coalesce(1).write.text(src)
    graph = ingest.ingest_nquads_files(spark, src, f"{scratch}/graph")
    assert [(r.s, r.o) for r in graph.edges.collect()] == [("urn:a", "36")]
    assert [(r.s, r.type) for r in graph.types.collect()] == [("urn:a", "urn:T")]
    assert spark.read.parquet(f"{scratch}/graph/parsed").filter("part = 'quarantine'").count() == 1

    docs = f"{scratch}/trig"
    spark.createDataFrame([(DOC_B,)], "value string").coalesce(1).write.text(docs)
    lines = [r.line for r in ingest.convert_trig_files(spark, docs, f"{scratch}/converted").collect()]
    assert '<http://ex.org/s0> <http://ex.org/p> "default graph" .' in lines
    assert len(lines) == 3


def test_a_document_lists_each_different_term_once():
    body = "@prefix e: <http://e/> .\n" + "".join(f"e:s e:p {i % 3} .\n" for i in range(300))
    (found,) = trig._sections(iter([pa.record_batch([pa.array([1]), pa.array([body])], ["doc_id", "body"])]))
    assert sorted(t["text"] for t in found["written"][0].as_py()) == ["", "0", "1", "2", "e:p", "e:s"]
    assert len(found["at"][0]) == 300


@pytest.mark.parametrize("base", ["http://a/b/c/d;p?q", "http://a", "http://a/b/../c/./d", "http://a/b/"])
def test_relative_iris_under_a_base(spark, base):
    refs = ["x", "x/y", "x//y", "x?q=/./z", "x#f", "x/../y", "./x", "..", "/x", "x/.y", ".x", "x/a:b", "?y", "urn:x"]
    body = f"BASE <{base}>\n" + "".join(f"<http://s> <http://p{i}> <{ref}> .\n" for i, ref in enumerate(refs))
    parsed = trig.parse_documents(spark.createDataFrame([(1, body)], "doc_id long, body string"))
    found = {r.p: r.o for r in parsed.collect()}
    expected = spark.createDataFrame([(ref,) for ref in refs], "ref string").select(resolved_iri(F.lit(base), F.col("ref"))).collect()
    assert [found[f"http://p{i}"] for i in range(len(refs))] == [r[0] for r in expected]
