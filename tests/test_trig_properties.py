"""Random TriG documents, written together with the quads they stand for, parse to exactly those quads."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from kgcube.sources import trig

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
EX = "http://ex.org/ns#"
BASE = "http://base.org/dir/"

local = st.from_regex(r"[a-z][a-z0-9]{0,5}", fullmatch=True)
text = st.text(st.characters(blacklist_categories=("Cs", "Cc")) | st.sampled_from(['"', "\\", "\n", "\t"]),
               max_size=12)


def escape(value: str) -> str:
    return value.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\t", "\\t")


@st.composite
def resource(draw):
    """A resource written as a prefixed name, an absolute IRI or a relative IRI; returns (written, full)."""
    name = draw(local)
    style = draw(st.sampled_from(["pname", "iri", "relative"]))
    if style == "pname":
        return f"ex:{name}", EX + name
    if style == "iri":
        return f"<{EX}{name}>", EX + name
    return f"<{name}>", BASE + name


@st.composite
def obj(draw):
    kind = draw(st.sampled_from(["resource", "string", "lang", "integer", "boolean", "typed", "bnode"]))
    if kind == "resource":
        written, full = draw(resource())
        return written, (full, "resource", None, None)
    if kind == "string":
        value = draw(text)
        return f'"{escape(value)}"', (value, "literal", XSD + "string", None)
    if kind == "lang":
        value = draw(text)
        tag = draw(st.sampled_from(["en", "de-AT", "en-GB"]))
        return f'"{escape(value)}"@{tag}', (value, "literal", RDF + "langString", tag)
    if kind == "integer":
        value = draw(st.from_regex(r"[+-]?0*[0-9]{1,4}", fullmatch=True))
        return value, (value, "literal", XSD + "integer", None)
    if kind == "boolean":
        value = draw(st.sampled_from(["true", "false"]))
        return value, (value, "literal", XSD + "boolean", None)
    if kind == "typed":
        value = draw(text)
        return f'"{escape(value)}"^^xsd:date', (value, "literal", XSD + "date", None)
    label = draw(st.sampled_from(["b1", "b2"]))
    return f"_:{label}", (f"_:d7_{label}", "resource", None, None)


@st.composite
def document(draw):
    lines = [
        draw(st.sampled_from(["@prefix ex: <http://ex.org/ns#> .", "PREFIX ex: <http://ex.org/ns#>"])),
        draw(st.sampled_from(["@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .",
                              "PREFIX xsd: <http://www.w3.org/2001/XMLSchema#>"])),
        draw(st.sampled_from(["@base <http://base.org/dir/> .", "BASE <http://base.org/dir/>"])),
    ]
    expected = []
    for _ in range(draw(st.integers(1, 3))):
        block = draw(st.sampled_from(["default", "plain", "graph"]))
        if block == "default":
            graph_full, open_, close = "", "", ""
        else:
            written, graph_full = draw(resource())
            open_ = ("GRAPH " if block == "graph" else "") + written + " {"
            close = "}"
        statements = []
        for _ in range(draw(st.integers(1, 3))):
            s_written, s_full = draw(resource())
            parts = []
            for _ in range(draw(st.integers(1, 2))):
                if draw(st.booleans()):
                    p_written, p_full = "a", RDF + "type"
                else:
                    p_written, p_full = draw(resource())
                objects = [draw(obj()) for _ in range(draw(st.integers(1, 2)))]
                parts.append(p_written + " " + " , ".join(w for w, _ in objects))
                expected += [(s_full, p_full, o[0], graph_full, o[1], o[2], o[3]) for _, o in objects]
            statements.append(s_written + " " + " ;\n    ".join(parts) + " .")
        lines += [open_] + statements + [close] if open_ else statements
    return "\n".join(lines) + "\n", expected


def quads_by_document(spark, bodies):
    """The quads of each document, all read in one job; None for one that does not parse."""
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    found = {n: Counter() for n in range(len(bodies))}
    for r in trig.parse_documents(docs).collect():
        if r.ok:
            found[r.doc_id][(r.s, r.p, r.o, r.g, r.o_kind, r.datatype, r.lang)] += 1
        else:
            found[r.doc_id] = None
    return found


def drawn(strategy, n):
    """``n`` examples of a strategy, so that one Spark job can read them all."""
    examples = []

    @settings(max_examples=n, deadline=None, database=None)
    @given(strategy)
    def draw(example):
        examples.append(example)

    draw()
    return examples


def named_for(expected, doc_id):
    """Expected quads are written for document 7."""
    rename = lambda term: term.replace("_:d7_", f"_:d{doc_id}_", 1) if term.startswith("_:d7_") else term
    return Counter((rename(s), p, rename(o), *rest) for s, p, o, *rest in expected)


def test_random_documents_parse_to_their_quads(spark):
    documents = drawn(document(), 300)
    found = quads_by_document(spark, [body for body, _ in documents])
    for n, (body, expected) in enumerate(documents):
        assert found[n] == named_for(expected, n), body


def test_cut_documents_never_yield_wrong_quads(spark):
    """A document cut short either fails or (cut between statements) yields a prefix of its quads."""
    documents = drawn(st.tuples(document(), st.integers(1, 40)), 100)
    found = quads_by_document(spark, [body[: max(0, len(body) - cut)] for (body, _), cut in documents])
    for n, ((_, expected), _) in enumerate(documents):
        assert found[n] is None or found[n] <= named_for(expected, n)
