"""Operators on random small graphs agree with a brute-force version written with plain Python lists.

The generated graphs mix repeats, terms used both as resources and as
literals, subjects with several types or values, and contexts inside and
outside the selection.
"""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kgcube.graph import QuadGraph
from kgcube.schema import QUAD_SCHEMA, RDF_TYPE

NODES = ["urn:a", "urn:b", "urn:c", "urn:d", "Open", "7"]
PREDICATES = ["urn:status", "urn:statusNote", "urn:link", "urn:size"]
CONTEXTS = ["urn:g1", "urn:g2", "urn:g3"]
TYPES = ["urn:TypeA", "urn:TypeB"]

edge = st.tuples(st.sampled_from(NODES), st.sampled_from(PREDICATES), st.sampled_from(NODES),
                 st.sampled_from(CONTEXTS), st.sampled_from(["resource", "literal"]))
type_row = st.tuples(st.sampled_from(NODES[:4]), st.sampled_from(TYPES), st.sampled_from(CONTEXTS))
graphs = st.tuples(st.lists(edge, min_size=1, max_size=14), st.lists(type_row, max_size=5),
                   st.lists(st.sampled_from(CONTEXTS), max_size=3))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def to_graph(spark, edges, types):
    rows = [(s, p, o, g, k, None if k == "resource" else "urn:dt", None) for s, p, o, g, k in edges]
    rows += [(s, RDF_TYPE, t, g, "resource", None, None) for s, t, g in types]
    return QuadGraph.from_quads(spark.createDataFrame(rows, QUAD_SCHEMA))


def bag(df):
    return Counter((r.s, r.p, r.o, r.g) for r in df.select("s", "p", "o", "g").collect())


def brute_group(edges, prop, link, scope):
    inside = [e for e in edges if scope is None or e[3] in scope]
    members = [e for e in inside if prop in e[1]]
    best = {}
    for s, _, o, _, _ in members:
        best[s] = max(best.get(s, o), o)
    m = {s: v + "-Group" for s, v in best.items()}
    out = [(s, p, o, g) for s, p, o, g, _ in members]
    out += [(s, link, o + "-Group", g) for s, _, o, g, _ in members]
    for s, p, o, g, _ in inside:
        if prop in p:
            continue
        if s in m:
            out.append((m[s], p, o, g))
        elif o in m:
            out.append((s, p, m[o], g))
        else:
            out.append((s, p, o, g))
    return Counter(out)


def brute_replace(edges, types, typ, prop, scope):
    typed = {s for s, t, _ in types if typ in t}
    best = {}
    for s, p, o, g, _ in edges:
        if s in typed and prop in p and (scope is None or g in scope):
            best[s] = max(best.get(s, o), o)
    out = []
    for s, p, o, g, _ in edges:
        inside = scope is None or g in scope
        if inside and s in best and prop not in p:
            out.append((best[s], p, o, g))
        elif inside and o in best and prop in p:
            out.append((s, p, best[o], g))
        else:
            out.append((s, p, o, g))
    return Counter(out)


def brute_count(edges, prop, scope):
    counts = defaultdict(int)
    out = []
    for s, p, o, g, _ in edges:
        if p == prop and (scope is None or g in scope):
            counts[(s, g)] += 1
        else:
            out.append((s, p, o, g))
    out += [(s, prop, str(n), g) for (s, g), n in counts.items()]
    return Counter(out)


def brute_pivot(edges, types, dim, out_p, typ):
    best = {}
    for s, p, o, _, _ in edges:
        if dim in p:
            best[s + "-mod"] = max(best.get(s + "-mod", o), o)
    typed = {s for s, t, _ in types if typ in t}
    pairs = {(s, g) for s, _, _, g, _ in edges if s in typed}
    out = [(s, p, o, g) for s, p, o, g, _ in edges]
    out += [(s, out_p, best[g], g) for s, g in pairs if g in best]
    return Counter(out)


@SETTINGS
@given(graphs)
def test_group_matches_brute_force(spark, case):
    edges, types, scope = case
    g = to_graph(spark, edges, types)
    sel = sorted(set(scope)) if scope else None
    assert bag(g.group_by_property("status", "urn:grouping", contexts=sel).edges) == brute_group(
        edges, "status", "urn:grouping", set(scope) if scope else None)


@SETTINGS
@given(graphs)
def test_replace_matches_brute_force(spark, case):
    edges, types, scope = case
    g = to_graph(spark, edges, types)
    sel = sorted(set(scope)) if scope else None
    got = bag(g.replace_by_grouping("TypeA", "status", contexts=sel).edges)
    assert got == brute_replace(edges, types, "TypeA", "status", set(scope) if scope else None)
    assert sum(got.values()) == len(edges)


@SETTINGS
@given(graphs)
def test_count_matches_brute_force(spark, case):
    edges, types, scope = case
    g = to_graph(spark, edges, types)
    sel = sorted(set(scope)) if scope else None
    assert bag(g.aggregate("urn:link", "COUNT", contexts=sel).edges) == brute_count(
        edges, "urn:link", set(scope) if scope else None)


@SETTINGS
@given(graphs)
def test_pivot_matches_brute_force(spark, case):
    edges, types, _ = case
    # Cells are the nodes themselves: give some of them a fact context named after them.
    edges = edges + [("urn:a", "urn:size", "urn:b", "urn:a-mod", "resource")]
    g = to_graph(spark, edges, types)
    assert bag(g.pivot("link", "urn:dimension", "TypeB").edges) == brute_pivot(
        edges, types, "link", "urn:dimension", "TypeB")


@SETTINGS
@given(graphs)
def test_reify_adds_three_edges_per_occurrence(spark, case):
    edges, types, _ = case
    g = to_graph(spark, edges, types)
    out = g.reify(predicate="status", type_iri="urn:t").edges.collect()
    matches = sum(1 for e in edges if "status" in e[1])
    assert len(out) == len(edges) + 3 * matches
    nodes = {r.s for r in out if r.s.startswith("urn:uuid:")}
    assert len(nodes) == matches


literal_text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)
lang_tag = st.from_regex(r"[a-zA-Z]{1,8}(-[a-zA-Z0-9]{1,8}){0,2}", fullmatch=True)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(literal_text, st.one_of(st.none(), lang_tag)), min_size=1, max_size=20))
def test_export_then_parse_gives_the_rows_back(spark, literals):
    from kgcube.sources import export, nquads
    from kgcube.schema import QUAD_COLUMNS

    xsd_string = "http://www.w3.org/2001/XMLSchema#string"
    lang_string = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
    rows = [("urn:s", "urn:p", text, "urn:g" if i % 2 else "", "literal",
             lang_string if lang else xsd_string, lang) for i, (text, lang) in enumerate(literals)]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    back = nquads.parse_nquads(export.nquads_lines(quads), on_error="raise").select(*QUAD_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
