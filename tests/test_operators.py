"""The five graph operators on small hand-written graphs, including their edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kgcube.functions.terms import vertex_id
from tests.graphs import PREFIXES, expand, expected_bag, graph, quads, spog_bag

OBJ = PREFIXES["obj:"]

PIVOT_IN = """
x:c1 cube:hasLocation x:vienna x:global
x:a1 rdf:type obj:ManoeuvringAreaAvailability x:c1-mod
x:a2 rdf:type obj:ManoeuvringAreaAvailability x:c1-mod
x:a3 rdf:type obj:ManoeuvringAreaAvailability x:c1-mod
x:a1 obj:operationalStatus "Open" x:c1-mod
x:a1 obj:warning "Ice" x:c1-mod
x:a2 obj:operationalStatus "Closed" x:c1-mod
x:r1 obj:availability x:a1 x:c2-mod
"""

PIVOT_OUT = """
x:c1 cube:hasLocation x:vienna x:global
x:a1 obj:operationalStatus "Open" x:c1-mod
x:a1 obj:warning "Ice" x:c1-mod
x:a2 obj:operationalStatus "Closed" x:c1-mod
x:r1 obj:availability x:a1 x:c2-mod
x:a1 obj:hasLocation x:vienna x:c1-mod
x:a2 obj:hasLocation x:vienna x:c1-mod
"""

GROUP_IN = """
x:a1 obj:operationalStatus "Open" x:c1-mod
x:a2 obj:operationalStatus "Open" x:c1-mod
x:a3 obj:operationalStatus "Closed" x:c1-mod
x:a4 obj:operationalStatus "Closed" x:c1-mod
x:a5 obj:operationalStatus "Limited" x:c1-mod
x:a6 obj:operationalStatus "Limited" x:c1-mod
x:a1 obj:warning "Ice" x:c1-mod
x:a2 obj:warning "Ice" x:c1-mod
x:a3 obj:warning "Works" x:c1-mod
x:a5 obj:next x:a1 x:c1-mod
x:r1 obj:availability x:a4 x:c1-mod
x:a1 obj:warning "Birds" x:c2-mod
"""

GROUP_OUT = """
x:a1 obj:operationalStatus "Open" x:c1-mod
x:a2 obj:operationalStatus "Open" x:c1-mod
x:a3 obj:operationalStatus "Closed" x:c1-mod
x:a4 obj:operationalStatus "Closed" x:c1-mod
x:a5 obj:operationalStatus "Limited" x:c1-mod
x:a6 obj:operationalStatus "Limited" x:c1-mod
Open-Group obj:warning "Ice" x:c1-mod
Open-Group obj:warning "Ice" x:c1-mod
Closed-Group obj:warning "Works" x:c1-mod
Limited-Group obj:next x:a1 x:c1-mod
x:r1 obj:availability Closed-Group x:c1-mod
x:a1 obj:grouping Open-Group x:c1-mod
x:a2 obj:grouping Open-Group x:c1-mod
x:a3 obj:grouping Closed-Group x:c1-mod
x:a4 obj:grouping Closed-Group x:c1-mod
x:a5 obj:grouping Limited-Group x:c1-mod
x:a6 obj:grouping Limited-Group x:c1-mod
"""

REPLACE_IN = """
x:u1 rdf:type obj:ManoeuvringAreaUsage x:c1-mod
x:u2 rdf:type obj:ManoeuvringAreaUsage x:c1-mod
x:u1 obj:usageType x:permit x:c1-mod
x:u2 obj:usageType x:permit x:c1-mod
x:u1 obj:operation "Landing" x:c1-mod
x:u2 obj:operation "Takeoff" x:c1-mod
x:a1 obj:usage x:u1 x:c1-mod
x:v1 obj:usageType x:u2 x:c1-mod
x:u1 obj:operation "Taxi" x:c2-mod
"""

REPLACE_OUT = """
x:u1 obj:usageType x:permit x:c1-mod
x:u2 obj:usageType x:permit x:c1-mod
x:permit obj:operation "Landing" x:c1-mod
x:permit obj:operation "Takeoff" x:c1-mod
x:a1 obj:usage x:u1 x:c1-mod
x:v1 obj:usageType x:permit x:c1-mod
x:u1 obj:operation "Taxi" x:c2-mod
"""

AGGREGATE_IN = """
x:k1 rdf:type obj:AircraftCharacteristic x:c1-mod
x:k2 rdf:type obj:AircraftCharacteristic x:c1-mod
x:k3 rdf:type obj:AircraftCharacteristic x:c1-mod
x:k4 rdf:type obj:AircraftCharacteristic x:c1-mod
x:k5 rdf:type obj:AircraftCharacteristic x:c2-mod
x:k6 rdf:type obj:AircraftCharacteristic x:c2-mod
x:k1 obj:wingspanInterpretation x:above x:c1-mod
x:k2 obj:wingspanInterpretation x:above x:c1-mod
x:k3 obj:wingspanInterpretation x:below x:c1-mod
x:k4 obj:wingspanInterpretation x:below x:c1-mod
x:k5 obj:wingspanInterpretation x:above x:c2-mod
x:k6 obj:wingspanInterpretation x:above x:c2-mod
x:k1 obj:wingspan 1500000000 x:c1-mod
x:k2 obj:wingspan 1561074470 x:c1-mod
x:k3 obj:wingspan 600000000 x:c1-mod
x:k4 obj:wingspan 627604772 x:c1-mod
x:k5 obj:wingspan 9 x:c2-mod
x:k6 obj:wingspan 10 x:c2-mod
"""

C1, C2 = expand("x:c1-mod"), expand("x:c2-mod")


def test_pivot_copies_the_cell_location(spark):
    g = graph(spark, PIVOT_IN).pivot("hasLocation", OBJ + "hasLocation", OBJ + "ManoeuvringAreaAvailability",
                                    contexts=[C1, C2])
    assert spog_bag(g.edges) == expected_bag(PIVOT_OUT)


def test_reify_adds_three_edges_per_match(spark):
    text = """
x:a1 obj:usage x:u1 x:c1-mod
x:a2 obj:usage x:u2 x:c1-mod
x:u1 obj:operation "Landing" x:c1-mod
"""
    g = graph(spark, text).reify(predicate=OBJ + "usage", type_iri=OBJ + "usage-type")
    edges = g.edges.collect()
    assert len(edges) == 9
    new = [e for e in edges if e.s.startswith("urn:uuid:")]
    assert Counter(e.p for e in new) == {
        PREFIXES["rdf:"] + "subject": 2, PREFIXES["rdf:"] + "object": 2, OBJ + "usage-type": 2}
    nodes = {e.s for e in new}
    assert len(nodes) == 2
    for n in nodes:
        mine = {e.p: e.o for e in new if e.s == n}
        assert mine[OBJ + "usage-type"] == OBJ + "usage-type"
        assert (mine[PREFIXES["rdf:"] + "subject"], mine[PREFIXES["rdf:"] + "object"]) in {
            (expand("x:a1"), expand("x:u1")), (expand("x:a2"), expand("x:u2"))}


def test_group_by_property_in_scope(spark):
    g = graph(spark, GROUP_IN).group_by_property("operationalStatus", OBJ + "grouping", contexts=[C1])
    assert spog_bag(g.edges) == expected_bag(GROUP_OUT)


def test_group_keeping_out_of_scope_edges(spark):
    g = graph(spark, GROUP_IN).group_by_property("operationalStatus", OBJ + "grouping", contexts=[C1],
                                                 keep_out_of_scope=True)
    bag = spog_bag(g.edges)
    assert sum(bag.values()) == 18
    assert bag[(expand("x:a1"), OBJ + "warning", "Birds", C2)] == 1


def test_replace_by_grouping_in_scope(spark):
    g = graph(spark, REPLACE_IN).replace_by_grouping("ManoeuvringAreaUsage", "usageType", contexts=[C1])
    assert spog_bag(g.edges) == expected_bag(REPLACE_OUT)


def test_replace_redirecting_inbound_edges(spark):
    g = graph(spark, REPLACE_IN).replace_by_grouping("ManoeuvringAreaUsage", "usageType", contexts=[C1],
                                                     redirect_inbound=True)
    bag = spog_bag(g.edges)
    assert bag[(expand("x:a1"), OBJ + "usage", expand("x:permit"), C1)] == 1
    assert bag[(expand("x:v1"), OBJ + "usageType", expand("x:u2"), C1)] == 1


@pytest.mark.parametrize("fn,values", [
    ("SUM", ("3061074470", "1227604772", "19")),
    ("COUNT", ("2", "2", "2")),
    ("AVG", ("1530537235", "613802386", "9")),
    ("MIN", ("1500000000", "600000000", "9")),
    ("MAX", ("1561074470", "627604772", "10")),
])
def test_replace_then_aggregate(spark, fn, values):
    g = graph(spark, AGGREGATE_IN).replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation",
                                                       contexts=[C1, C2])
    out = spog_bag(g.aggregate(OBJ + "wingspan", fn, contexts=[C1, C2]).edges)
    assert out[(expand("x:above"), OBJ + "wingspan", values[0], C1)] == 1
    assert out[(expand("x:below"), OBJ + "wingspan", values[1], C1)] == 1
    assert out[(expand("x:above"), OBJ + "wingspan", values[2], C2)] == 1
    assert sum(out.values()) == 9


def test_group_then_sum(spark):
    g = graph(spark, AGGREGATE_IN).group_by_property("wingspanInterpretation", OBJ + "grouping", contexts=[C1, C2])
    out = spog_bag(g.aggregate(OBJ + "wingspan", "SUM", contexts=[C1, C2]).edges)
    assert out[(expand("x:above") + "-Group", OBJ + "wingspan", "3061074470", C1)] == 1
    assert out[(expand("x:below") + "-Group", OBJ + "wingspan", "1227604772", C1)] == 1
    assert sum(1 for k in out if k[1] == OBJ + "grouping") == 6


def test_substring_and_exact_predicate_matching(spark):
    text = """
x:a1 obj:usage x:u1 x:c1-mod
x:u1 obj:usageType x:permit x:c1-mod
"""
    loose = graph(spark, text).reify(predicate=OBJ + "usage", type_iri=OBJ + "t")
    exact = graph(spark, text).reify(predicate=OBJ + "usage", type_iri=OBJ + "t", match="exact")
    assert loose.edges.count() == 2 + 6
    assert exact.edges.count() == 2 + 3


def test_empty_scope(spark):
    g = graph(spark, GROUP_IN)
    assert g.group_by_property("operationalStatus", OBJ + "grouping", contexts=[]).edges.count() == 0
    assert spog_bag(g.aggregate(OBJ + "warning", "COUNT", contexts=[]).edges) == expected_bag(GROUP_IN)
    assert spog_bag(g.replace_by_grouping(None, "operationalStatus", contexts=[]).edges) == expected_bag(GROUP_IN)
    assert spog_bag(g.reify(predicate="warning", type_iri="urn:t", contexts=[]).edges) == expected_bag(GROUP_IN)


def test_only_the_subject_changes_when_both_ends_are_mapped(spark):
    g = graph(spark, GROUP_IN).group_by_property("operationalStatus", OBJ + "grouping", contexts=[C1])
    assert spog_bag(g.edges)[("Limited-Group", OBJ + "next", expand("x:a1"), C1)] == 1


def test_greatest_grouping_value_wins(spark):
    text = """
x:a1 obj:operationalStatus "Closed" x:c1-mod
x:a1 obj:operationalStatus "Open" x:c1-mod
x:a1 obj:warning "Ice" x:c1-mod
"""
    bag = spog_bag(graph(spark, text).group_by_property("operationalStatus", OBJ + "grouping").edges)
    assert bag[(expand("x:a1"), OBJ + "grouping", "Closed-Group", C1)] == 1
    assert bag[(expand("x:a1"), OBJ + "grouping", "Open-Group", C1)] == 1
    assert bag[("Open-Group", OBJ + "warning", "Ice", C1)] == 1


def test_pivot_missing_dimension_raises_or_skips(spark):
    text = PIVOT_IN + "x:a1 obj:warning \"Snow\" x:c2-mod\n"
    g = graph(spark, text)
    with pytest.raises(Exception, match="urn:x:c2-mod"):
        g.pivot("hasLocation", OBJ + "hasLocation", "ManoeuvringAreaAvailability", on_missing="raise").edges.collect()
    skipped = g.pivot("hasLocation", OBJ + "hasLocation", "ManoeuvringAreaAvailability").edges
    assert skipped.filter((F.col("p") == OBJ + "hasLocation") & (F.col("g") == C2)).count() == 0
    missing = g.missing_dimensions("hasLocation", "ManoeuvringAreaAvailability").collect()
    assert [(r.g, r.n_subjects) for r in missing] == [(C2, 1)]


def test_identical_matches_get_distinct_stable_nodes(spark):
    text = """
x:a1 obj:usage x:u1 x:c1-mod
x:a1 obj:usage x:u1 x:c1-mod
"""
    def nodes():
        g = graph(spark, text).reify(predicate="usage", type_iri=OBJ + "t")
        return sorted({r.s for r in g.edges.collect() if r.s.startswith("urn:uuid:")})

    first = nodes()
    assert len(first) == 2
    assert nodes() == first


def test_reify_many_copies_across_chunks(spark):
    from kgcube.operators.reify import occurrences

    df = quads(spark, "x:a1 obj:usage x:u1 x:c1-mod").select("s", "p", "o", "g", "o_kind", "datatype", "lang")
    many = df.crossJoin(spark.range(10)).drop("id")
    occ = occurrences(many, chunk=3).collect()
    assert sorted(r._k for r in occ) == list(range(1, 11))


def test_integer_mean_truncates_toward_zero(spark):
    text = """
x:k1 obj:wingspan -3 x:c1-mod
x:k1 obj:wingspan -4 x:c1-mod
"""
    out = graph(spark, text).aggregate_values(OBJ + "wingspan", "AVG").collect()
    assert [r.value for r in out] == [-3]


@pytest.mark.parametrize("bad", ["1.5", " 1 ", "12a", "99999999999999999999"])
def test_non_integer_values_stop_sum_but_not_count(spark, bad):
    text = f"""
x:k1 obj:wingspan "{bad}" x:c1-mod
x:k1 obj:wingspan 2 x:c1-mod
"""
    g = graph(spark, text)
    with pytest.raises(Exception, match="not a 64-bit integer"):
        g.aggregate_values(OBJ + "wingspan", "SUM").collect()
    assert [r.value for r in g.aggregate_values(OBJ + "wingspan", "COUNT").collect()] == [2]


def test_sum_overflow_stops_the_job(spark):
    text = """
x:k1 obj:wingspan 9223372036854775807 x:c1-mod
x:k1 obj:wingspan 1 x:c1-mod
"""
    with pytest.raises(Exception, match="overflows"):
        graph(spark, text).aggregate_values(OBJ + "wingspan", "SUM").collect()


def test_unknown_aggregate_is_rejected(spark):
    with pytest.raises(ValueError):
        graph(spark, AGGREGATE_IN).aggregate_values(OBJ + "wingspan", "MEDIAN")


def test_reified_literal_object_keeps_its_datatype(spark):
    g = graph(spark, 'x:a1 obj:warning "Ice" x:c1-mod').reify(predicate="warning", type_iri=OBJ + "t")
    obj = [r for r in g.edges.collect() if r.p == PREFIXES["rdf:"] + "object"]
    assert [(r.o, r.o_kind, r.datatype) for r in obj] == [("Ice", "literal", PREFIXES["xsd:"] + "string")]


def test_two_types_select_a_subject_once(spark):
    text = """
x:a1 rdf:type obj:TypeA x:c1-mod
x:a1 rdf:type obj:TypeB x:global
x:a1 obj:warning "Ice" x:c1-mod
x:c1 cube:hasLocation x:vienna x:global
"""
    g = graph(spark, text)
    for t in ("TypeA", "TypeB"):
        new = g.pivot("hasLocation", OBJ + "loc", t).edges.filter(F.col("p") == OBJ + "loc")
        assert new.count() == 1
    assert g.vertices.filter(F.col("value") == expand("x:a1")).first().type == OBJ + "TypeB"


def test_literal_with_grouped_text_is_redirected(spark):
    text = """
x:a1 obj:operationalStatus "Open" x:c1-mod
x:r1 obj:reference "urn:x:a1" x:c1-mod
"""
    bag = spog_bag(graph(spark, text).group_by_property("operationalStatus", OBJ + "grouping").edges)
    assert bag[(expand("x:r1"), OBJ + "reference", "Open-Group", C1)] == 1


def test_reify_arguments_are_keyword_only(spark):
    with pytest.raises(TypeError):
        graph(spark, GROUP_IN).reify("usage", OBJ + "t")


def test_pivot_after_group_composes(spark):
    g = graph(spark, PIVOT_IN).group_by_property("operationalStatus", OBJ + "grouping")
    out = g.pivot("hasLocation", OBJ + "hasLocation", "ManoeuvringAreaAvailability").edges
    assert out.filter(F.col("s").endswith("-Group") & (F.col("p") == OBJ + "hasLocation")).count() == 0


def test_scoping_to_every_context_equals_the_whole_graph(spark):
    g = graph(spark, AGGREGATE_IN)
    every = [r.g for r in g.edges.select("g").distinct().collect()]
    for whole, scoped in [
        (g.aggregate(OBJ + "wingspan", "SUM"), g.aggregate(OBJ + "wingspan", "SUM", contexts=every)),
        (g.replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation"),
         g.replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation", contexts=every)),
        (g.group_by_property("wingspanInterpretation", "urn:l"),
         g.group_by_property("wingspanInterpretation", "urn:l", contexts=every)),
    ]:
        assert spog_bag(whole.edges) == spog_bag(scoped.edges)


def test_scope_given_as_a_table_equals_the_list(spark):
    g = graph(spark, GROUP_IN)
    table = spark.createDataFrame([(C1,), (C1,), ("urn:x:none",)], "g string")
    a = g.group_by_property("operationalStatus", OBJ + "grouping", contexts=table)
    b = g.group_by_property("operationalStatus", OBJ + "grouping", contexts=[C1])
    assert spog_bag(a.edges) == spog_bag(b.edges)


def test_replace_keeps_the_edge_count(spark):
    g = graph(spark, REPLACE_IN)
    assert g.replace_by_grouping("ManoeuvringAreaUsage", "usageType").edges.count() == g.edges.count()


def test_results_do_not_depend_on_partitioning(spark):
    g = graph(spark, AGGREGATE_IN)
    spread = type(g)(g.edges.repartition(7), g.types.repartition(3))
    a = g.group_by_property("wingspanInterpretation", "urn:l").aggregate(OBJ + "wingspan", "SUM")
    b = spread.group_by_property("wingspanInterpretation", "urn:l").aggregate(OBJ + "wingspan", "SUM")
    assert spog_bag(a.edges) == spog_bag(b.edges)


def test_vertex_id_vectors(spark):
    df = spark.createDataFrame([("",), ("2",), ("urn:x:a",), ("Open-Group",), ("Zürich",)], "v string")
    got = {r.v: r.id for r in df.select("v", vertex_id(F.col("v")).alias("id")).collect()}
    assert got == {
        "": -3162216497309273596,
        "2": -4026655064267669661,
        "urn:x:a": -1385084731139148888,
        "Open-Group": 5333510761176446528,
        "Zürich": 1169390102416866194,
    }


def test_orphans_after_aggregation(spark):
    text = """
x:k1 obj:wingspan 5 x:c1-mod
x:k1 obj:wingspan 6 x:c1-mod
"""
    orphans = {r.value for r in graph(spark, text).aggregate(OBJ + "wingspan", "SUM").orphans().collect()}
    assert orphans == {"5", "6"}


def test_no_python_or_cartesian_product_in_operator_plans(spark):
    g = graph(spark, AGGREGATE_IN)
    plans = [
        g.group_by_property("wingspanInterpretation", "urn:l", contexts=[C1]).edges,
        g.replace_by_grouping("AircraftCharacteristic", "wingspanInterpretation").edges,
        g.aggregate(OBJ + "wingspan", "AVG").edges,
        g.pivot("hasLocation", "urn:loc", "Aircraft").edges,
        g.reify(predicate="wingspan", type_iri="urn:t").edges,
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
