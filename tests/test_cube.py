"""Cube subtotals, fact rows and element restrictions on small hand-made graphs."""

from collections import defaultdict
from itertools import chain, combinations

import pytest

from kgcube.plans import airfield
from kgcube.schema import QUAD_SCHEMA, RDF_TYPE, XSD
from tests.oracle import spark_rows

EX = airfield.EX


def save(spark, scratch, rows):
    """Rows (s, property, o, g) as a table of quads; numbers and dates are literals."""
    full = [(s, RDF_TYPE if p == "a" else EX + p, o, g, *(("resource", None, None) if o[:1].isalpha() else ("literal", XSD + "string", None)))
            for s, p, o, g in rows]
    spark.createDataFrame(full, QUAD_SCHEMA).repartition(3).write.parquet(f"{scratch}/quads.parquet")
    return scratch


# Cells: c1 and c2 share a location and month, c3 has no location, c4 has no dimension at all.
CUBE = [
    ("c1", "hasLocation", "LOWW", ""), ("c1", "hasDate", "2026-01-02", "x"), ("c1", "hasImportance", "high", ""),
    ("c2", "hasLocation", "LOWG", ""), ("c2", "hasLocation", "LOWW", "y"), ("c2", "hasDate", "2026-01-30", ""), ("c2", "hasImportance", "low", ""),
    ("c3", "hasDate", "soon", ""), ("c3", "hasImportance", "low", ""),
    ("n1", "a", "ManoeuvringAreaAvailability", "elsewhere"), ("n2", "a", "ManoeuvringAreaAvailability", ""), ("n2", "a", "Thing", ""), ("other", "a", "Thing", ""),
    ("n1", "operationalStatus", "Open", "c1-mod"), ("n1", "operationalStatus", "Closed ", "c1-mod"), ("n1", "operationalStatus", "Open", "c2-mod"),
    ("n2", "element", "rwy", "c3-mod"), ("n2", "note", "Text", "c4-mod"), ("other", "operationalStatus", "Open", "c1-mod"),
    ("n1", "usage", "u1", "c1-mod"), ("u1", "usageType", "T2", "c1-mod"), ("u1", "usageType", "T1", "c1-mod"), ("u1", "usageType", "T3", "c2-mod"),
    ("p1", "wingspan", "036", "c1-mod"), ("p1", "wingspan", "036", "c1-mod"), ("p2", "wingspan", "+4", "c3-mod"), ("p3", "wingspan", "-1", "c5-mod"),
]


def test_every_level_counts_members_once(spark, scratch):
    found = {tuple(r) for r in airfield.cube_subtotals(spark, save(spark, scratch, CUBE)).collect()}
    cells = {"c1-mod": ("LOWW", "2026-01", "high"), "c2-mod": ("LOWW", "2026-01", "low"), "c3-mod": (None, "soon", "low")}
    members = {(s, g) for s, _, _, g in CUBE if s in ("n1", "n2") and g.endswith("-mod")}
    spans = [(int(o), g) for _, p, o, g in CUBE if p == "wingspan"]
    names = ("location", "month", "importance")
    want = set()
    for kept in chain.from_iterable(combinations(range(3), n) for n in range(4)):
        groups = defaultdict(lambda: (set(), []))
        key = lambda g: tuple(cells.get(g, (None,) * 3)[i] if i in kept else None for i in range(3))
        for s, g in members:
            groups[key(g)][0].add(s)
        for v, g in spans:
            groups[key(g)][1].append(v)
        want |= {(",".join(names[i] for i in kept), *k, len(s), sum(v)) for k, (s, v) in groups.items()}
    assert found == want
    assert ("", None, None, None, 2, 75) in found and ("location", None, None, None, 1, 3) in found


def test_repeated_statements_leave_facts_alone(spark, scratch):
    want = {
        ("n1", "c1-mod", "LOWW", "2026-01-02", "high", ("Closed ", "Open"), (), (), ("T1", "T2")),
        ("n1", "c2-mod", "LOWW", "2026-01-30", "low", ("Open",), (), (), ()),
        ("n2", "c3-mod", None, None, "low", (), ("rwy",), (), ()),
        ("n2", "c4-mod", None, None, None, (), (), (), ()),
    }
    for name, rows in (("once", CUBE), ("twice", CUBE * 2)):
        _, found = spark_rows(airfield.availability_facts(spark, save(spark, f"{scratch}/{name}", rows)))
        assert len(found) == 4
        assert {(*r[:3], r[3] and str(r[3]), *r[4:]) for r in found} == want


USAGES = [
    ("n", "element", "rwy", "g"), ("n", "element", "twy", "g"), ("n", "usage", "full", "g"), ("n", "usage", "bare", "g"), ("n", "usage", "typeless", "g"),
    ("n", "usage", "unmarked", "g"), ("alone", "usage", "lost", "g"), ("n", "usage", "away", "h"),
    ("full", "usageType", "PERMIT", "g"), ("full", "aircraft", "p1", "g"), ("full", "aircraft", "p2", "g"),
    ("typeless", "aircraft", "p1", "g"), ("unmarked", "usageType", "PERMIT", "g"), ("unmarked", "aircraft", "p3", "g"), ("lost", "usageType", "PERMIT", "g"),
    ("p1", "wingspanInterpretation", "BELOW", "g"), ("p2", "wingspanInterpretation", "BELOW", "g"), ("p2", "wingspanInterpretation", "ABOVE", "g"),
    ("p1", "wingspan", "9", "g"), ("p1", "wingspan", "10", "g"), ("p2", "wingspan", "30", "g"), ("p3", "wingspan", "50", "g"), ("p2", "wingspan", "99", "h"),
]


def test_usages_count_whatever_they_lack(spark, scratch):
    want = {("PERMIT", "BELOW", 1, 9, 30), ("PERMIT", "ABOVE", 1, 30, 30), ("PERMIT", None, 1, 50, 50), (None, "BELOW", 1, 9, 10), (None, None, 1, None, None)}
    for name, rows in (("once", USAGES), ("twice", USAGES * 2)):
        found = [tuple(r) for r in airfield.element_restrictions(spark, save(spark, f"{scratch}/{name}", rows)).collect()]
        assert len(found) == 10
        assert set(found) == {(e, "g", *r) for e in ("rwy", "twy") for r in want}


@pytest.mark.parametrize("job, rows", [(airfield.cube_subtotals, CUBE), (airfield.element_restrictions, USAGES)])
def test_wingspans_must_be_whole_numbers(spark, scratch, job, rows):
    with pytest.raises(Exception, match="not a 64-bit integer"):
        job(spark, save(spark, scratch, [*rows, ("p1", "wingspan", "9 m", "g")])).collect()
