"""Small graphs written in a shorthand, for tests.

A line ``s p o g`` uses prefixes; a quoted object is a plain literal, a
bare number an ``xsd:long`` literal, anything else a resource.
"""

from __future__ import annotations

import shlex
from collections import Counter

from kgcube.graph import QuadGraph
from kgcube.schema import QUAD_SCHEMA

PREFIXES = {
    "obj:": "http://example.org/kgolap/object-model#",
    "cube:": "http://example.org/cube#",
    "x:": "urn:x:",
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
}
XSD_STRING = PREFIXES["xsd:"] + "string"
XSD_LONG = PREFIXES["xsd:"] + "long"


def expand(term: str) -> str:
    for short, full in PREFIXES.items():
        if term.startswith(short):
            return full + term[len(short):]
    return term


def quad_rows(text: str) -> list[tuple]:
    rows = []
    for line in text.strip().splitlines():
        parts = shlex.split(line, posix=False)
        s, p, o, g = parts
        if o.startswith('"'):
            rows.append((expand(s), expand(p), o.strip('"'), expand(g), "literal", XSD_STRING, None))
        elif o.lstrip("-").isdigit():
            rows.append((expand(s), expand(p), o, expand(g), "literal", XSD_LONG, None))
        else:
            rows.append((expand(s), expand(p), expand(o), expand(g), "resource", None, None))
    return rows


def quads(spark, text: str):
    return spark.createDataFrame(quad_rows(text), QUAD_SCHEMA)


def graph(spark, text: str) -> QuadGraph:
    return QuadGraph.from_quads(quads(spark, text))


def spog_bag(df) -> Counter:
    return Counter((r.s, r.p, r.o, r.g) for r in df.select("s", "p", "o", "g").collect())


def expected_bag(text: str) -> Counter:
    return Counter(row[:4] for row in quad_rows(text))
