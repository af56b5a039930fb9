"""Reference SQL for the notice-graph jobs, as plain relational queries.

Each constant states in SQL what one job returns, over tables registered
under their own names (``quads``, ``scopes``, ``context_renames``,
``nq_lines``).  The graph operators are written independently of the
DataFrame code, so comparing both is a check of the operator semantics.
The dialect is DuckDB's.
"""

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
EX = "http://onto.example.org/airfield#"

_BASE = f"""
edges AS (SELECT * FROM quads WHERE NOT contains(p, '{RDF_TYPE}')),
types AS (SELECT s, o AS type, g FROM quads WHERE contains(p, '{RDF_TYPE}'))"""

_INT = "CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS BIGINT) IS NOT NULL " \
       "THEN CAST(o AS BIGINT) ELSE error('not a 64-bit integer: ' || o) END"

_AGG = {
    "SUM": "CAST(SUM(v) AS BIGINT)",
    "COUNT": "COUNT(*)",
    "AVG": "CAST(SUM(v)::HUGEINT // COUNT(*) AS BIGINT)",
    "MIN": "MIN(v)",
    "MAX": "MAX(v)",
}


def _aggregate_sql(fn: str, scope: str | None = None, source: str = "edges") -> str:
    in_scope = f" AND g IN (SELECT g FROM scopes WHERE scope = '{scope}')" if scope else ""
    value = "NULL" if fn == "COUNT" else _INT
    return f"""
WITH {_BASE},
inputs AS (SELECT s, g, {value} AS v FROM {source} WHERE p = '{EX}wingspan'{in_scope})
SELECT s, p, o, g FROM {source} WHERE NOT (p = '{EX}wingspan'{in_scope})
UNION ALL
SELECT s, '{EX}wingspan', CAST({_AGG[fn]} AS VARCHAR), g FROM inputs GROUP BY s, g
"""


WINGSPAN_SUM_SQL = _aggregate_sql("SUM")
WINGSPAN_COUNT_SQL = _aggregate_sql("COUNT")
WINGSPAN_AVG_SQL = _aggregate_sql("AVG")
WINGSPAN_MAX_SQL = _aggregate_sql("MAX")
WINGSPAN_MIN_SQL = _aggregate_sql("MIN")
WINTER_WINGSPAN_SUM_SQL = _aggregate_sql("SUM", "winter")
WINTER_WINGSPAN_COUNT_SQL = _aggregate_sql("COUNT", "winter")
WINTER_WINGSPAN_AVG_SQL = _aggregate_sql("AVG", "winter")
WINTER_WINGSPAN_MAX_SQL = _aggregate_sql("MAX", "winter")
WINTER_WINGSPAN_MIN_SQL = _aggregate_sql("MIN", "winter")

WINGSPAN_SUM_PER_SCOPE_SQL = f"""
WITH {_BASE},
lists AS (SELECT DISTINCT scope, g FROM scopes),
tagged AS (SELECT l.scope, e.s, e.g, e.o FROM edges e JOIN lists l ON e.g = l.g WHERE e.p = '{EX}wingspan')
SELECT scope, s, g, CAST(SUM({_INT}) AS BIGINT) AS total FROM tagged GROUP BY scope, s, g
"""


def _group_sql(prop: str, scope: str | None = None, keep_out_of_scope: bool = False, source: str = "edges") -> str:
    where = f"g IN (SELECT g FROM scopes WHERE scope = '{scope}')" if scope else "TRUE"
    kept = f"\nUNION ALL\nSELECT s, p, o, g FROM {source} WHERE NOT ({where})" if keep_out_of_scope else ""
    return f"""
WITH {_BASE},
inside AS (SELECT * FROM {source} WHERE {where}),
members AS (SELECT * FROM inside WHERE contains(p, '{prop}')),
m AS (SELECT s AS k, max(o) || '-Group' AS grp FROM members GROUP BY s)
SELECT s, p, o, g FROM members
UNION ALL
SELECT COALESCE(ms.grp, e.s), e.p, CASE WHEN ms.grp IS NULL AND mo.grp IS NOT NULL THEN mo.grp ELSE e.o END, e.g
FROM inside e LEFT JOIN m ms ON e.s = ms.k LEFT JOIN m mo ON e.o = mo.k
WHERE NOT contains(e.p, '{prop}')
UNION ALL
SELECT s, '{EX}grouping', o || '-Group', g FROM members{kept}
"""


GROUP_BY_INTERPRETATION_SQL = _group_sql("wingspanInterpretation")
HUB_GROUP_BY_STATUS_SQL = _group_sql("operationalStatus", "hub")
HUB_GROUP_BY_STATUS_KEEPING_REST_SQL = _group_sql("operationalStatus", "hub", keep_out_of_scope=True)
GROUP_BY_STATUS_SQL = _group_sql("operationalStatus")


def _replace_sql(subject_type: str, prop: str, scope: str | None = None, redirect: bool = False,
                 source: str = "edges") -> str:
    where = f"g IN (SELECT g FROM scopes WHERE scope = '{scope}')" if scope else "TRUE"
    obj_test = "NOT contains(e.p, '{p}')" if redirect else "contains(e.p, '{p}')"
    obj_test = obj_test.format(p=prop)
    return f"""
WITH {_BASE},
typed AS (SELECT DISTINCT s FROM types WHERE contains(type, '{subject_type}')),
m AS (SELECT s AS k, max(o) AS v FROM {source}
      WHERE s IN (SELECT s FROM typed) AND contains(p, '{prop}') AND {where} GROUP BY s)
SELECT
  CASE WHEN {where.replace('g IN', 'e.g IN')} AND ms.v IS NOT NULL AND NOT contains(e.p, '{prop}') THEN ms.v ELSE e.s END AS s,
  e.p,
  CASE WHEN {where.replace('g IN', 'e.g IN')} AND NOT (ms.v IS NOT NULL AND NOT contains(e.p, '{prop}'))
            AND mo.v IS NOT NULL AND {obj_test} THEN mo.v ELSE e.o END AS o,
  e.g
FROM {source} e LEFT JOIN m ms ON e.s = ms.k LEFT JOIN m mo ON e.o = mo.k
"""


USAGE_BY_TYPE_SQL = _replace_sql("ManoeuvringAreaUsage", "usageType")
WINTER_USAGE_BY_TYPE_SQL = _replace_sql("ManoeuvringAreaUsage", "usageType", "winter")
USAGE_BY_TYPE_REDIRECTED_SQL = _replace_sql("ManoeuvringAreaUsage", "usageType", redirect=True)


def _pivot_new_sql(scope: str | None = None, source: str = "edges") -> str:
    cell_in = f" AND s || '-mod' IN (SELECT g FROM scopes WHERE scope = '{scope}')" if scope else ""
    fact_in = f" AND g IN (SELECT g FROM scopes WHERE scope = '{scope}')" if scope else ""
    return f"""
d AS (SELECT s || '-mod' AS cg, max(o) AS v FROM {source} WHERE contains(p, 'hasLocation'){cell_in} GROUP BY 1),
typed AS (SELECT DISTINCT s FROM types WHERE contains(type, 'ManoeuvringAreaAvailability')),
sel AS (SELECT DISTINCT s, g FROM {source} WHERE s IN (SELECT s FROM typed){fact_in}),
new AS (SELECT sel.s, '{EX}hasLocation' AS p, d.v AS o, sel.g FROM sel JOIN d ON sel.g = d.cg)"""


LOCATION_PIVOT_SQL = f"""
WITH {_BASE},{_pivot_new_sql()}
SELECT s, p, o, g FROM edges UNION ALL SELECT s, p, o, g FROM new
"""

SAMPLE_LOCATION_PIVOT_SQL = f"""
WITH {_BASE},{_pivot_new_sql('sample')}
SELECT s, p, o, g FROM edges UNION ALL SELECT s, p, o, g FROM new
"""

CONTEXTS_WITHOUT_LOCATION_SQL = f"""
WITH {_BASE},
d AS (SELECT DISTINCT s || '-mod' AS cg FROM edges WHERE contains(p, 'hasLocation')),
typed AS (SELECT DISTINCT s FROM types WHERE contains(type, 'ManoeuvringAreaAvailability')),
sel AS (SELECT DISTINCT s, g FROM edges WHERE s IN (SELECT s FROM typed))
SELECT g, COUNT(*) AS n_subjects FROM sel WHERE g NOT IN (SELECT cg FROM d) GROUP BY g
"""

LOCATION_PIVOT_THEN_GROUP_SQL = f"""
WITH {_BASE},{_pivot_new_sql()},
pivoted AS (SELECT s, p, o, g FROM edges UNION ALL SELECT s, p, o, g FROM new),
members AS (SELECT * FROM pivoted WHERE contains(p, '{EX}hasLocation')),
m AS (SELECT s AS k, max(o) || '-Group' AS grp FROM members GROUP BY s)
SELECT s, p, o, g FROM members
UNION ALL
SELECT COALESCE(ms.grp, e.s), e.p, CASE WHEN ms.grp IS NULL AND mo.grp IS NOT NULL THEN mo.grp ELSE e.o END, e.g
FROM pivoted e LEFT JOIN m ms ON e.s = ms.k LEFT JOIN m mo ON e.o = mo.k
WHERE NOT contains(e.p, '{EX}hasLocation')
UNION ALL
SELECT s, '{EX}grouping', o || '-Group', g FROM members
"""


def _chain_sql(first: str, fn: str) -> str:
    """A grouping or replacement in scope 'hub' followed by an aggregate in the same scope."""
    step = first.replace("WITH", "", 1).strip()
    in_hub = "g IN (SELECT g FROM scopes WHERE scope = 'hub')"
    value = "NULL" if fn == "COUNT" else _INT
    return f"""
WITH step AS (WITH {step}),
inputs AS (SELECT s, g, {value} AS v FROM step WHERE p = '{EX}wingspan' AND {in_hub})
SELECT s, p, o, g FROM step WHERE NOT (p = '{EX}wingspan' AND {in_hub})
UNION ALL
SELECT s, '{EX}wingspan', CAST({_AGG[fn]} AS VARCHAR), g FROM inputs GROUP BY s, g
"""


_HUB_GROUP = _group_sql("wingspanInterpretation", "hub")
_HUB_REPLACE = _replace_sql("AircraftCharacteristic", "wingspanInterpretation", "hub")
HUB_GROUP_THEN_SUM_SQL = _chain_sql(_HUB_GROUP, "SUM")
HUB_GROUP_THEN_COUNT_SQL = _chain_sql(_HUB_GROUP, "COUNT")
HUB_REPLACE_THEN_SUM_SQL = _chain_sql(_HUB_REPLACE, "SUM")
HUB_REPLACE_THEN_COUNT_SQL = _chain_sql(_HUB_REPLACE, "COUNT")

_WINNING_RENAMES = """
renames AS (
  SELECT old_g, arg_max(new_g, (renamed_at, new_g)) AS new_g FROM context_renames GROUP BY old_g
)"""

RELABELLED_EDGES_SQL = f"""
WITH {_BASE},{_WINNING_RENAMES}
SELECT e.s, e.p, e.o, COALESCE(r.new_g, e.g) AS g FROM edges e LEFT JOIN renames r ON e.g = r.old_g
"""

RENAME_CONFLICTS_SQL = f"""
WITH {_WINNING_RENAMES.strip()},
n AS (SELECT old_g, COUNT(DISTINCT new_g) AS n_names FROM context_renames GROUP BY old_g)
SELECT n.old_g, n.n_names, r.new_g AS chosen FROM n JOIN renames r USING (old_g) WHERE n.n_names >= 2
"""

ROLLUP_INTERPRETATION_SUM_SQL = f"""
WITH {_BASE},{_WINNING_RENAMES},
moved AS (SELECT e.s, e.p, e.o, COALESCE(r.new_g, e.g) AS g FROM edges e LEFT JOIN renames r ON e.g = r.old_g),
typed AS (SELECT DISTINCT s FROM types WHERE contains(type, 'AircraftCharacteristic')),
m AS (SELECT s AS k, max(o) AS v FROM moved
      WHERE s IN (SELECT s FROM typed) AND contains(p, 'wingspanInterpretation') GROUP BY s),
replaced AS (
  SELECT CASE WHEN m.v IS NOT NULL AND NOT contains(x.p, 'wingspanInterpretation') THEN m.v ELSE x.s END AS s,
         x.p, x.o, x.g
  FROM moved x LEFT JOIN m ON x.s = m.k)
SELECT s, g, CAST(SUM({_INT}) AS BIGINT) AS total FROM replaced WHERE p = '{EX}wingspan' GROUP BY s, g
"""


def _replace_step(source: str, subject_type: str, prop: str) -> str:
    return f"""(
  SELECT CASE WHEN ms.v IS NOT NULL AND NOT contains(e.p, '{prop}') THEN ms.v ELSE e.s END AS s, e.p,
         CASE WHEN NOT (ms.v IS NOT NULL AND NOT contains(e.p, '{prop}')) AND mo.v IS NOT NULL
                   AND contains(e.p, '{prop}') THEN mo.v ELSE e.o END AS o, e.g
  FROM {source} e
  LEFT JOIN (SELECT s AS k, max(o) AS v FROM {source}
             WHERE s IN (SELECT s FROM types WHERE contains(type, '{subject_type}')) AND contains(p, '{prop}')
             GROUP BY s) ms ON e.s = ms.k
  LEFT JOIN (SELECT s AS k, max(o) AS v FROM {source}
             WHERE s IN (SELECT s FROM types WHERE contains(type, '{subject_type}')) AND contains(p, '{prop}')
             GROUP BY s) mo ON e.o = mo.k)"""


OPERATOR_CHAIN_COUNT_SQL = f"""
WITH {_BASE},
r1 AS {_replace_step('edges', 'ManoeuvringAreaUsage', 'usageType')},
r2 AS {_replace_step('r1', 'AircraftCharacteristic', 'wingspanInterpretation')},
members AS (SELECT * FROM r2 WHERE contains(p, 'operationalStatus')),
m AS (SELECT s AS k, max(o) || '-Group' AS grp FROM members GROUP BY s),
r3 AS (
  SELECT s, p, o, g FROM members
  UNION ALL
  SELECT COALESCE(ms.grp, e.s), e.p, CASE WHEN ms.grp IS NULL AND mo.grp IS NOT NULL THEN mo.grp ELSE e.o END, e.g
  FROM r2 e LEFT JOIN m ms ON e.s = ms.k LEFT JOIN m mo ON e.o = mo.k
  WHERE NOT contains(e.p, 'operationalStatus'))
SELECT s, g, COUNT(*) AS total FROM r3 WHERE p = '{EX}wingspan' GROUP BY s, g
"""

USAGE_EDGES_SQL = f"WITH {_BASE} SELECT * FROM edges WHERE contains(p, '{EX}usage')"
WINGSPAN_EDGES_SQL = f"WITH {_BASE} SELECT * FROM edges WHERE p = '{EX}wingspan'"
SAMPLE_CONTEXT_EDGES_SQL = f"WITH {_BASE} SELECT * FROM edges WHERE g IN (SELECT g FROM scopes WHERE scope = 'sample')"
USAGE_SUBJECT_EDGES_SQL = f"""
WITH {_BASE}
SELECT * FROM edges WHERE s IN (SELECT s FROM types WHERE contains(type, 'ManoeuvringAreaUsage'))
"""
RUNWAY_EDGES_SQL = f"WITH {_BASE} SELECT * FROM edges WHERE contains(s, '/RWY-') OR contains(o, '/RWY-')"
TYPE_ASSERTIONS_SQL = f"WITH {_BASE} SELECT s, type, g FROM types"
EDGES_SQL = f"WITH {_BASE} SELECT * FROM edges"
EDGE_COUNTS_SQL = f"WITH {_BASE} SELECT g, p, COUNT(*) AS n_edges FROM edges GROUP BY g, p"
DISTINCT_COUNTS_SQL = f"""
WITH {_BASE},
d AS (SELECT g, COUNT(*) AS n_distinct_edges FROM (SELECT DISTINCT g, s, p, o, o_kind, datatype, lang FROM edges) GROUP BY g)
SELECT e.g, COUNT(DISTINCT e.s) AS n_subjects, any_value(d.n_distinct_edges) AS n_distinct_edges, COUNT(*) AS n_edges
FROM edges e JOIN d USING (g) GROUP BY e.g
"""

UNTYPED_VERTICES_SQL = f"""
WITH {_BASE},
uses AS (SELECT s AS value, 1 AS r FROM edges UNION ALL SELECT o, CASE WHEN o_kind = 'resource' THEN 1 ELSE 0 END FROM edges)
SELECT value, CASE WHEN max(r) = 1 THEN 'resource' ELSE 'literal' END AS kind FROM uses GROUP BY value
"""

TYPED_VERTICES_SQL = f"""
WITH {_BASE}
SELECT s AS value, max(type) AS type, COUNT(DISTINCT type) AS n_types FROM types GROUP BY s
"""

_VERTICES = """
uses AS (SELECT s AS value, 1 AS r FROM edges
         UNION ALL SELECT o, CASE WHEN o_kind = 'resource' THEN 1 ELSE 0 END FROM edges
         UNION ALL SELECT s, 1 FROM types),
vertices AS (
  SELECT u.value, CASE WHEN max(u.r) = 1 THEN 'resource' ELSE 'literal' END AS kind,
         (SELECT max(t.type) FROM types t WHERE t.s = u.value) AS type
  FROM uses u GROUP BY u.value)"""

VERTICES_SQL = f"WITH {_BASE},{_VERTICES} SELECT value, kind, type FROM vertices"

_ID = """(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END)::BIGINT"""


def _id_of(col: str) -> str:
    h = f"md5({col})"
    hi = f"('0x' || substr({h}, 1, 8))::BIGINT::HUGEINT"
    lo = f"('0x' || substr({h}, 9, 8))::BIGINT"
    u = f"({hi} * 4294967296 + (({lo} & 4294905855) | 12288))"
    return _ID.replace("u", u)


VERTEX_IDS_SQL = f"WITH {_BASE},{_VERTICES} SELECT value, {_id_of('value')} AS id FROM vertices"
EDGE_IDS_SQL = f"WITH {_BASE} SELECT {_id_of('s')} AS src, p, {_id_of('o')} AS dst, g FROM edges"

TRIPLETS_SQL = f"""
WITH {_BASE},
t AS (SELECT s, max(type) AS type FROM types GROUP BY s)
SELECT e.s, e.p, e.o, e.g, ts.type AS s_type, tobj.type AS o_type
FROM edges e LEFT JOIN t ts ON e.s = ts.s LEFT JOIN t tobj ON e.o = tobj.s
"""

ORPHANS_AFTER_WINGSPAN_SUM_SQL = f"""
WITH {_BASE},
inputs AS (SELECT s, g, {_INT} AS v FROM edges WHERE p = '{EX}wingspan'),
after AS (SELECT s, o FROM edges WHERE p <> '{EX}wingspan'
          UNION ALL SELECT s, CAST(CAST(SUM(v) AS BIGINT) AS VARCHAR) FROM inputs GROUP BY s, g),
before AS (SELECT s AS value FROM edges UNION SELECT o FROM edges UNION SELECT s FROM types),
vall AS (SELECT value FROM before UNION SELECT o FROM after)
SELECT value FROM vall
WHERE value NOT IN (SELECT s FROM after) AND value NOT IN (SELECT o FROM after) AND value NOT IN (SELECT s FROM types)
"""

DUPLICATE_EDGES_SQL = f"""
WITH {_BASE}
SELECT s, p, o, g, o_kind, datatype, lang, COUNT(*) AS n FROM edges
GROUP BY s, p, o, g, o_kind, datatype, lang HAVING COUNT(*) >= 2
"""

INTEGER_VALUE_CHECK_SQL = f"""
WITH {_BASE}
SELECT p, COUNT(*) AS n_literals,
       COUNT(*) FILTER (WHERE regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS BIGINT) IS NOT NULL) AS n_integers,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS BIGINT) IS NOT NULL) AS n_other
FROM edges WHERE o_kind = 'literal' GROUP BY p
"""

MULTI_TYPED_SQL = f"""
WITH {_BASE}
SELECT s, COUNT(DISTINCT type) AS n_types, list_sort(list(DISTINCT type)) AS types
FROM types GROUP BY s HAVING COUNT(DISTINCT type) >= 2
"""

RESOURCE_LITERAL_COLLISIONS_SQL = f"""
WITH {_BASE},
res AS (SELECT s AS value FROM quads UNION SELECT o FROM edges WHERE o_kind = 'resource'),
lit AS (SELECT o AS value, COUNT(*) AS n_literal FROM edges WHERE o_kind = 'literal' GROUP BY o)
SELECT lit.value, lit.n_literal FROM lit WHERE lit.value IN (SELECT value FROM res)
"""

MULTI_VALUED_STATUS_SQL = f"""
WITH {_BASE}
SELECT s, COUNT(DISTINCT o) AS n_values, max(o) AS chosen FROM edges
WHERE contains(p, 'operationalStatus') GROUP BY s HAVING COUNT(DISTINCT o) >= 2
"""

SCOPE_COVERAGE_SQL = f"""
WITH {_BASE},
lists AS (SELECT DISTINCT scope, g FROM scopes),
c AS (SELECT g, COUNT(*) AS n FROM edges GROUP BY g)
SELECT l.scope, l.g, COALESCE(c.n, 0) AS n_edges FROM lists l LEFT JOIN c ON l.g = c.g
"""

_IRI = r'<(?:[^\x00-\x20<>"{}|^`\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*>'
_BNODE = r"_:[A-Za-z0-9_:\x{00C0}-\x{EFFFF}](?:[A-Za-z0-9_:.\-\x{00B7}-\x{EFFFF}]*[A-Za-z0-9_:\-\x{00B7}-\x{EFFFF}])?"
_LIT = r'"(?:[^"\\\n\r]|\\[tbnrf"' + "''" + r'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*"(?:\^\^' + _IRI + r'|@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)?'
NQUADS_STATEMENT_RE2 = (
    r"[ \t]*(?:" + _IRI + "|" + _BNODE + r")[ \t]*" + _IRI + r"[ \t]*(?:" + _IRI + "|" + _BNODE + "|" + _LIT
    + r")[ \t]*(?:(?:" + _IRI + "|" + _BNODE + r")[ \t]*)?\.[ \t]*(?:#.*)?"
)

_LINE = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

MALFORMED_LINES_SQL = f"""
WITH l AS (SELECT file, line_no, arrived, line, {_LINE} AS t FROM nq_lines)
SELECT file, line_no, arrived, line FROM l
WHERE NOT regexp_full_match(t, '[\\s\\pZ]*(#.*)?', 's')
  AND NOT regexp_full_match(t, '{NQUADS_STATEMENT_RE2}', 's')
"""

WINGSPAN_AVG_BY_INTERPRETATION_SQL = f"""
WITH {_BASE},
r AS {_replace_step('edges', 'AircraftCharacteristic', 'wingspanInterpretation')}
SELECT s, g, CAST(SUM({_INT})::HUGEINT // COUNT(*) AS BIGINT) AS avg FROM r WHERE p = '{EX}wingspan' GROUP BY s, g
"""

OPERATIONS_BY_USAGE_TYPE_SQL = f"""
WITH {_BASE},
r AS {_replace_step('edges', 'ManoeuvringAreaUsage', 'usageType')}
SELECT s, g, COUNT(*) AS n_operations FROM r WHERE p = '{EX}operation' GROUP BY s, g
"""

DATE_PIVOT_EDGES_SQL = f"""
WITH {_BASE},
d AS (SELECT s || '-mod' AS cg, arg_max(struct_pack(o := o, k := o_kind, dt := datatype, l := lang),
                                         struct_pack(o := o, k := o_kind, dt := datatype, l := lang)) AS v
      FROM edges WHERE contains(p, 'hasDate') GROUP BY 1),
typed AS (SELECT DISTINCT s FROM types WHERE contains(type, 'ManoeuvringAreaAvailability')),
sel AS (SELECT DISTINCT s, g FROM edges WHERE s IN (SELECT s FROM typed))
SELECT sel.s, '{EX}hasDate' AS p, d.v.o AS o, sel.g, d.v.k AS o_kind, d.v.dt AS datatype, d.v.l AS lang
FROM sel JOIN d ON sel.g = d.cg
"""

STATUS_COUNTS_PER_CELL_SQL = f"""
WITH {_BASE},{_pivot_new_sql()},
pivoted AS (SELECT s, p, o, g FROM edges UNION ALL SELECT s, p, o, g FROM new),
m AS (SELECT s AS k, max(o) || '-Group' AS grp FROM pivoted WHERE contains(p, 'operationalStatus') GROUP BY s)
SELECT COALESCE(m.grp, x.s) AS s, x.g, COUNT(*) AS n
FROM pivoted x LEFT JOIN m ON x.s = m.k
WHERE x.p = '{EX}hasLocation'
GROUP BY 1, 2
"""

_CELLS = """
cells AS (SELECT s || '-mod' AS g, max(o) FILTER (contains(p, 'hasLocation')) AS location,
                 max(o) FILTER (contains(p, 'hasDate')) AS date, max(o) FILTER (contains(p, 'hasImportance')) AS importance
          FROM edges GROUP BY 1),
available AS (SELECT s, g, p, o FROM edges WHERE s IN (SELECT s FROM types WHERE contains(type, 'ManoeuvringAreaAvailability')))"""

CUBE_SUBTOTALS_SQL = f"""
WITH {_BASE},{_CELLS},
facts AS (SELECT g, s, NULL::BIGINT AS v FROM available
          UNION ALL SELECT g, NULL, {_INT} FROM edges WHERE p = '{EX}wingspan'),
placed AS (SELECT s, v, location, left(date, 7) AS month, importance FROM facts LEFT JOIN cells USING (g))
SELECT concat_ws(',', CASE WHEN GROUPING(location) = 0 THEN 'location' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END,
                 CASE WHEN GROUPING(importance) = 0 THEN 'importance' END) AS level,
       location, month, importance, COUNT(DISTINCT s) AS n_availabilities, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_wingspan
FROM placed GROUP BY CUBE (location, month, importance)
"""


def _list_sql(predicate: str, name: str) -> str:
    return f"COALESCE(list_sort(list(DISTINCT a.o) FILTER (a.p = '{EX}{predicate}')), []) AS {name}"


AVAILABILITY_FACTS_SQL = f"""
WITH {_BASE},{_CELLS},
usages AS (SELECT a.s, a.g, list_sort(list(DISTINCT t.o)) AS usage_types FROM available a
           JOIN edges t ON t.s = a.o AND t.g = a.g AND t.p = '{EX}usageType' WHERE a.p = '{EX}usage' GROUP BY ALL),
facts AS (SELECT a.s, a.g, {_list_sql('operationalStatus', 'statuses')}, {_list_sql('element', 'elements')},
                 {_list_sql('warning', 'warnings')} FROM available a GROUP BY ALL)
SELECT s, g, location, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day,
       importance, statuses, elements, warnings, COALESCE(usage_types, []) AS usage_types
FROM facts LEFT JOIN cells USING (g) LEFT JOIN usages USING (s, g)
"""

ELEMENT_RESTRICTIONS_SQL = f"""
WITH {_BASE},
links AS (SELECT DISTINCT e.o AS element, e.g, u.o AS u FROM edges e JOIN edges u ON e.s = u.s AND e.g = u.g
          WHERE e.p = '{EX}element' AND u.p = '{EX}usage'),
combined AS (
  SELECT l.element, l.g, l.u, t.o AS usage_type, i.o AS interpretation, w.o
  FROM links l
  LEFT JOIN edges t ON t.p = '{EX}usageType' AND t.s = l.u AND t.g = l.g
  LEFT JOIN edges a ON a.p = '{EX}aircraft' AND a.s = l.u AND a.g = l.g
  LEFT JOIN edges i ON i.p = '{EX}wingspanInterpretation' AND i.s = a.o AND i.g = l.g
  LEFT JOIN edges w ON w.p = '{EX}wingspan' AND w.s = a.o AND w.g = l.g)
SELECT element, g, usage_type, interpretation, COUNT(DISTINCT u) AS n_usages,
       MIN(CASE WHEN o IS NOT NULL THEN {_INT} END) AS min_wingspan, MAX(CASE WHEN o IS NOT NULL THEN {_INT} END) AS max_wingspan
FROM combined GROUP BY element, g, usage_type, interpretation
"""

STATUS_GROUPING_CHANGES_SQL = f"""
WITH {_BASE},
result AS ({GROUP_BY_STATUS_SQL}),
counts AS (SELECT s, p, o, g, SUM(a)::BIGINT AS n_original, SUM(b)::BIGINT AS n_result
           FROM (SELECT s, p, o, g, 1 AS a, 0 AS b FROM edges UNION ALL SELECT s, p, o, g, 0, 1 FROM result) GROUP BY s, p, o, g)
SELECT * FROM counts WHERE n_original <> n_result
"""
