"""Reference SQL for the order-view jobs, as plain relational queries (DuckDB dialect).

The graph form of each job (group, replace, pivot, aggregate over the quad
view) must agree with the ``GROUP BY`` written here directly on ``orders``,
``lineitem``, ``customer`` and ``nation``.
"""

_ORDER_CELLS = """
oc AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_orderpriority, n.n_regionkey AS region,
         year(o.o_orderdate) AS yr, 'urn:cell:' || n.n_regionkey || '-' || year(o.o_orderdate) AS cell
  FROM orders o
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  WHERE o.o_orderdate IS NOT NULL)"""

PRIORITY_QUANTITY_SQL = f"""
WITH {_ORDER_CELLS}
SELECT 'urn:priority:' || left(oc.o_orderpriority, 1) || '-Group' AS s, oc.cell || '-mod' AS g,
       CAST(SUM(CAST(trunc(l.l_quantity) AS BIGINT)) AS BIGINT) AS total
FROM lineitem l JOIN oc ON l.l_orderkey = oc.o_orderkey
WHERE oc.o_orderpriority IS NOT NULL AND l.l_quantity IS NOT NULL
GROUP BY 1, 2
"""

ORDER_QUAD_VIEW_SQL = f"""
WITH {_ORDER_CELLS},
cells AS (SELECT DISTINCT cell, region, yr FROM oc),
q AS (
  SELECT cell AS s, 'http://example.org/cube#hasRegion' AS p, 'urn:region:' || region AS o, 'urn:ctx:global' AS g,
         'resource' AS o_kind, NULL AS datatype FROM cells
  UNION ALL SELECT cell, 'http://example.org/cube#hasYear', CAST(yr AS VARCHAR), 'urn:ctx:global', 'literal',
         'http://www.w3.org/2001/XMLSchema#long' FROM cells
  UNION ALL SELECT 'urn:order:' || o_orderkey, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
         'http://example.org/shop#Order', cell || '-mod', 'resource', NULL FROM oc
  UNION ALL SELECT 'urn:order:' || o_orderkey, 'http://example.org/shop#priority',
         'urn:priority:' || left(o_orderpriority, 1), cell || '-mod', 'resource', NULL FROM oc WHERE o_orderpriority IS NOT NULL
  UNION ALL SELECT 'urn:order:' || o_orderkey, 'http://example.org/shop#status', o_orderstatus, cell || '-mod', 'literal',
         'http://www.w3.org/2001/XMLSchema#string' FROM oc WHERE o_orderstatus IS NOT NULL
  UNION ALL SELECT 'urn:customer:' || o_custkey, 'http://example.org/shop#placed', 'urn:order:' || o_orderkey,
         cell || '-mod', 'resource', NULL FROM oc
  UNION ALL SELECT 'urn:order:' || o_orderkey, 'http://example.org/shop#placedBy', 'urn:customer:' || o_custkey,
         cell || '-mod', 'resource', NULL FROM oc
  UNION ALL SELECT 'urn:order:' || oc.o_orderkey, 'http://example.org/shop#quantity',
         CAST(CAST(trunc(l.l_quantity) AS BIGINT) AS VARCHAR), oc.cell || '-mod', 'literal',
         'http://www.w3.org/2001/XMLSchema#long'
         FROM lineitem l JOIN oc ON l.l_orderkey = oc.o_orderkey WHERE l.l_quantity IS NOT NULL
  UNION ALL SELECT 'urn:customer:' || c_custkey, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
         'http://example.org/shop#Customer', 'urn:ctx:global', 'resource', NULL FROM customer
  UNION ALL SELECT 'urn:customer:' || c_custkey, 'http://example.org/shop#segment', 'urn:segment:' || c_mktsegment,
         'urn:ctx:global', 'resource', NULL FROM customer WHERE c_mktsegment IS NOT NULL
  UNION ALL SELECT 'urn:customer:' || c_custkey, 'http://example.org/shop#balance',
         CAST(CAST(floor(c_acctbal) AS BIGINT) AS VARCHAR), 'urn:ctx:global', 'literal',
         'http://www.w3.org/2001/XMLSchema#long' FROM customer WHERE c_acctbal IS NOT NULL)
SELECT s, p, o, g, o_kind, datatype, CAST(NULL AS VARCHAR) AS lang FROM q
"""

ORDER_REGION_SQL = f"""
WITH {_ORDER_CELLS}
SELECT DISTINCT 'urn:order:' || o_orderkey AS s, 'urn:region:' || region AS o, cell || '-mod' AS g FROM oc
"""

SEGMENT_MEAN_BALANCE_SQL = """
SELECT 'urn:segment:' || c_mktsegment AS s,
       CAST(SUM(CAST(floor(c_acctbal) AS BIGINT))::HUGEINT // COUNT(*) AS BIGINT) AS avg
FROM customer WHERE c_mktsegment IS NOT NULL AND c_acctbal IS NOT NULL
GROUP BY 1
"""
