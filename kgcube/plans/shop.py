"""A quad view of relational order tables, and cube queries over it.

Orders become contextualized statements: each order lives in the fact
context of its cube cell ``urn:cell:<region>-<year>``, the cell carries its
region and year as dimension values in a global context, and customers
carry their segment and balance there too.  Grouping, replacing, pivoting
and aggregating over this view answer the usual ``GROUP BY`` questions in
graph form, which makes the view a cross-check for the graph operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.graph import QuadGraph
from kgcube.operators.pivot import pivot_edges
from kgcube.schema import CELL_CONTEXT_SUFFIX, LITERAL, QUAD_COLUMNS, RDF_TYPE, RESOURCE, XSD_LONG, XSD_STRING

SHOP = "http://example.org/shop#"
CUBE = "http://example.org/cube#"
GLOBAL_CONTEXT = "urn:ctx:global"
GROUPING_LINK = SHOP + "grouping"


def _quad(s, p, o, g, kind=RESOURCE, datatype=None) -> list:
    dt = F.lit(datatype) if datatype is not None else F.lit(None).cast("string")
    return [s.alias("s"), F.lit(p).alias("p"), o.alias("o"), g.alias("g"), F.lit(kind).alias("o_kind"),
            dt.alias("datatype"), F.lit(None).cast("string").alias("lang")]


def order_cells(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders with a resolvable cell: ``(o_orderkey, ..., region, year, cell)``.

    Customer and nation are dimension tables; the inner joins drop orders
    whose customer or nation is missing.
    """
    cust = customer.select("c_custkey", "c_nationkey")
    nat = nation.select("n_nationkey", "n_regionkey")
    o = orders.join(cust, orders["o_custkey"] == cust["c_custkey"]).join(nat, F.col("c_nationkey") == nat["n_nationkey"])
    year = F.year("o_orderdate")
    return o.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority",
        F.col("n_regionkey").alias("region"), year.alias("year"),
        F.concat(F.lit("urn:cell:"), F.col("n_regionkey").cast("string"), F.lit("-"), year.cast("string")).alias("cell"),
    ).filter(F.col("year").isNotNull())


def shop_quads(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """The quad view (a bag) of orders, line items, customers and cells."""
    oc = order_cells(orders, customer, nation)
    order = F.concat(F.lit("urn:order:"), F.col("o_orderkey").cast("string"))
    cust = F.concat(F.lit("urn:customer:"), F.col("o_custkey").cast("string"))
    fact_g = F.concat(F.col("cell"), F.lit(CELL_CONTEXT_SUFFIX))
    glob = F.lit(GLOBAL_CONTEXT)

    cells = oc.select("cell", "region", "year").distinct()
    parts = [
        cells.select(*_quad(F.col("cell"), CUBE + "hasRegion", F.concat(F.lit("urn:region:"), F.col("region").cast("string")), glob)),
        cells.select(*_quad(F.col("cell"), CUBE + "hasYear", F.col("year").cast("string"), glob, LITERAL, XSD_LONG)),
        oc.select(*_quad(order, RDF_TYPE, F.lit(SHOP + "Order"), fact_g)),
        oc.filter(F.col("o_orderpriority").isNotNull()).select(*_quad(
            order, SHOP + "priority", F.concat(F.lit("urn:priority:"), F.substring("o_orderpriority", 1, 1)), fact_g)),
        oc.filter(F.col("o_orderstatus").isNotNull()).select(*_quad(
            order, SHOP + "status", F.col("o_orderstatus"), fact_g, LITERAL, XSD_STRING)),
        oc.filter(F.col("o_custkey").isNotNull()).select(*_quad(cust, SHOP + "placed", order, fact_g)),
        oc.filter(F.col("o_custkey").isNotNull()).select(*_quad(order, SHOP + "placedBy", cust, fact_g)),
    ]
    li = lineitem.filter(F.col("l_quantity").isNotNull()).select("l_orderkey", "l_quantity")
    li = li.join(oc.select("o_orderkey", "cell"), li["l_orderkey"] == F.col("o_orderkey"))
    parts.append(li.select(*_quad(order, SHOP + "quantity", F.col("l_quantity").cast("bigint").cast("string"), fact_g, LITERAL, XSD_LONG)))
    parts.extend(customer_quads(customer))
    return reduce(DataFrame.unionByName, parts).select(*QUAD_COLUMNS)


def customer_quads(customer: DataFrame) -> list[DataFrame]:
    """Customer statements in the global context; a null column gives no statement."""
    cust = F.concat(F.lit("urn:customer:"), F.col("c_custkey").cast("string"))
    glob = F.lit(GLOBAL_CONTEXT)
    return [
        customer.select(*_quad(cust, RDF_TYPE, F.lit(SHOP + "Customer"), glob)),
        customer.filter(F.col("c_mktsegment").isNotNull()).select(*_quad(
            cust, SHOP + "segment", F.concat(F.lit("urn:segment:"), F.col("c_mktsegment")), glob)),
        customer.filter(F.col("c_acctbal").isNotNull()).select(*_quad(
            cust, SHOP + "balance", F.floor("c_acctbal").cast("bigint").cast("string"), glob, LITERAL, XSD_LONG)),
    ]


def priority_quantity(quads: DataFrame) -> DataFrame:
    """Total quantity per order-priority group and cube cell: ``(s, g, total)``.

    Orders are grouped by ``shop:priority`` into ``urn:priority:<c>-Group``
    nodes, then ``shop:quantity`` is summed per group and fact context.
    """
    graph = QuadGraph.from_quads(quads).group_by_property(SHOP + "priority", GROUPING_LINK)
    totals = graph.aggregate_values(SHOP + "quantity", "SUM").withColumnRenamed("value", "total")
    return totals.filter(F.col("s").startswith("urn:priority:"))


def region_pivot(quads: DataFrame) -> DataFrame:
    """The region edges a pivot adds to orders: ``(s, o, g)``."""
    graph = QuadGraph.from_quads(quads)
    return pivot_edges(graph.edges, graph.types, "hasRegion", CUBE + "hasRegion", SHOP + "Order").select("s", "o", "g")


def balance_by_segment(quads: DataFrame) -> DataFrame:
    """Integer mean balance per market segment: ``(s, avg)``."""
    graph = QuadGraph.from_quads(quads).replace_by_grouping("Customer", "segment")
    means = graph.aggregate_values(SHOP + "balance", "AVG").select("s", F.col("value").alias("avg"))
    return means.filter(F.col("s").startswith("urn:segment:"))


def _shop_tables(spark, tables: str) -> DataFrame:
    from kgcube.plans.workspace import read_table

    return shop_quads(
        read_table(spark, tables, "orders"),
        read_table(spark, tables, "lineitem"),
        read_table(spark, tables, "customer"),
        read_table(spark, tables, "nation"),
    )


def shop_quad_view(spark, tables: str) -> DataFrame:
    """The quad view of the order tables in ``tables``."""
    return _shop_tables(spark, tables)


def flagship_priority_quantity(spark, tables: str) -> DataFrame:
    """Total ordered quantity per order priority in each (region, year) cell."""
    return priority_quantity(_shop_tables(spark, tables))


def shop_pivot_region(spark, tables: str) -> DataFrame:
    """Each order's cell region pivoted onto the order."""
    from kgcube.plans.workspace import read_table

    oc = order_cells(read_table(spark, tables, "orders"), read_table(spark, tables, "customer"),
                     read_table(spark, tables, "nation"))
    order = F.concat(F.lit("urn:order:"), F.col("o_orderkey").cast("string"))
    fact_g = F.concat(F.col("cell"), F.lit(CELL_CONTEXT_SUFFIX))
    cells = oc.select("cell", "region", "year").distinct()
    quads = reduce(DataFrame.unionByName, [
        cells.select(*_quad(F.col("cell"), CUBE + "hasRegion", F.concat(F.lit("urn:region:"), F.col("region").cast("string")), F.lit(GLOBAL_CONTEXT))),
        oc.select(*_quad(order, RDF_TYPE, F.lit(SHOP + "Order"), fact_g)),
        oc.select(*_quad(order, SHOP + "placedBy", F.concat(F.lit("urn:customer:"), F.col("o_custkey").cast("string")), fact_g)),
    ])
    return region_pivot(quads)


def shop_balance_by_segment(spark, tables: str) -> DataFrame:
    """Integer mean balance per market segment, via replace then AVG."""
    from kgcube.plans.workspace import read_table

    quads = reduce(DataFrame.unionByName, customer_quads(read_table(spark, tables, "customer"))).select(*QUAD_COLUMNS)
    return balance_by_segment(quads)
