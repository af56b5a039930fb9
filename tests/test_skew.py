"""Hot keys: a context and an object holding a third of all rows do not change results, and joins split them."""

from collections import Counter
from contextlib import contextmanager

from pyspark.sql import functions as F

from kgcube.graph import QuadGraph
from kgcube.schema import QUAD_SCHEMA, RDF_TYPE

HOT_G = "urn:busy-mod"
HOT_O = "urn:hub"


def skewed_quads(spark, n=30000):
    ids = spark.range(n)
    subject = (
        F.when(F.col("id") % 3 == 0, F.col("id") % 1000)
        .when(F.col("id") % 3 == 1, F.col("id") % 4000 + 1000)
        .otherwise(F.col("id") % 5000)
    )
    base = ids.select(
        F.concat(F.lit("urn:s"), subject.cast("string")).alias("s"),
        F.when(F.col("id") % 3 == 0, F.lit("urn:status")).when(F.col("id") % 3 == 1, F.lit("urn:at"))
        .otherwise(F.lit("urn:size")).alias("p"),
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("S"), (F.col("id") % 4).cast("string")))
        .when(F.col("id") % 3 == 1, F.when(F.col("id") % 2 == 1, F.lit(HOT_O)).otherwise(
            F.concat(F.lit("urn:s"), (F.col("id") % 97).cast("string"))))
        .otherwise((F.col("id") % 50).cast("string")).alias("o"),
        F.when(F.col("id") % 3 == 0, F.lit(HOT_G)).otherwise(
            F.concat(F.lit("urn:c"), (F.col("id") % 200).cast("string"), F.lit("-mod"))).alias("g"),
    )
    edges = base.select(
        "s", "p", "o", "g",
        F.when(F.col("p") == "urn:at", F.lit("resource")).otherwise(F.lit("literal")).alias("o_kind"),
        F.when(F.col("p") == "urn:at", F.lit(None).cast("string")).otherwise(F.lit("urn:dt")).alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )
    types = spark.range(5000).select(
        F.concat(F.lit("urn:s"), F.col("id").cast("string")).alias("s"), F.lit(RDF_TYPE).alias("p"),
        F.when(F.col("id") % 2 == 0, F.lit("urn:TypeA")).otherwise(F.lit("urn:TypeB")).alias("o"),
        F.lit("urn:global").alias("g"), F.lit("resource").alias("o_kind"),
        F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang"),
    )
    return spark.createDataFrame(edges.unionByName(types).rdd, QUAD_SCHEMA)


@contextmanager
def sql_conf(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_keys_keep_results_and_joins_split(spark):
    g = QuadGraph.from_quads(skewed_quads(spark))
    jobs = {
        "group": lambda: g.group_by_property("status", "urn:grouping").edges,
        "replace": lambda: g.replace_by_grouping("TypeA", "at").edges,
        "aggregate": lambda: g.aggregate("urn:size", "SUM", contexts=[HOT_G, "urn:c1-mod"]).edges,
        "pivot": lambda: g.pivot("at", "urn:loc", "TypeB").edges,
    }
    expected = {name: bag(make()) for name, make in jobs.items()}
    with sql_conf(spark, **SKEW_CONF):
        split = False
        for name, make in jobs.items():
            df = make()
            assert bag(df) == expected[name], name
            plan = df._jdf.queryExecution().executedPlan().toString()
            split = split or "skew=true" in plan
        assert split


def test_reify_spreads_a_statement_repeated_many_times(spark):
    from kgcube.operators.reify import occurrences

    one = spark.createDataFrame([("urn:a", "urn:usage", "urn:u", HOT_G, "resource", None, None)], QUAD_SCHEMA)
    many = one.crossJoin(spark.range(20000)).drop("id")
    occ = occurrences(many, chunk=1000)
    parts = occ.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) > 1 and max(r["count"] for r in parts) < 20000
    assert occ.select("_k").distinct().count() == 20000


def test_a_busy_context_in_a_scope_table_is_split(spark):
    g = QuadGraph.from_quads(skewed_quads(spark))
    scope_table = spark.createDataFrame([(HOT_G,), ("urn:c1-mod",), ("urn:c2-mod",)], "g string")
    expected = bag(g.aggregate("urn:size", "SUM", contexts=[HOT_G, "urn:c1-mod", "urn:c2-mod"]).edges)
    with sql_conf(spark, **SKEW_CONF):
        df = g.replace_by_grouping("TypeA", "status", contexts=scope_table).edges
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
        assert bag(g.aggregate("urn:size", "SUM", contexts=scope_table).edges) == expected
