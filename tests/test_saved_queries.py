"""Query jobs on saved graphs: their results, and what a failure leaves behind."""

import pytest
from pyspark.sql import functions as F
from kgcube.plans import airfield, ingest
from tests.graphs import graph


def test_grouping_adds_one_link_for_each_status(spark, data_dir):
    tables = str(data_dir / "odd")
    changes = ingest.snapshot_diff(spark, tables).agg(F.sum(F.col("n_result") - F.col("n_original"))).first()[0]
    assert changes == airfield.graph_of(spark, tables).edges.filter(F.col("p").contains("operationalStatus")).count() > 0
