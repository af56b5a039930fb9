"""Every job with a relational statement agrees with its reference SQL, on clean and on odd tables."""

import pytest

from kgcube.plans import airfield, airfield_sql, ingest, shop, shop_sql
from tests.oracle import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (airfield.aggregate_sum, airfield_sql.WINGSPAN_SUM_SQL),
    (airfield.aggregate_count, airfield_sql.WINGSPAN_COUNT_SQL),
    (airfield.aggregate_avg, airfield_sql.WINGSPAN_AVG_SQL),
    (airfield.aggregate_max, airfield_sql.WINGSPAN_MAX_SQL),
    (airfield.aggregate_min, airfield_sql.WINGSPAN_MIN_SQL),
    (airfield.aggregate_sum_scoped, airfield_sql.WINTER_WINGSPAN_SUM_SQL),
    (airfield.aggregate_count_scoped, airfield_sql.WINTER_WINGSPAN_COUNT_SQL),
    (airfield.aggregate_avg_scoped, airfield_sql.WINTER_WINGSPAN_AVG_SQL),
    (airfield.aggregate_max_scoped, airfield_sql.WINTER_WINGSPAN_MAX_SQL),
    (airfield.aggregate_min_scoped, airfield_sql.WINTER_WINGSPAN_MIN_SQL),
    (airfield.scope_sweep_sum, airfield_sql.WINGSPAN_SUM_PER_SCOPE_SQL),
    (airfield.group_by_property, airfield_sql.GROUP_BY_INTERPRETATION_SQL),
    (airfield.group_by_property_scoped, airfield_sql.HUB_GROUP_BY_STATUS_SQL),
    (airfield.group_by_property_keep_scope, airfield_sql.HUB_GROUP_BY_STATUS_KEEPING_REST_SQL),
    (airfield.replace_by_grouping, airfield_sql.USAGE_BY_TYPE_SQL),
    (airfield.replace_by_grouping_scoped, airfield_sql.WINTER_USAGE_BY_TYPE_SQL),
    (airfield.replace_by_grouping_redirect, airfield_sql.USAGE_BY_TYPE_REDIRECTED_SQL),
    (airfield.pivot, airfield_sql.LOCATION_PIVOT_SQL),
    (airfield.pivot_scoped, airfield_sql.SAMPLE_LOCATION_PIVOT_SQL),
    (airfield.pivot_missing_dimension, airfield_sql.CONTEXTS_WITHOUT_LOCATION_SQL),
    (airfield.pivot_then_group_location, airfield_sql.LOCATION_PIVOT_THEN_GROUP_SQL),
    (airfield.group_then_aggregate, airfield_sql.HUB_GROUP_THEN_SUM_SQL),
    (airfield.group_then_count, airfield_sql.HUB_GROUP_THEN_COUNT_SQL),
    (airfield.replace_then_aggregate, airfield_sql.HUB_REPLACE_THEN_SUM_SQL),
    (airfield.replace_then_count, airfield_sql.HUB_REPLACE_THEN_COUNT_SQL),
    (airfield.operator_chain_counts, airfield_sql.OPERATOR_CHAIN_COUNT_SQL),
    (airfield.rollup_cells_sum, airfield_sql.ROLLUP_INTERPRETATION_SUM_SQL),
    (airfield.relabel_context, airfield_sql.RELABELLED_EDGES_SQL),
    (airfield.cube_subtotals, airfield_sql.CUBE_SUBTOTALS_SQL),
    (airfield.availability_facts, airfield_sql.AVAILABILITY_FACTS_SQL),
    (airfield.element_restrictions, airfield_sql.ELEMENT_RESTRICTIONS_SQL),
    (airfield.rename_conflicts, airfield_sql.RENAME_CONFLICTS_SQL),
    (airfield.filter_predicate_contains, airfield_sql.USAGE_EDGES_SQL),
    (airfield.filter_predicate_equals, airfield_sql.WINGSPAN_EDGES_SQL),
    (airfield.filter_contexts, airfield_sql.SAMPLE_CONTEXT_EDGES_SQL),
    (airfield.filter_subject_type, airfield_sql.USAGE_SUBJECT_EDGES_SQL),
    (airfield.filter_term_value, airfield_sql.RUNWAY_EDGES_SQL),
    (airfield.split_type_quads, airfield_sql.TYPE_ASSERTIONS_SQL),
    (airfield.graph_edges, airfield_sql.EDGES_SQL),
    (airfield.count_edges, airfield_sql.EDGE_COUNTS_SQL),
    (airfield.count_distinct, airfield_sql.DISTINCT_COUNTS_SQL),
    (airfield.untyped_vertices, airfield_sql.UNTYPED_VERTICES_SQL),
    (airfield.typed_vertices, airfield_sql.TYPED_VERTICES_SQL),
    (airfield.graph_vertices, airfield_sql.VERTICES_SQL),
    (airfield.vertex_ids, airfield_sql.VERTEX_IDS_SQL),
    (airfield.edge_ids, airfield_sql.EDGE_IDS_SQL),
    (airfield.triplets, airfield_sql.TRIPLETS_SQL),
    (airfield.orphan_vertices_after_aggregate, airfield_sql.ORPHANS_AFTER_WINGSPAN_SUM_SQL),
    (airfield.duplicate_edges, airfield_sql.DUPLICATE_EDGES_SQL),
    (airfield.integer_value_check, airfield_sql.INTEGER_VALUE_CHECK_SQL),
    (airfield.multi_typed_resources, airfield_sql.MULTI_TYPED_SQL),
    (airfield.resource_literal_collisions, airfield_sql.RESOURCE_LITERAL_COLLISIONS_SQL),
    (airfield.multi_valued_groupings, airfield_sql.MULTI_VALUED_STATUS_SQL),
    (airfield.scope_coverage, airfield_sql.SCOPE_COVERAGE_SQL),
    (ingest.nquads_line_errors, airfield_sql.MALFORMED_LINES_SQL),
    (ingest.graph_save_reload, airfield_sql.EDGES_SQL),
    (ingest.graph_snapshot, airfield_sql.EDGES_SQL),
    (ingest.group_status_snapshot, airfield_sql.GROUP_BY_STATUS_SQL),
    (ingest.snapshot_diff, airfield_sql.STATUS_GROUPING_CHANGES_SQL),
    (airfield.wingspan_avg_by_interpretation, airfield_sql.WINGSPAN_AVG_BY_INTERPRETATION_SQL),
    (airfield.operation_counts_by_usage_type, airfield_sql.OPERATIONS_BY_USAGE_TYPE_SQL),
    (airfield.pivot_date, airfield_sql.DATE_PIVOT_EDGES_SQL),
    (airfield.status_counts_per_cell, airfield_sql.STATUS_COUNTS_PER_CELL_SQL),
    (shop.flagship_priority_quantity, shop_sql.PRIORITY_QUANTITY_SQL),
    (shop.shop_quad_view, shop_sql.ORDER_QUAD_VIEW_SQL),
    (shop.shop_pivot_region, shop_sql.ORDER_REGION_SQL),
    (shop.shop_balance_by_segment, shop_sql.SEGMENT_MEAN_BALANCE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, tables, job, sql):
    folder = data_dir / tables
    assert_same_bag(spark_rows(job(spark, str(folder))), duckdb_rows(folder, sql), job.__name__)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_distinct_counts_are_close(spark, data_dir, tables):
    from pyspark.sql import functions as F

    folder = str(data_dir / tables)
    edges = airfield.graph_of(spark, folder).edges
    for job, key, col, counted in [
        (airfield.approx_distinct_subjects, "g", "n_subjects", "s"),
        (airfield.approx_distinct_objects, "p", "n_objects", "o"),
    ]:
        exact = edges.groupBy(key).agg(F.count_distinct(counted).alias("x"))
        rows = job(spark, folder).join(exact, key, "full_outer").collect()
        for r in rows:
            assert r[col] is not None and r.x is not None
            assert (r[col] == r.x) if r.x <= 100 else abs(r[col] - r.x) <= 0.05 * r.x
