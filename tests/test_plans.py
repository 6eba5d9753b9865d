"""Tests for physical plan properties that matter at scale, and for query behaviour on empty tables."""

import re
from functools import partial

import pytest

from tests.support import get_executed_plan
from tillbook.queries.directory import all_queries
from tillbook.session import run_concurrently

QUERIES = all_queries()


def get_query_plan(spark, name, data_dir):
    return get_executed_plan(QUERIES[name](spark, data_dir))


def test_cleaning_uses_one_scan_and_one_shuffle(spark, small_tables):
    plan = get_query_plan(spark, "clean_derive", small_tables)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_all_quality_rules_share_one_scan(spark, small_tables):
    assert get_query_plan(spark, "quality_summary", small_tables).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["report_top_products", "report_top_customers", "report_top_products_net"]
)
def test_top_n_reports_avoid_global_sort(spark, small_tables, name):
    assert "TakeOrderedAndProject" in get_query_plan(spark, name, small_tables)


def test_monthly_revenue_prunes_unused_columns(spark, small_tables):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(spark, "report_revenue_by_month", small_tables),
    )
    assert sorted(read_schemas) == [
        "invoice_no:string,invoice_date:timestamp_ntz",
        "invoice_no:string,line_total:decimal(18,2)",
    ]


def test_is_product_filter_is_pushed_down(spark, small_tables):
    assert "EqualTo(is_product,1)" in get_query_plan(
        spark, "report_top_products", small_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_revenue_by_country",
        "customer_rfm_scores",
        "match_cancellations_to_sales",
    ],
)
def test_queries_avoid_nested_loop_joins_and_python_udfs(spark, small_tables, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_query_plan(spark, name, small_tables)
    )


def test_queries_handle_empty_tables(spark, empty_tables):
    expected = {
        "rebuild_from_raw": 17,
        "profile_raw_feed": 34,
        "approx_distinct_profile": 9,
        "validate_stage_files": 24,
        "customer_rfm_scores": 0,
        "anchor_product_rank": 0,
        "product_code_families": 0,
        "stream_daily_close": 0,
        "stream_quick_reversals": 0,
        "customer_segments": 0,
        "repeat_purchase_model": 0,
        "weekly_demand_forecast": 0,
        "incremental_load": 5,
        "assign_item_ids": 0,
        "erase_lapsed_customers": 0,
        "stream_load_warehouse": 0,
        "price_volume_mix": 0,
        "products_bought_together": 0,
        "similar_descriptions": 0,
        "invoice_anomaly_scores": 0,
    }

    def count_query_rows(name):
        return name, len(QUERIES[name](spark, empty_tables).collect())

    assert (
        dict(
            run_concurrently(
                spark, [partial(count_query_rows, name) for name in expected]
            )
        )
        == expected
    )
