"""Test sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, read_table_rows
from tillbook.operators import sketches
from tillbook.operators.audits import stratified_sample
from tillbook.queries import audits, customers, profiling
from tillbook.sources.tables import read_table


def test_distinct_estimates(spark, each_tables):
    rows = read_table_rows(each_tables, "raw_lines")
    columns = {
        name: [row[name] for row in rows if row[name] is not None] for name in rows[0]
    }
    columns["*"] = [tuple(row.values()) for row in rows]
    actual = {
        name: stats
        for name, *stats in profiling.approx_distinct_profile(
            spark, each_tables
        ).collect()
    }
    assert actual == {
        name: [len(values), pytest.approx(len(set(values)), rel=0.03, abs=1)]
        for name, values in columns.items()
    }


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, medium_tables):
    raw_df = read_table(spark, medium_tables, "raw_lines")
    baseline_df, duplicated_df = (
        sketches.estimate_distinct_counts(df).drop("value_count")
        for df in (raw_df, raw_df.union(raw_df).repartition(5))
    )
    assert_same_rows(baseline_df, duplicated_df)


def test_rows_with_nulls_in_different_columns_are_distinct(spark):
    estimates_df = sketches.estimate_distinct_counts(
        create_df(spark, "a int, b int", [(1, None), (None, 1), (None, None)])
    )
    assert_same_rows(estimates_df, [("a", 1, 1), ("b", 1, 1), ("*", 3, 3)])


def test_line_quantiles(spark, each_tables):
    values = defaultdict(list)
    for row in read_table_rows(each_tables, "staged_lines"):
        for name in ("quantity", "unit_price", "line_total"):
            if row[name] is not None:
                values[
                    row["invoice_date"] and f"{row['invoice_date']:%Y-%m}", name
                ].append(float(row[name]))
    actual = profiling.approx_line_quantiles(spark, each_tables).collect()
    assert len(actual) == 5 * len(values)
    for month, name, permille, count, estimate in actual:
        sorted_values = sorted(values[month, name])
        tolerance = 0.0002 * count + 1
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) + 1 - tolerance
            <= count * permille / 1_000
            <= bisect_right(sorted_values, estimate) + tolerance
        )


def test_frequent_values(spark, each_tables):
    rows = read_table_rows(each_tables, "raw_lines")
    actual = profiling.approx_frequent_values(spark, each_tables).collect()
    for name in ("stock_code", "description", "customer_id", "country"):
        counts = Counter(str(row[name]) for row in rows if row[name] is not None)
        estimates = {row.value: row for row in actual if row.column_name == name}
        assert {
            value for value, count in counts.items() if count >= 0.005 * counts.total()
        } <= estimates.keys()
        for value, row in estimates.items():
            assert (
                row.value_count == counts.total()
                and counts[value] >= 0.004 * counts.total()
            )
            assert abs(row.count_estimate - counts[value]) <= 0.0005 * counts.total()


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, numPartitions=4).select(
        F.when(F.col("id") % 200 == 0, -1).otherwise(F.col("id")).alias("id")
    )
    (actual,) = sketches.estimate_frequent_values(df, ["id"]).collect()
    assert actual.value == "-1" and abs(actual.count_estimate - 2_000) <= 200


def test_active_customers(spark, each_tables):
    orders_by_country = defaultdict(list)
    for row in read_table_rows(each_tables, "invoices"):
        if row["customer_id"] is not None:
            orders_by_country[row["country"]].append(
                (row["invoice_date"].date(), row["customer_id"])
            )
    expected = {}
    for country, orders in orders_by_country.items():
        for day in {day for day, _ in orders}:
            window = [
                customer
                for order_date, customer in orders
                if 0 <= (day - order_date).days < 30
            ]
            expected[country, day] = (
                len(window),
                pytest.approx(len(set(window)), rel=0.03, abs=1),
            )
    assert {
        row[:2]: row[2:]
        for row in customers.approx_active_customers(spark, each_tables).collect()
    } == expected


def test_audit_sample_covers_every_stratum(spark, each_tables):
    invoices = {tuple(row.values()) for row in read_table_rows(each_tables, "invoices")}
    stratum_sizes = Counter(
        (country, f"{date:%Y-%m}") for _, date, _, country in invoices
    )
    sample = audits.audit_sample(spark, each_tables).collect()
    assert len({row[:4] for row in sample} & invoices) == len(sample)
    assert Counter((row.country, row.month) for row in sample) == {
        key: math.ceil(size / 20) for key, size in stratum_sizes.items()
    }
    assert all(
        row.stratum_size == stratum_sizes[row.country, row.month] for row in sample
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(invoices))


def test_audit_sample_is_deterministic_and_unbiased(spark, large_tables):
    invoices_df = read_table(spark, large_tables, "invoices")
    sample = stratified_sample(invoices_df).collect()
    assert_same_rows(stratified_sample(invoices_df.repartition(7)), sample)
    assert (
        len(set(stratified_sample(invoices_df, seed=1).collect()) & set(sample))
        < len(sample) / 2
    )
    in_first_half = [
        row["invoice_date"].day <= 15
        for row in read_table_rows(large_tables, "invoices")
    ]
    weighted_count = sum(row.weight for row in sample if row.invoice_date.day <= 15)
    assert abs(weighted_count - sum(in_first_half)) / len(
        in_first_half
    ) < 2 / math.sqrt(len(sample))
