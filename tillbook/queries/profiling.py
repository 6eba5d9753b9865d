"""Exact and approximate data profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import distributions, profiling, sketches
from tillbook.plans.profile import profile_feed
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double, add_label_columns
from tillbook.sources.tables import read_feed, read_table, table_path


def profile_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full profile of the raw feed and its column types, and return the profile."""
    return profile_feed(
        read_feed(spark, table_path(data_dir, "raw_lines")),
        new_work_folder(spark, "profile"),
    )


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of `events` and `lineitem`, which have no declared schema."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("events", "lineitem")
    }
    return union_all(
        [
            add_label_columns(profiling.build_table_profile(df), table_name=name)
            for name, df in tables.items()
        ]
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's dimensions and column types."""
    return profiling.shape(read_table(spark, data_dir, "raw_lines"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw feed."""
    return cast_decimals_to_double(
        profiling.count_nulls(read_table(spark, data_dir, "raw_lines"))
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the raw feed, before any trimming."""
    return cast_decimals_to_double(
        profiling.count_duplicates(read_table(spark, data_dir, "raw_lines"))
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of raw quantities and prices."""
    return profiling.compute_numeric_stats(read_table(spark, data_dir, "raw_lines"))


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a negative quantity, without a positive price, or with a cancellation invoice number."""
    return profiling.count_by_condition(
        read_table(spark, data_dir, "raw_lines"), profiling.feed_anomaly_conditions()
    )


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest parseable dates in the raw feed."""
    return profiling.compute_date_range(read_table(spark, data_dir, "raw_lines"))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of customers, stock codes and countries in the raw feed."""
    return profiling.count_distinct_values(read_table(spark, data_dir, "raw_lines"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each raw column and for whole rows, without shuffling the feed."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "raw_lines"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with an estimated frequency of at least 0.5% in a raw column, such as placeholders and hot keys."""
    columns = ["stock_code", "description", "customer_id", "country"]
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "raw_lines"), columns
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of staged quantities, prices and totals."""
    return sketches.estimate_monthly_quantiles(
        read_table(spark, data_dir, "staged_lines")
    )


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in staged quantities and prices."""
    return distributions.compute_monthly_drift(
        read_table(spark, data_dir, "staged_lines")
    )
