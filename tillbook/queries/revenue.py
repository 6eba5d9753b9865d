"""Queries for revenue by day, month and country, and for the underlying ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import revenue
from tillbook.plans.ledger import MonthlyLedger
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_tables

SALES_TABLES = ("invoices", "invoice_items")


def publish_monthly_ledger(
    spark: SparkSession, data_dir: str, restated_month: str = "2011-11"
) -> DataFrame:
    """Write the ledger partitioned by month, overwrite the `restated_month` partition, and read the ledger back."""
    entries_df = revenue.build_ledger_entries(
        *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items", "products")
    )
    ledger = MonthlyLedger(spark, new_work_folder(spark, "ledger"))
    ledger.write(entries_df)
    ledger.replace_month(entries_df, restated_month)
    return cast_decimals_to_double(ledger.read())


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that reconcile net revenue by month with net revenue by product."""
    return cast_decimals_to_double(
        revenue.build_net_revenue_bridge(
            *read_tables(
                spark, data_dir, *SALES_TABLES, "cancellation_items", "products"
            )
        )
    )


def net_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged net revenue, invoice counts and customer counts by month and country, with all subtotals."""
    return cast_decimals_to_double(
        revenue.build_net_revenue_cube(
            *read_tables(spark, data_dir, "staged_lines", "staged_cancellations")
        )
    )


def month_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date revenue across months, through the day reached by the latest partial month."""
    return cast_decimals_to_double(
        revenue.compute_month_to_date_revenue(
            *read_tables(spark, data_dir, *SALES_TABLES)
        )
    )


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue for every calendar day, with rolling seven-day and cumulative totals."""
    return cast_decimals_to_double(
        revenue.compute_daily_net_revenue(
            *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items")
        )
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, 99th percentile and maximum of order values by month."""
    return cast_decimals_to_double(
        revenue.order_value_percentiles(*read_tables(spark, data_dir, *SALES_TABLES))
    )


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month product revenue change into volume, price, and new or lost product effects."""
    return cast_decimals_to_double(
        revenue.price_volume_mix(
            *read_tables(spark, data_dir, *SALES_TABLES, "products")
        )
    )
