"""Queries that match cancellations to their original sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cancellations
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_tables

INPUT_TABLES = ("cancellation_items", "invoices", "invoice_items")


def match_cancellations_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the customer's latest purchase of the same stock code."""
    return cast_decimals_to_double(
        cancellations.match_to_sales(*read_tables(spark, data_dir, *INPUT_TABLES)).drop(
            "unit_price"
        )
    )


def mirrored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales one-to-one with the cancellations that fully reverse them."""
    return cast_decimals_to_double(
        cancellations.match_full_reversals(*read_tables(spark, data_dir, *INPUT_TABLES))
    )


def allocate_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cancelled units to purchases in FIFO order, and report any unmatched units."""
    return cancellations.allocate_units(*read_tables(spark, data_dir, *INPUT_TABLES))


def restated_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue with each refund attributed to the month of the original sale."""
    return cast_decimals_to_double(
        cancellations.restated_net_revenue(*read_tables(spark, data_dir, *INPUT_TABLES))
    )
