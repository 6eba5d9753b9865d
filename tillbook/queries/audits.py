"""Audit queries: write-offs, duplicates, outliers, numbering gaps and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.anomalies import rank_anomalies
from tillbook.operators import audits, cleaning
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_table, read_tables


def stock_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units written off per stock code and month in the raw feed, with their estimated sales value."""
    return cast_decimals_to_double(
        audits.compute_write_offs(
            cleaning.clean_lines(read_table(spark, data_dir, "raw_lines"))
        )
    )


def repeated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders: those with identical lines, placed by the same customer within a day."""
    return cast_decimals_to_double(
        audits.find_duplicate_orders(
            *read_tables(spark, data_dir, "invoices", "invoice_items")
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced at over five times, or under a fifth of, their product's median price."""
    return cast_decimals_to_double(
        audits.find_price_outliers(
            *read_tables(spark, data_dir, "invoice_items", "products")
        )
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of sales invoice numbers that are missing from the raw feed."""
    return audits.find_invoice_number_gaps(read_table(spark, data_dir, "raw_lines"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of invoices, stratified by country and month."""
    return audits.stratified_sample(read_table(spark, data_dir, "invoices"))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the invoices that pass validation by anomaly score, with the main reason for each."""
    return cast_decimals_to_double(
        rank_anomalies(
            *read_tables(spark, data_dir, "invoices", "invoice_items", "products")
        )
    )
