"""Queries that build, load and validate the five warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.rows import explode_rows
from tillbook.operators import integrity, invoices, modeling
from tillbook.operators.rules import sales_rules
from tillbook.plans import load
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import (
    read_table,
    read_tables,
    read_warehouse_tables,
    open_warehouse,
)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and verify the five warehouse tables from staging, and return their row counts and totals.

    If the invoice consistency check blocks the load, return null metrics with status ``refused``.
    """
    work_dir = new_work_folder(spark, "load")
    warehouse = open_warehouse(spark, work_dir)
    sales_df, cancellations_df = read_tables(
        spark, data_dir, "staged_lines", "staged_cancellations"
    )
    load_result = load.load(
        sales_df, cancellations_df, warehouse, f"{work_dir}/reports"
    )
    if load_result.published:
        return cast_decimals_to_double(
            integrity.compute_table_totals(warehouse.live())
        ).withColumn("status", F.lit("loaded"))
    refused_row = {
        "row_count": F.lit(None).cast("long"),
        "total": F.lit(None).cast("double"),
        "status": "refused",
    }
    return load_result.invoices.findings.select(
        explode_rows(
            {"table_name": name} | refused_row for name in schemas.WAREHOUSE_TABLES
        )
    )


def gated_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to reload the live tables from `suspect_lines`, then `staged_lines`; return metrics per attempt."""
    work_dir = new_work_folder(spark, "reload")
    warehouse = open_warehouse(spark, work_dir)
    warehouse.publish(read_warehouse_tables(spark, data_dir))
    metric_dfs = []
    for attempt, source_table in enumerate(("suspect_lines", "staged_lines"), start=1):
        sales_df, cancellations_df = read_tables(
            spark, data_dir, source_table, "staged_cancellations"
        )
        load_result = load.load(
            sales_df,
            cancellations_df,
            warehouse,
            f"{work_dir}/attempt-{attempt}",
            rules=sales_rules(),
        )
        live_tables = warehouse.live()
        metrics_df = union_all(
            [
                live_tables["invoices"].withColumn("is_header", F.lit(True)),
                live_tables["invoice_items"],
            ]
        ).agg(
            F.lit(attempt).alias("attempt"),
            F.lit(len(load_result.quality.failures)).alias("failed_rules"),
            F.lit(load_result.invoices.figures["blocking_invoices"])
            .cast("long")
            .alias("inconsistent_invoices"),
            F.lit(load_result.published).alias("published"),
            F.count("is_header").alias("live_invoices"),
            F.count_if(F.col("is_header").isNull()).alias("live_items"),
            total("line_total").alias("live_revenue"),
        )
        metric_dfs.append(metrics_df)
    return cast_decimals_to_double(union_all(metric_dfs))


def load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables without quality gates and reconcile their counts and amounts against staging."""
    sales_df, cancellations_df = read_tables(
        spark, data_dir, "staged_lines", "staged_cancellations"
    )
    tables = modeling.build_warehouse_tables(
        sales_df, cancellations_df, invoices.summarize_invoices(sales_df)
    )
    published_tables = open_warehouse(spark, new_work_folder(spark, "verify")).publish(
        tables
    )
    return cast_decimals_to_double(
        integrity.compute_control_totals(published_tables, sales_df, cancellations_df)
    )


def check_invoice_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the invoice consistency check on `suspect_lines` and return invoices with conflicting lines."""
    lines_df = read_table(spark, data_dir, "suspect_lines")
    load.check_invoices(
        invoices.summarize_invoices(lines_df), new_work_folder(spark, "invoice-gate")
    )
    return invoices.find_conflicting_invoices(lines_df)


def invoice_conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspect invoices with customer, country or timestamp conflicts, and report the largest time gap."""
    return invoices.count_conflicts(
        invoices.summarize_invoices(read_table(spark, data_dir, "suspect_lines"))
    )


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table from staging, with each stock code's most common description and product flag."""
    return modeling.build_product_table(read_table(spark, data_dir, "staged_lines"))


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build invoice headers from the staged lines."""
    return modeling.build_invoice_table(read_table(spark, data_dir, "staged_lines"))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of identified customers from the staged lines."""
    return modeling.build_customer_table(read_table(spark, data_dir, "staged_lines"))


def build_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged sales to the `invoice_items` schema."""
    return cast_decimals_to_double(
        modeling.item_table(read_table(spark, data_dir, "staged_lines"))
    )


def build_cancellation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged cancellations to the `cancellation_items` schema."""
    return cast_decimals_to_double(
        modeling.cancellation_table(read_table(spark, data_dir, "staged_cancellations"))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the warehouse tables and return the saved results."""
    return load.check_foreign_keys(
        read_warehouse_tables(spark, data_dir), new_work_folder(spark, "references")
    ).findings


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key, flag and sign constraints on the warehouse tables and return the saved results."""
    return load.check_constraints(
        read_warehouse_tables(spark, data_dir), new_work_folder(spark, "constraints")
    ).findings


def diff_staged_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged invoice's lines with its line items in the warehouse."""
    return cast_decimals_to_double(
        integrity.diff_items(
            *read_tables(spark, data_dir, "staged_lines", "invoice_items")
        )
    )


def list_non_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's non-product stock codes, sorted by code. Also save the code counts by type."""
    products_df = read_table(spark, data_dir, "products")
    load.save_product_type_counts(products_df, new_work_folder(spark, "non-products"))
    return modeling.non_products(products_df)


def product_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product and non-product stock codes in the warehouse."""
    return modeling.product_split(read_table(spark, data_dir, "products"))
