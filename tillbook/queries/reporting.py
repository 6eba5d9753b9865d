"""Standard reports, run individually or saved together, and user-defined SQL reports."""

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import reports
from tillbook.operators.orders import orders
from tillbook.plans.report import read_sql_folder, run_sql_reports, run_standard_reports
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import (
    cast_decimals_to_double,
    add_label_columns,
    extract_report_rows,
)
from tillbook.sources.tables import read_tables, read_warehouse_tables


def report_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, invoice count and average order value by month."""
    return cast_decimals_to_double(
        reports.revenue_by_month(
            orders(*read_tables(spark, data_dir, "invoices", "invoice_items"))
        )
    )


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products, before cancellations."""
    return cast_decimals_to_double(
        reports.top_products(*read_tables(spark, data_dir, "invoice_items", "products"))
    )


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales, before cancellations."""
    return cast_decimals_to_double(
        reports.top_customers(
            orders(*read_tables(spark, data_dir, "invoices", "invoice_items"))
        )
    )


def report_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, customer count and revenue share by country."""
    invoices_df, items_df = read_tables(spark, data_dir, "invoices", "invoice_items")
    return cast_decimals_to_double(
        reports.revenue_by_country(orders(invoices_df, items_df), items_df)
    )


def report_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of invoices that are cancellations."""
    return cast_decimals_to_double(
        reports.cancellation_rate(
            *read_tables(spark, data_dir, "invoices", "cancellation_items")
        )
    )


def report_net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, gross and net of cancellations."""
    invoices_df, items_df, cancellations_df = read_tables(
        spark, data_dir, "invoices", "invoice_items", "cancellation_items"
    )
    return cast_decimals_to_double(
        reports.net_revenue_by_month(orders(invoices_df, items_df), cancellations_df)
    )


def report_top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products, net of cancellations."""
    tables = read_tables(
        spark, data_dir, "invoice_items", "cancellation_items", "products"
    )
    return cast_decimals_to_double(reports.top_products_net(*tables))


def run_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all standard reports and return each row's label and amount, in file order."""
    saved_reports = run_standard_reports(
        spark, read_warehouse_tables(spark, data_dir), new_work_folder(spark, "reports")
    )
    return extract_report_rows(saved_reports)


def run_user_sql_reports(
    spark: SparkSession, data_dir: str, sql_folder: str | None = None
) -> DataFrame:
    """Run and save a folder of numbered SQL reports (default: the bundled examples); return their rows as JSON."""
    with as_file(files(__package__) / "example_reports") as examples_dir:
        statements = read_sql_folder(spark, sql_folder or f"file:{examples_dir}")
    tables = read_warehouse_tables(spark, data_dir)
    saved_reports = run_sql_reports(
        spark, tables, statements, new_work_folder(spark, "sql-reports")
    )
    json_record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    return union_all(
        [
            add_label_columns(report_df.select(json_record), report=name)
            for name, report_df in saved_reports.items()
        ]
    )
