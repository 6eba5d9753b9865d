"""Incremental updates that apply staging data to a stored copy of the tables without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import integrity, merging, modeling
from tillbook.operators.rules import sales_rules
from tillbook.plans import erase, item_ids, update
from tillbook.plans.load import load
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_table, read_tables, read_warehouse_tables
from tillbook.sources.warehouse import Warehouse


def _copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = Warehouse(spark, new_work_folder(spark, "update"))
    warehouse.publish(read_warehouse_tables(spark, data_dir, *tables))
    return warehouse


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged invoice headers and customers, and return every invoice with its merge action."""
    with _copy_warehouse(spark, data_dir, "invoices", "customers").update() as draft:
        return update.upsert_invoices(
            draft, read_table(spark, data_dir, "staged_lines")
        )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged stock codes and descriptions, and return every product with its merge action."""
    with _copy_warehouse(spark, data_dir, "products").update() as draft:
        return update.upsert_products(
            draft, read_table(spark, data_dir, "staged_lines")
        )


def replace_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the items of staged invoices, and return every invoice's stored totals and origin."""
    with _copy_warehouse(spark, data_dir, "invoice_items").update() as draft:
        return cast_decimals_to_double(
            update.replace_items(draft, read_table(spark, data_dir, "staged_lines"))
        )


def append_new_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new cancellations, and return the full table with the appended rows flagged."""
    with _copy_warehouse(spark, data_dir, "cancellation_items").update() as draft:
        existing_df = draft["cancellation_items"]
        appended_df = update.append_cancellations(
            draft, read_table(spark, data_dir, "staged_cancellations")
        )
    return cast_decimals_to_double(
        existing_df.withColumn("appended", F.lit(False)).unionByName(
            appended_df.withColumn("appended", F.lit(True))
        )
    )


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly revenue, refresh it from the staged lines, and return the values before and after."""
    report_warehouse = Warehouse(spark, new_work_folder(spark, "monthly-revenue"))
    with report_warehouse.update() as draft:
        before_df = update.initialize_monthly_revenue(
            draft, *read_tables(spark, data_dir, "invoices", "invoice_items")
        )
    with report_warehouse.update() as draft:
        after_df = update.refresh_monthly_revenue(
            draft, read_table(spark, data_dir, "staged_lines")
        )
    return cast_decimals_to_double(merging.compare_months(before_df, after_df))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staging data, merge it into all five tables atomically, and return table totals before and after."""
    warehouse = _copy_warehouse(spark, data_dir)
    tables_before = warehouse.live()
    staged_dfs = read_tables(spark, data_dir, "staged_lines", "staged_cancellations")
    load_result = load(
        *staged_dfs,
        warehouse,
        f"{warehouse.root}/reports",
        rules=sales_rules(),
        merge=True,
    )
    old_totals_df = integrity.compute_table_totals(tables_before).toDF(
        "table_name", "old_row_count", "old_total"
    )
    comparison_df = old_totals_df.join(
        integrity.compute_table_totals(warehouse.live()), "table_name"
    )
    return cast_decimals_to_double(
        comparison_df.withColumn("published", F.lit(load_result.published))
    )


def repair_stored_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair foreign keys broken by manual edits, and return each missing key with its rows and repair action."""
    with _copy_warehouse(
        spark, data_dir, "customers", "products", "invoices", "invoice_items"
    ).update() as draft:
        return update.repair_references(draft)


def assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both item tables with consecutive IDs, append new staged invoices, and return every line."""
    warehouse = Warehouse(spark, new_work_folder(spark, "item-ids"))
    staging_by_target = {
        "invoice_items": "staged_lines",
        "cancellation_items": "staged_cancellations",
    }
    with warehouse.update() as draft:
        write_actions = [
            partial(item_ids.store_with_ids, draft, t, read_table(spark, data_dir, t))
            for t in staging_by_target
        ]
        max_ids = run_concurrently(spark, write_actions)
    with warehouse.update() as draft:
        staged = zip(
            staging_by_target,
            read_tables(spark, data_dir, *staging_by_target.values()),
            strict=True,
        )
        run_concurrently(
            spark,
            [
                partial(item_ids.append_new_invoices, draft, table, lines_df)
                for table, lines_df in staged
            ],
        )
    flagged_tables = {
        table: draft[table].withColumn("appended", F.col("item_id") > max_id)
        for table, max_id in zip(staging_by_target, max_ids, strict=True)
    }
    columns = "table_name", "item_id", *schemas.CANCELLATION_ITEMS.names, "appended"
    return cast_decimals_to_double(
        modeling.union_tables(flagged_tables).select(*columns)
    )


def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, cut_off: str = "2011-06-01 00:00:00"
) -> DataFrame:
    """Erase customer IDs inactive since `cut_off`, and return all rows of the three tables with customer IDs."""
    warehouse = _copy_warehouse(spark, data_dir, "customers", *erase.TRANSACTION_TABLES)
    erase.erase_inactive_customers(warehouse, cut_off, f"{warehouse.root}/reports")
    columns = dict.fromkeys(
        ["customer_id", *schemas.INVOICES.names, *schemas.CANCELLATION_ITEMS.names]
    )
    return cast_decimals_to_double(
        modeling.union_tables(warehouse.live()).select("table_name", *columns)
    )
