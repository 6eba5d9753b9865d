"""Merge a new staging file into the stored tables. Merges are idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.dates import month_of
from tillbook.operators import modeling
from tillbook.operators.invoices import summarize_invoices
from tillbook.operators.orders import orders
from tillbook.primitives.grouping import expand_copies, lookup_join, union_all
from tillbook.settings import DEFAULTS, Settings

UNCHANGED = "unchanged"


def _join_stored_rows(
    staged_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Add the matching stored row to each staged row as the `stored` struct, which is null for new keys."""
    return staged_df.join(
        stored_df.select(key, F.struct(*staged_df.columns).alias("stored")), key, "left"
    )


def _merge_action(is_unchanged: Column) -> Column:
    return (
        F.when(F.isnull("stored"), "inserted")
        .when(is_unchanged, UNCHANGED)
        .otherwise("updated")
        .alias("action")
    )


def detect_invoice_changes(stored_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each staged header with its merge `action`. Updates overwrite every column, even with nulls."""
    staged_df = modeling.build_invoice_table(sales)
    is_unchanged = F.struct(*staged_df.columns) == F.col("stored")
    return _join_stored_rows(staged_df, stored_df, "invoice_no").select(
        *staged_df.columns, _merge_action(is_unchanged)
    )


def detect_product_changes(
    stored_df: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each staged product with its merge `action`. Keep the stored flag, as it may be a manual override."""
    description = F.coalesce("description", "stored.description")
    return _join_stored_rows(
        modeling.build_product_table(sales, settings), stored_df, "stock_code"
    ).select(
        "stock_code",
        description.alias("description"),
        F.coalesce("stored.is_product", "is_product").alias("is_product"),
        _merge_action(description.eqNullSafe(F.col("stored.description"))),
    )


def with_merge_actions(merged_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add the merge `action` to each row of a merged table, defaulting to ``kept`` for rows that were not staged."""
    return merged_df.join(changes.select(key, "action"), key, "left").fillna(
        {"action": "kept"}
    )


def detect_item_changes(stored_items: DataFrame, sales: DataFrame) -> DataFrame:
    """Count each staged invoice's `staged_lines` and the `dropped_lines` they replace."""
    staged_counts = sales.groupBy("invoice_no").agg(F.count("*").alias("staged_lines"))
    stored_counts = stored_items.groupBy("invoice_no").agg(
        F.count("*").alias("dropped_lines")
    )
    return staged_counts.join(stored_counts, "invoice_no", "left").fillna(
        {"dropped_lines": 0}
    )


def summarize_merged_invoices(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Return post-merge invoice totals, labeled kept, added or replaced using the `detect_item_changes` output."""
    totals_df = items.groupBy("invoice_no").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        total("line_total").alias("amount"),
    )
    dropped_lines = F.col("dropped_lines")
    origin = (
        F.when(dropped_lines.isNull(), "kept")
        .when(dropped_lines == 0, "added")
        .otherwise("replaced")
    )
    return totals_df.join(changes, "invoice_no", "left").select(
        *totals_df.columns, origin.alias("origin")
    )


def find_new_cancellations(stored_df: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return staged cancellations not yet stored. Duplicates can be legitimate, so occurrence counts are compared."""
    staged_df = modeling.cancellation_table(cancellations)
    existing_df = lookup_join(
        stored_df,
        staged_df.select("invoice_no").distinct(),
        ["invoice_no"],
        "left_semi",
    )
    signed_counts = union_all(
        [
            staged_df.withColumn("copies", F.lit(1)),
            existing_df.withColumn("copies", F.lit(-1)),
        ]
    )
    return expand_copies(
        signed_counts.groupBy(*staged_df.columns).agg(F.sum("copies").alias("copies"))
    )


def _booked(headers: DataFrame) -> DataFrame:
    return headers.select(
        "invoice_no",
        month_of("invoice_date").alias("month"),
        F.col("amount").alias("revenue"),
        F.lit(1).cast("long").alias("invoices"),
    )


def aggregate_journal_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum journal entries by `keys`, dropping groups whose revenue and invoice count both net to zero."""
    revenue = total("revenue").cast(schemas.MONEY_SUM)
    invoice_count = F.sum("invoices")
    totals_df = entries.groupBy(*keys).agg(
        revenue.alias("revenue"), invoice_count.alias("invoices")
    )
    return totals_df.filter((F.col("revenue") != 0) | (F.col("invoices") != 0))


def build_revenue_journal(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Return each invoice's contribution to monthly `revenue` and `invoices`, skipping invoices without items."""
    return _booked(orders(invoices, items))


def build_revenue_corrections(journal: DataFrame, sales: DataFrame) -> DataFrame:
    """Build net journal entries that reverse the staged invoices' earlier postings and post their new values."""
    new_entries = _booked(summarize_invoices(sales))
    reversed_entries = journal.join(
        sales.select("invoice_no").distinct(), "invoice_no", "left_semi"
    ).withColumns({name: -F.col(name) for name in ("revenue", "invoices")})
    return aggregate_journal_entries(
        union_all([new_entries, reversed_entries]), "invoice_no", "month"
    )


def compare_months(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two monthly reports side by side, using 0 where a report is missing a month."""
    renamed_df = before_df.withColumnsRenamed(
        {"revenue": "old_revenue", "invoices": "old_invoices"}
    )
    metrics = [
        total(name).alias(name)
        for name in ("old_revenue", "old_invoices", "revenue", "invoices")
    ]
    return union_all([renamed_df, after_df]).groupBy("month").agg(*metrics)
