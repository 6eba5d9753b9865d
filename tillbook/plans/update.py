"""Update the live tables incrementally from a new stage file instead of rebuilding them.

Each step modifies a draft version. Changes are not visible until the draft is published, so an
interrupted job leaves the live tables unchanged and is safe to rerun.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import ControlTotalMismatch
from tillbook.operators import integrity, merging, modeling
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.warehouse import DraftVersion

JOURNAL = "revenue_journal"
MONTHLY_REVENUE = "monthly_revenue"
ORPHAN_ITEMS = "orphan_items"


def merge_stage_files(
    draft: DraftVersion,
    sales: DataFrame,
    cancellations: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge new stage files into all five tables, and refresh monthly revenue if the draft has that table."""
    steps = [
        lambda: upsert_invoices(draft, sales),
        lambda: upsert_products(draft, sales, settings),
        lambda: replace_items(draft, sales),
        lambda: append_cancellations(draft, cancellations),
    ]
    if MONTHLY_REVENUE in draft:
        steps.append(lambda: refresh_monthly_revenue(draft, sales))
    run_concurrently(draft.spark, steps)


def upsert_invoices(draft: DraftVersion, sales: DataFrame) -> DataFrame:
    """Upsert the staged invoice headers and insert new customers. Returns the headers with their `action`."""
    changes = materialize(
        merging.detect_invoice_changes(draft.matching("invoices", sales), sales)
    )
    new_customers = modeling.build_customer_table(changes).join(
        draft["customers"], "customer_id", "left_anti"
    )
    merged_df, _ = run_concurrently(
        draft.spark,
        [
            lambda: _apply_changes(draft, "invoices", changes, "invoice_no"),
            lambda: draft.append("customers", new_customers),
        ],
    )
    return merged_df


def upsert_products(
    draft: DraftVersion, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the staged stock codes and descriptions. Returns the products with their `action`."""
    changes = materialize(
        merging.detect_product_changes(
            draft.matching("products", sales), sales, settings
        )
    )
    merged_df = _apply_changes(draft, "products", changes, "stock_code")
    row_count, code_count = (
        draft.around("products", changes)
        .agg(F.count("*"), F.count_distinct("stock_code"))
        .first()
    )
    if row_count != code_count:
        raise ControlTotalMismatch(
            f"the merged products have {row_count} rows for {code_count} stock codes"
        )
    return merged_df


def _apply_changes(
    draft: DraftVersion, table: str, changes: DataFrame, key: str
) -> DataFrame:
    upserts_df = changes.filter(F.col("action") != merging.UNCHANGED).drop("action")
    draft.upsert(table, upserts_df, key, keys=upserts_df)
    return merging.with_merge_actions(draft[table], changes, key)


def replace_items(draft: DraftVersion, sales: DataFrame) -> DataFrame:
    """Replace all items of each staged invoice, as items have no key. Returns each stored invoice's totals and `origin`."""
    old_count = draft.row_count("invoice_items")
    changes = materialize(
        merging.detect_item_changes(draft.matching("invoice_items", sales), sales)
    )
    draft.upsert(
        "invoice_items", modeling.item_table(sales), "invoice_no", keys=changes
    )
    (row_delta,) = changes.agg(
        F.zeroifnull(F.sum(F.col("staged_lines") - F.col("dropped_lines")))
    ).first()
    if (new_count := draft.row_count("invoice_items")) != old_count + row_delta:
        raise ControlTotalMismatch(
            f"{new_count} items were stored, not {old_count + row_delta}"
        )
    return merging.summarize_merged_invoices(draft["invoice_items"], changes)


def append_cancellations(draft: DraftVersion, cancellations: DataFrame) -> DataFrame:
    """Append the staged cancellations that are not yet stored, and return the appended rows."""
    new_cancellations = merging.find_new_cancellations(
        draft.around("cancellation_items", cancellations), cancellations
    )
    return draft.append("cancellation_items", materialize(new_cancellations))


def repair_references(draft: DraftVersion, settings: Settings = DEFAULTS) -> DataFrame:
    """Restore referential integrity without losing rows. Returns each missing key and its `remedy`.

    Missing customers and products are inserted, the products without a description. An invoice date
    cannot be inferred, so items with a missing invoice are moved to the ``orphan_items`` table.
    """
    foreign_keys = integrity.FOREIGN_KEYS.values()
    queries = [
        integrity.find_missing_keys(draft[child], draft[parent], key)
        for child, key, parent in foreign_keys
    ]
    missing_keys = run_concurrently(
        draft.spark, [partial(materialize, query) for query in queries]
    )
    missing_invoices, missing_products, missing_customers = missing_keys
    items = draft["invoice_items"]
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append("customers", missing_customers),
            lambda: draft.append(
                "products",
                missing_products.withColumn(
                    "is_product", modeling.product_flag(settings)
                ),
            ),
            lambda: draft.append(
                ORPHAN_ITEMS,
                lookup_join(items, missing_invoices, ["invoice_no"], "left_semi"),
            ),
            lambda: draft.upsert(
                "invoice_items", items.limit(0), "invoice_no", keys=missing_invoices
            ),
        ],
    )
    remedies = "items_set_aside", "product_added", "customer_added"
    report_dfs = [
        keys.select(F.lit(remedy), keys[0].cast("string"), "copies").toDF(
            "remedy", "missing_key", "row_count"
        )
        for remedy, keys in zip(remedies, missing_keys, strict=True)
    ]
    return union_all(report_dfs)


def initialize_monthly_revenue(
    draft: DraftVersion, headers: DataFrame, items: DataFrame
) -> DataFrame:
    """Write the per-invoice revenue journal and its monthly aggregate. Returns the monthly revenue."""
    journal = draft.replace(
        JOURNAL, merging.build_revenue_journal(headers, items), "invoice_no"
    )
    return draft.replace(
        MONTHLY_REVENUE, merging.aggregate_journal_entries(journal, "month")
    )


def refresh_monthly_revenue(draft: DraftVersion, sales: DataFrame) -> DataFrame:
    """Incrementally update monthly revenue for new and changed invoices without scanning stored items."""
    corrections = draft.append(
        JOURNAL,
        materialize(
            merging.build_revenue_corrections(draft.around(JOURNAL, sales), sales)
        ),
    )
    return draft.replace(
        MONTHLY_REVENUE,
        merging.aggregate_journal_entries(
            union_all([draft[MONTHLY_REVENUE], corrections]), "month"
        ),
    )
