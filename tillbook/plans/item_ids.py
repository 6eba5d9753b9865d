"""Assign both item tables a deterministic, gapless surrogate key, `item_id`, that is stable across appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import ControlTotalMismatch
from tillbook.primitives.grouping import count_copies, expand_copies, lookup_join
from tillbook.primitives.ordered import Ordering, running_sum
from tillbook.sources.warehouse import DraftVersion

# Ids follow the ascending order of whichever of these columns the table has (strings by code point, nulls first).
ID_SORT_COLUMNS = (*schemas.INVOICE_ITEMS.names, "invoice_date", "customer_id")


def assign_item_ids(items: DataFrame, after: int = 0) -> DataFrame:
    """Add `item_id`, starting at `after` + 1, without a single-partition sort. Duplicates get consecutive ids."""
    sort_columns = [column for column in ID_SORT_COLUMNS if column in items.columns]
    offsets_df = Ordering([], sort_columns).scan(
        count_copies(items), inclusive=False, rows_before=running_sum("copies")
    )
    item_id = after + F.col("rows_before") + F.col("copy_no")
    return expand_copies(offsets_df).select(item_id.alias("item_id"), *items.columns)


def store_with_ids(draft: DraftVersion, table: str, items: DataFrame) -> int:
    """Assign ids to `items`, overwrite the table with them, and return the maximum id."""
    draft.replace(
        table,
        assign_item_ids(items.select(*schemas.WAREHOUSE_TABLES[table].names)),
        "invoice_no",
    )
    return get_validated_max_id(draft[table], table)


def append_new_invoices(draft: DraftVersion, table: str, staged: DataFrame) -> int:
    """Assign ids to the lines of invoices not yet in the table, append them, and return the maximum id."""
    lines = staged.select(*schemas.WAREHOUSE_TABLES[table].names).dropna(
        subset="invoice_no"
    )
    existing_keys = draft.matching(table, lines).select("invoice_no").distinct()
    draft.append(
        table,
        assign_item_ids(
            lookup_join(lines, existing_keys, ["invoice_no"], "left_anti"),
            after=draft[table].count(),
        ),
    )
    return get_validated_max_id(draft[table], table)


def get_validated_max_id(items: DataFrame, table: str) -> int:
    """Return the maximum id. Raises `ControlTotalMismatch` unless ids are unique and run from 1 to the row count."""
    item_id = F.col("item_id")
    row_count, id_count, max_id = items.agg(
        F.count("*"), F.count_distinct(F.when(item_id > 0, item_id)), F.max(item_id)
    ).first()
    if not row_count == id_count == (max_id or 0):
        raise ControlTotalMismatch(
            f"{table} has {row_count} rows, but {id_count} different ids up to {max_id}"
        )
    return row_count
