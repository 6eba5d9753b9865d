"""Erase the ids of inactive customers, keeping their sales and cancellations as anonymous rows."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import ControlTotalMismatch
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.integrity import Tables
from tillbook.operators.modeling import build_customer_table
from tillbook.plans.verdicts import Verdict
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize, scratch_scope
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import save_report
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRANSACTION_TABLES = ("invoices", "cancellation_items")


def erase_inactive_customers(
    warehouse: Warehouse, cut_off: str, reports: str
) -> Verdict:
    """Erase every customer id with no invoice or cancellation dated at or after the cut-off.

    Inactive ids are deleted from `customers` and set to null in every other table with a `customer_id`. The
    tables are published together after verification. The saved report contains row counts only, never ids.

    Superseded files written by this `warehouse` instance are then deleted. Files from earlier runs are left
    in place: if any exist, a warning is logged and `Warehouse.superseded_folders` lists them.
    """
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.update() as draft:
        old_tables = {
            name: df for name, df in draft.items() if "customer_id" in df.columns
        }
        active_ids = materialize(active_customers(draft, cut_off))
        new_tables = {
            name: _anonymised(df, active_ids) for name, df in old_tables.items()
        }
        new_tables["customers"] = draft["customers"].join(
            active_ids, "customer_id", "left_semi"
        )
        run_concurrently(
            spark,
            [
                partial(draft.replace, name, df, draft.tables[name]["key"])
                for name, df in new_tables.items()
            ],
        )
        verdict = _verify(old_tables, draft, active_ids, reports).enforce(
            ControlTotalMismatch
        )
    warehouse.discard_superseded()
    if remaining_folders := warehouse.superseded_folders():
        log.warning(
            "%d superseded folders of earlier runs may still hold erased ids",
            len(remaining_folders),
        )
    return verdict


def active_customers(tables: Tables, cut_off: str) -> DataFrame:
    """Return ids with a transaction at or after the cut-off, even if not in `customers`. Ignores null dates."""
    transactions = union_all([tables[name] for name in TRANSACTION_TABLES])
    # Parse in Python: a session that casts an invalid date to null would treat every customer as inactive.
    return build_customer_table(
        transactions.filter(
            F.col("invoice_date")
            >= timestamp_ntz_literal(datetime.fromisoformat(cut_off))
        )
    )


def _with_active_flag(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    return lookup_join(
        df, active_ids.withColumn("is_active", F.lit(True)), ["customer_id"], "left"
    )


def _anonymised(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    for column in [name for name in df.columns if name.endswith("customer_id")]:
        id_lookup = active_ids.select(
            F.col("customer_id").alias(column), F.col("customer_id").alias("kept_id")
        )
        df = (
            lookup_join(df, id_lookup, [column], "left")
            .withColumn(column, F.col("kept_id"))
            .select(*df.columns)
        )
    return df


def _verify(
    old_tables: Tables, new_tables: Tables, active_ids: DataFrame, reports: str
) -> Verdict:
    """Check that no inactive id remains, no active id is lost, and rows are deleted only from `customers`."""

    def tag_rows(df: DataFrame, name: str, sign: int) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"), "customer_id", F.lit(sign).alias("sign")
        )

    signed_df = union_all(
        [
            tag_rows(tables[name], name, sign)
            for name in old_tables
            for tables, sign in ((old_tables, 1), (new_tables, -1))
        ]
    )
    counts_by_id = signed_df.groupBy("table_name", "customer_id").agg(
        F.sum("sign").alias("lost"), F.count_if(F.col("sign") < 0).alias("left")
    )
    rows_lost = F.col("lost")
    is_active = F.col("is_active").isNotNull()
    has_id = F.col("customer_id").isNotNull()
    metrics = {
        "rows_deleted": rows_lost,
        "rows_changed": F.when(
            ~has_id & (F.col("table_name") != "customers"), -rows_lost
        ),
        "lapsed_ids_left": F.when(has_id & ~is_active, F.col("left")),
        "active_ids_lost": F.when(is_active, F.abs(rows_lost)),
    }
    agg_exprs = [
        F.zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()
    ]
    report_df = save_report(
        _with_active_flag(counts_by_id, active_ids)
        .groupBy("table_name")
        .agg(*agg_exprs),
        f"{reports}/erasure.csv",
    )
    failures = [
        f"{row.table_name} has {row[metric]} {metric}"
        for row in report_df.collect()
        for metric in ("lapsed_ids_left", "active_ids_lost", "rows_deleted")
        if row[metric] and (row.table_name, metric) != ("customers", "rows_deleted")
    ]
    return Verdict("erasure", report_df, failures).record(reports)
