"""Streaming jobs for customer activity: quick reversal alerts and order sessionization."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of
from tillbook.operators import customers
from tillbook.operators.cancellations import (
    REVERSAL_KEY,
    REVERSAL_SECONDS,
    build_expected_reversals,
    select_reversal_candidates,
    find_quick_reversals,
)
from tillbook.primitives.grouping import count_copies, expand_copies, lookup_join
from tillbook.primitives.scratch import materialize
from tillbook.sources.warehouse import DraftVersion
from tillbook.streaming.job import StreamJob

SECONDS_PER_DAY = 86_400
CANCELLED_LINE_COLUMNS = [
    "invoice_no",
    "invoice_date",
    "customer_id",
    "stock_code",
    "quantity",
    "unit_price",
]


class QuickReversalAlerts(StreamJob):
    """Alerts on cancelled lines that fully reverse a sale within a day, regardless of arrival order.

    A stream-stream join would pair a cancellation with every matching sale and need a watermark that drops
    late lines. Instead, both sides are stored in a table range-partitioned by day. Each micro-batch reads only
    the ranges around its own days and rematches only the cancellations whose join key and day it affects.
    """

    def plan(self, sales: DataFrame, cancellations: DataFrame) -> DataFrame:
        expected = build_expected_reversals(sales)
        candidates = select_reversal_candidates(cancellations)
        return expected.withColumn("cancels", F.lit(False)).unionByName(
            candidates.withColumn("cancels", F.lit(True))
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return count_copies(batch_df)

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        day = F.col("day")
        is_cancellation = F.col("cancels")
        window_days = math.ceil(REVERSAL_SECONDS / SECONDS_PER_DAY)
        lines = batch_df = batch_df.withColumn(
            "day", F.unix_date(day_of("invoice_date"))
        )
        if "lines" in draft:
            days = (
                batch_df.select(day)
                .distinct()
                .select(
                    F.explode(F.sequence(day - window_days, day + window_days)).alias(
                        "day"
                    )
                )
            )
            lines = batch_df.unionByName(draft.matching("lines", days))
        affected_keys = batch_df.select(
            *REVERSAL_KEY, F.explode(F.sequence(day, day + window_days)).alias("day")
        )
        cancellations = lines.filter(is_cancellation)
        affected_cancellations = (
            lookup_join(
                cancellations,
                affected_keys.distinct(),
                [*REVERSAL_KEY, "day"],
                "left_semi",
            )
            .groupBy(*CANCELLED_LINE_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        alerts = find_quick_reversals(
            materialize(affected_cancellations), lines.filter(~is_cancellation)
        )
        alerts = materialize(
            alerts.withColumn("day", F.unix_date(day_of("invoice_date")))
        )
        draft.upsert("alerts", alerts, ["day", *CANCELLED_LINE_COLUMNS], keys=alerts)
        draft.append("lines", batch_df, "day")

    def result(self) -> DataFrame:
        return expand_copies(self.table("alerts")).drop("copy_no", "day")


class OrderSessions(StreamJob):
    """Groups each customer's invoices into sessions. A late invoice may merge two sessions.

    Streaming state is keyed by customer and hour. This spreads a high-volume customer across tasks,
    avoiding the skew of a session window, which is keyed by customer alone.
    """

    def plan(self, invoices: DataFrame) -> DataFrame:
        return customers.build_session_buckets(invoices)

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.upsert("slots", batch_df, ["slot", "customer_id"], keys=batch_df)

    def result(self) -> DataFrame:
        return customers.sessionize(self.table("slots"))
