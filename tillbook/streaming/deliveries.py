"""Streaming jobs over `DELIVERED_LINES`, where lines may be late, split across deliveries or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.dates import day_of, seconds_interval
from tillbook.operators import cleaning, invoices, quality
from tillbook.operators.rules import sales_rules
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.warehouse import DraftVersion
from tillbook.streaming.job import StreamJob


def deduplicate_deliveries(
    deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and deduplicate lines, adding `first_received_at`. Requires the ``update`` output mode.

    There is no watermark because duplicates can arrive arbitrarily late. Unlike `dropDuplicates`, an
    aggregation combines duplicates before the shuffle and keeps the earliest arrival. A line is new if
    all its occurrences so far have the same micro-batch timestamp.
    """
    batch_time = F.col("batch_time")
    deduplicated = (
        cleaning.normalize(deliveries, settings)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*schemas.LINE_COLUMNS)
        .agg(
            F.min("received_at").alias("first_received_at"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
    )
    return cleaning.classify_lines(
        deduplicated.filter("is_new").drop("is_new"), settings
    )


class DeliveryCleaning(StreamJob):
    """Deduplicates lines across deliveries and appends each to ``clean``, ``cancellation`` or ``rejected``."""

    def plan(self, deliveries: DataFrame) -> DataFrame:
        return deduplicate_deliveries(deliveries, self.settings)

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.append_each(
            {
                name: batch_df.filter(F.col("disposition") == name)
                for name in cleaning.STAGE_SCHEMAS
            }
        )

    def result(self) -> DataFrame:
        return union_all(list(self.warehouse.live().values()))


class DeliveryValidation(StreamJob):
    """Cleans and validates each delivery independently, quarantining those that fail an error-level rule.

    Maintains ``held``, ``quality_history`` and ``verdicts`` in addition to the three staging tables. A delivery
    must arrive atomically, as a single file or as a folder that is moved into place.
    """

    needs_whole_deliveries = True

    def plan(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        delivery_key = ["batch_id"]
        is_clean = F.col("disposition") == cleaning.CLEAN
        cleaned = materialize(
            cleaning.clean_lines(batch_df.drop("received_at"), self.settings)
        )
        sales = cleaned.filter(is_clean).select(
            *delivery_key, *schemas.STAGE_LINES.names
        )
        report = materialize(
            quality.quality_report(sales, sales_rules(self.settings), delivery_key)
        )
        error_count, warning_count = (
            F.zeroifnull(name).cast("int") for name in ("errors", "warnings")
        )
        validation_results = materialize(
            cleaned.groupBy(*delivery_key)
            .agg(
                F.sum("copies").alias("raw_rows"),
                F.count_if(is_clean).alias("clean_rows"),
            )
            .join(quality.count_by_status(report, delivery_key), delivery_key, "left")
            .withColumns(
                {
                    "rules_failed": error_count,
                    "rules_warned": warning_count,
                    "accepted": error_count == 0,
                }
            )
            .drop("rules", "passed", "warnings", "errors")
        )
        failed_deliveries = validation_results.filter(~F.col("accepted"))
        accepted = lookup_join(cleaned, failed_deliveries, delivery_key, "left_anti")
        quarantined = lookup_join(
            batch_df, failed_deliveries, delivery_key, "left_semi"
        )
        audit_tables = {
            "held": quarantined,
            "quality_history": report,
            "verdicts": validation_results,
        }
        run_concurrently(
            self.spark,
            [
                lambda: draft.append_each(audit_tables),
                lambda: self.pass_on(accepted, draft),
            ],
        )

    def pass_on(self, cleaned: DataFrame, draft: DraftVersion) -> None:
        """Append the cleaned lines of the accepted deliveries to the staging tables."""
        draft.append_each(
            {
                name: cleaning.filter_by_disposition(cleaned, name)
                for name in cleaning.STAGE_SCHEMAS
            }
        )

    def result(self) -> DataFrame:
        return self.table("verdicts")


class InvoiceHeaders(StreamJob):
    """Maintains per-invoice totals in ``headers`` by upserting the invoices affected by each micro-batch."""

    def plan(self, deliveries: DataFrame) -> DataFrame:
        return cleaning.filter_by_disposition(
            deduplicate_deliveries(deliveries, self.settings), cleaning.CLEAN
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return invoices.summarize_invoices(batch_df)

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        merged = invoices.combine(
            union_all([batch_df, draft.matching("headers", batch_df)])
        )
        headers = materialize(
            merged.withColumn("consistent", ~invoices.blocks_load(self.settings))
        )
        draft.upsert("headers", headers, "invoice_no", keys=batch_df)

    def result(self) -> DataFrame:
        return self.table("headers").select(
            *schemas.INVOICES.names, "line_count", "amount", "consistent"
        )


class DailyClose(StreamJob):
    """Aggregates sales and cancellations by day, counting them as on time before the day's cutoff and late after.

    Lateness is measured against the latest arrival time so far, so a future-dated line cannot close a day.
    A closed day stays closed, even if a subsequent delivery has an older arrival time.
    Maintains the ``days`` and ``late_lines`` tables.
    """

    needs_whole_deliveries = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULTS,
        grace_seconds: int = 48 * 3_600,
    ):
        super().__init__(spark, root, settings)
        self.grace_seconds = grace_seconds

    def plan(self, deliveries: DataFrame) -> DataFrame:
        lines = deduplicate_deliveries(deliveries, self.settings).filter(
            F.col("disposition") != cleaning.REJECTED
        )
        return lines.withColumn("day", day_of("invoice_date")).dropna(subset="day")

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        existing_totals = (
            draft["days"]
            if "days" in draft
            else self._book(batch_df.limit(0).withColumn("is_late", F.lit(False)))
        )
        latest_arrival = F.greatest(
            "first_received_at", existing_totals.agg(F.max("last_arrival")).scalar()
        )
        flagged = batch_df.withColumn(
            "is_late",
            latest_arrival
            >= F.col("day").cast("timestamp_ntz")
            + seconds_interval(self.grace_seconds),
        )
        draft.replace("days", self._book(flagged, existing_totals))
        draft.append("late_lines", flagged.filter("is_late").drop("is_late"))

    def result(self) -> DataFrame:
        return self.table("days").drop("last_arrival")

    @staticmethod
    def _book(lines: DataFrame, *existing_totals: DataFrame) -> DataFrame:
        """Aggregate the lines by day and add them to any `existing_totals`."""
        metrics = {"last_arrival": F.col("first_received_at")}
        aggregations = []
        for prefix, condition in (
            ("on_time", ~F.col("is_late")),
            ("late", F.col("is_late")),
        ):
            count_column = f"{prefix}_lines"
            net_column = f"{prefix}_net"
            metrics |= {
                count_column: condition.cast("long"),
                net_column: F.when(condition, F.col("line_total")),
            }
            aggregations += [
                F.sum(count_column).alias(count_column),
                total(net_column).cast(schemas.MONEY_SUM).alias(net_column),
            ]
        by_day = union_all([lines.withColumns(metrics), *existing_totals]).groupBy(
            "day"
        )
        return by_day.agg(*aggregations, F.max("last_arrival").alias("last_arrival"))
