"""Feed-level monitoring: duplicate deliveries, arrival latency, volume anomalies and inconsistent spellings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import fingerprint
from tillbook.functions.dates import day_of, month_of, seconds_between
from tillbook.functions.text import normalize_text
from tillbook.operators.cleaning import normalize
from tillbook.primitives.calendar import fill_missing_days
from tillbook.primitives.grouping import count_copies, lookup_join
from tillbook.primitives.quantiles import percentile_value, compute_value_positions
from tillbook.primitives.scratch import materialize
from tillbook.settings import DEFAULTS, Settings


def compute_delivery_overlap(
    deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each delivery's row count, previously unseen `new_lines` and the batch it duplicates (`copy_of`).

    A duplicate has the same normalized lines with the same counts. Ties on arrival time are broken by `batch_id`.
    """
    lines = normalize(deliveries, settings)
    first_arrival = F.min(F.struct("received_at", "batch_id"))
    first_seen_df = lines.groupBy(*schemas.LINE_COLUMNS).agg(
        first_arrival["batch_id"].alias("batch_id")
    )
    batch_summaries = materialize(
        lines.groupBy("batch_id").agg(
            F.min("received_at").alias("received_at"),
            F.count("*").alias("row_count"),
            fingerprint(*schemas.LINE_COLUMNS).alias("content"),
        )
    )
    original_batches = batch_summaries.groupBy("content").agg(
        first_arrival["batch_id"].alias("original")
    )
    return (
        lookup_join(batch_summaries, original_batches, ["content"])
        .join(first_seen_df.groupBy("batch_id").count(), "batch_id", "left")
        .select(
            "batch_id",
            "received_at",
            "row_count",
            F.zeroifnull("count").alias("new_lines"),
            F.nullif("original", "batch_id").alias("copy_of"),
        )
    )


def compute_arrival_latency(
    deliveries: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact latency percentiles in whole hours per month of first arrival, skipping undated lines."""
    arrivals = (
        normalize(deliveries, settings)
        .groupBy(*schemas.LINE_COLUMNS)
        .agg(F.min("received_at").alias("arrived"))
    )
    latency_hours = F.floor(
        seconds_between(F.col("invoice_date"), F.col("arrived")) / 3_600
    )
    latencies = arrivals.select(
        month_of("arrived").alias("month"), latency_hours.alias("hours")
    )
    return (
        compute_value_positions(latencies, ["month"], "hours")
        .groupBy("month")
        .agg(
            F.sum("copies").alias("line_count"),
            *[
                percentile_value("hours", percentile).alias(f"p{percentile}_hours")
                for percentile in percentiles
            ],
            F.max("hours").alias("max_hours"),
        )
    )


def detect_volume_anomalies(
    lines: DataFrame, ratio_threshold: int = 3, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each calendar day's line count with the median for the same weekday over the previous four weeks.

    Row-level rules cannot detect missing rows. `alert` is ``low`` or ``high`` when the count differs from the
    baseline by a factor of more than `ratio_threshold` and the deviation is statistically significant. Lines arrive
    grouped by invoice, so the deviation is measured in units of the line-weighted mean invoice size, and must exceed
    `z_threshold` standard deviations on the square-root scale. The size used is the lower median across the five
    days, ignoring empty ones, so one very large invoice cannot mask another day's outage.
    """
    dated_lines = lines.dropna(subset="invoice_date")
    invoice_line_counts = count_copies(
        dated_lines.select(day_of("invoice_date").alias("day"), "invoice_no")
    )
    invoice_size = F.col("copies")
    line_count = F.col("line_count")
    baseline = F.col("usual_lines")
    weighted_size = F.sum(F.pow(invoice_size, 2)) / F.sum(invoice_size)
    daily_df = materialize(
        invoice_line_counts.groupBy("day").agg(
            F.sum(invoice_size).alias("line_count"), weighted_size.alias("invoice_size")
        )
    )

    def build_weekly_lags(column: str) -> list[Column]:
        return [
            F.lag(column, 7 * weeks).over(Window.orderBy("day"))
            for weeks in (1, 2, 3, 4)
        ]

    prior_counts = F.sort_array(F.array(*build_weekly_lags("line_count")))
    sizes = F.sort_array(
        F.array_compact(F.array("invoice_size", *build_weekly_lags("invoice_size")))
    )
    median_size = F.get("sizes", ((F.size("sizes") - 1) / 2).cast("int"))
    is_significant = 2 * F.abs(
        F.sqrt(line_count) - F.sqrt(baseline)
    ) > z_threshold * F.sqrt(median_size)
    direction = F.when(ratio_threshold * line_count < baseline, "low").when(
        line_count > ratio_threshold * baseline, "high"
    )
    return (
        fill_missing_days(daily_df, "line_count")
        .join(daily_df.drop("line_count"), "day", "left")
        .withColumns(
            {
                "usual_lines": F.when(
                    prior_counts[0].isNotNull(), (prior_counts[1] + prior_counts[2]) / 2
                ),
                "sizes": sizes,
            }
        )
        .select(
            "day",
            line_count,
            baseline,
            F.when(is_significant, direction).alias("alert"),
        )
    )


def build_canonical_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each `spelling` in the column to its `standard`: the most frequent variant, ignoring whitespace and case."""
    spelling_counts = materialize(
        count_copies(df.select(F.col(column).alias("spelling")).dropna())
    )
    keyed_df = spelling_counts.withColumn("key", normalize_text("spelling"))
    canonical_df = keyed_df.groupBy("key").agg(
        F.min(F.struct(-F.col("copies"), "spelling"))["spelling"].alias("standard")
    )
    return lookup_join(keyed_df, canonical_df, ["key"]).select(
        "spelling", "standard", F.col("copies").alias("row_count")
    )
