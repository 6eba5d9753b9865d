"""Approximate aggregations using bounded-size sketches. Every row is scanned, but only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, month_of
from tillbook.functions.rows import named, explode_rows

# 2**14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000
MAX_TRACKED_ITEMS = 10_000


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column, and of whole rows as ``*``."""
    hashes = {
        name: F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        for name in df.columns
    }
    # xxhash64 skips nulls, so hash each column separately first to make the row hash sensitive to null positions.
    hashes["*"] = F.xxhash64(*[F.xxhash64(named(name)) for name in df.columns])
    return df.select(
        explode_rows(
            {
                "column_name": name,
                "value_count": F.count(value),
                "distinct_estimate": _estimate_cardinality(
                    F.hll_sketch_agg(value, HLL_BITS)
                ),
            }
            for name, value in hashes.items()
        )
    )


def estimate_monthly_quantiles(
    lines: DataFrame,
    columns: Sequence[str] = ("quantity", "unit_price", "line_total"),
    permilles: Sequence[int] = (10, 500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles per month and column, with a relative rank error of at most 1 / `QUANTILE_ACCURACY`."""
    probabilities = [permille / 1_000 for permille in permilles]
    summaries = explode_rows(
        {
            "column_name": name,
            "value_count": F.count(name),
            "estimates": F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ),
        }
        for name in columns
    )
    estimates = explode_rows(
        {
            "permille": permille,
            "value_count": F.col("value_count"),
            "estimate": F.col("estimates")[index],
        }
        for index, permille in enumerate(permilles)
    )
    monthly = lines.groupBy(month_of("invoice_date").alias("month")).agg(summaries)
    return monthly.filter(F.col("value_count") > 0).select(
        "month", "column_name", estimates
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Estimate counts for values that make up at least 1 / `inverse_support` of a column's non-null values.

    The counts come from a frequent-items sketch whose error is below 10% of the threshold. Values
    that reach 90% of the threshold are reported, so there are no false negatives.
    """
    max_tracked = max(MAX_TRACKED_ITEMS, 50 * inverse_support)
    summaries = explode_rows(
        {
            "column_name": name,
            "value_count": F.count(named(name)),
            "top": F.call_function(
                "approx_top_k",
                named(name).cast("string"),
                F.lit(2 * inverse_support),
                F.lit(max_tracked),
            ),
        }
        for name in columns
    )
    estimate = F.col("count").alias("count_estimate")
    return (
        df.select(summaries)
        .select("column_name", "value_count", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") * inverse_support >= 0.9 * F.col("value_count"))
        )
        .select("column_name", F.col("item").alias("value"), "value_count", estimate)
    )


def build_daily_customer_sketches(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and an HLL sketch of customer IDs per country and day, excluding null customer IDs."""
    return (
        invoices.dropna(subset="customer_id")
        .groupBy("country", day_of("invoice_date").alias("day"))
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        )
    )


def estimate_active_customers(
    daily_sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Merge `build_daily_customer_sketches` output over a trailing window for each day that has a sketch."""
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("country", F.date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("invoices").alias("invoices"),
            _estimate_cardinality(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )
