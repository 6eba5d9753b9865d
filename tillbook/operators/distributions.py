"""Distribution statistics: month-over-month drift and data-driven outlier limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of, shift_month
from tillbook.functions.rows import explode_rows
from tillbook.primitives.grouping import (
    count_copies,
    lookup_join,
    top_per_group,
    union_all,
)
from tillbook.primitives.ordered import Ordering, running_sum
from tillbook.primitives.scratch import materialize

EXACT_INTEGER_TYPE = "decimal(38,0)"
MOMENTS = ("lines", "sum", "squares")


def compute_monthly_drift(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "unit_price")
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each column."""
    with_month = lines.withColumn("month", month_of("invoice_date"))
    counts = union_all(
        [
            count_copies(
                with_month.select(
                    F.lit(name).alias("column_name"),
                    "month",
                    F.col(name).alias("value"),
                ).dropna()
            )
            for name in columns
        ]
    )
    comparison_rows = explode_rows(
        [
            {"month": F.col("month"), "now": F.col("copies"), "before": 0},
            {"month": shift_month("month", 1), "now": 0, "before": F.col("copies")},
        ]
    )
    group_keys = ["column_name", "month"]
    ordering = Ordering(group_keys, ["value"])
    frequencies = ordering.split(
        counts.select("column_name", "value", comparison_rows)
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    sample_sizes = frequencies.groupBy(*group_keys).agg(
        F.sum("now").alias("value_count"), F.sum("before").alias("previous_count")
    )
    cumulative = ordering.accumulate(
        frequencies, now_so_far=running_sum("now"), before_so_far=running_sum("before")
    )
    cdf_diff = F.abs(
        F.col("now_so_far") / F.col("value_count")
        - F.col("before_so_far") / F.col("previous_count")
    )
    return (
        lookup_join(
            cumulative,
            sample_sizes.filter(F.least("value_count", "previous_count") > 0),
            group_keys,
        )
        .groupBy(*sample_sizes.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )


def compute_sigma_clipped_limits(
    items: DataFrame, n_sigma: int = 4, values_per_pass: int = 1_000
) -> DataFrame:
    """Compute an upper quantity limit per stock code by iterative sigma clipping.

    The limit is the mean plus `n_sigma` standard deviations, recomputed until no remaining quantity
    exceeds it. Only the upper tail is clipped, so each pass takes a code's totals and its
    `values_per_pass` largest distinct quantities and runs as many clipping `rounds` as those allow.
    Nearly all codes converge in one pass. For the rest, a filter completes the current round and
    another pass follows.
    """
    remaining = count_copies(
        items.filter(F.col("quantity") > 0).select("stock_code", "quantity")
    )
    passes = []
    while True:
        remaining = materialize(remaining)
        passes.append(materialize(_clip_largest(remaining, n_sigma, values_per_pass)))
        unconverged = passes[-1].filter(~F.col("settled")).select("stock_code", "basis")
        if unconverged.isEmpty():
            break
        within_limit = ~_exceeds_limit(F.col("quantity"), F.col("basis"), n_sigma)
        remaining = (
            lookup_join(remaining, unconverged, ["stock_code"])
            .filter(within_limit)
            .drop("basis")
        )

    final_moments = F.min("rest")
    line_count = final_moments["lines"].cast("long")
    limit = (
        final_moments["sum"].cast("double")
        + n_sigma * F.sqrt(_scaled_variance(final_moments))
    ) / line_count
    return (
        union_all(passes)
        .groupBy("stock_code")
        .agg(
            line_count.alias("kept_lines"),
            (F.max("lines").cast("long") - line_count).alias("removed_lines"),
            F.sum("rounds").cast("int").alias("rounds"),
            limit.alias("quantity_limit"),
        )
    )


def _moments(entry: Column) -> dict[str, Column]:
    quantity = entry["quantity"].cast(EXACT_INTEGER_TYPE)
    count = entry["copies"].cast(EXACT_INTEGER_TYPE)
    return dict(
        zip(
            MOMENTS, [count, count * quantity, count * quantity * quantity], strict=True
        )
    )


def _exact_scaled_variance(moments: Column) -> Column:
    """Return the variance times the squared line count as an exact integer, or null on overflow."""
    n, total, sum_sq = (moments[name] for name in MOMENTS)
    return F.try_multiply(n, sum_sq) - F.try_multiply(total, total)


def _scaled_variance(moments: Column) -> Column:
    n, total, sum_sq = (moments[name].cast("double") for name in MOMENTS)
    return F.coalesce(
        _exact_scaled_variance(moments).cast("double"),
        F.greatest(n * sum_sq - total * total, F.lit(0.0)),
    )


def _exceeds_limit(quantity: Column, moments: Column, n_sigma: int) -> Column:
    """Check whether the quantity is strictly above the limit.

    Uses integer arithmetic unless it overflows, so a quantity exactly at the limit is not clipped.
    """
    scaled_diff = quantity.cast(EXACT_INTEGER_TYPE) * moments["lines"] - moments["sum"]
    exact_check = F.try_multiply(scaled_diff, scaled_diff) > F.try_multiply(
        _exact_scaled_variance(moments), F.lit(n_sigma**2)
    )
    return (scaled_diff > 0) & F.coalesce(
        exact_check,
        scaled_diff.cast("double") > n_sigma * F.sqrt(_scaled_variance(moments)),
    )


def _clip_largest(counts: DataFrame, n_sigma: int, top_n: int) -> DataFrame:
    """Sigma-clip each stock code's `top_n` largest distinct quantities in descending order.

    `basis` holds the moments that set the current round's limit, and `rest` those of the remaining lines.
    """

    def build_state(
        basis: Column, remaining: Column, rounds: Column, converged: bool = False
    ) -> Column:
        return F.struct(
            basis.alias("basis"),
            remaining.alias("rest"),
            rounds.alias("rounds"),
            F.lit(converged).alias("settled"),
        )

    def update_state(state: Column, entry: Column) -> Column:
        basis = state["basis"]
        remaining = state["rest"]
        rounds = state["rounds"]
        after_clip = F.struct(
            *[
                (remaining[name] - term).alias(name)
                for name, term in _moments(entry).items()
            ]
        )
        return (
            F.when(state["settled"], state)
            .when(
                (rounds > 0) & _exceeds_limit(entry["quantity"], basis, n_sigma),
                build_state(basis, after_clip, rounds),
            )
            .when(
                _exceeds_limit(entry["quantity"], remaining, n_sigma),
                build_state(remaining, after_clip, rounds + 1),
            )
            .otherwise(build_state(basis, remaining, rounds, converged=True))
        )

    entry = F.struct("quantity", "copies")
    initial_moments = F.col("everything")
    moment_sums = F.struct(
        *[F.sum(term).alias(name) for name, term in _moments(entry).items()]
    )
    top_quantities = (
        top_per_group(counts, ["stock_code"], [F.desc("quantity")], top_n)
        .groupBy("stock_code")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("largest"))
    )
    final_state = F.aggregate(
        "largest", build_state(initial_moments, initial_moments, F.lit(0)), update_state
    )
    return (
        top_quantities.join(
            counts.groupBy("stock_code").agg(moment_sums.alias("everything")),
            "stock_code",
        )
        .withColumn("outcome", final_state)
        .select("stock_code", "everything.lines", "outcome.*")
    )
