"""Exact order statistics, computed from value counts so that no task collects all of a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.primitives.grouping import count_copies, lookup_join
from tillbook.primitives.ordered import Ordering, running_sum


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct non-null values with `copies`, `last_position` (cumulative count) and `group_size`.

    Rows with a null key are dropped.
    """
    ordering = Ordering(keys, [column])
    counts = ordering.split(count_copies(df.select(*keys, column).dropna()))
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("group_size"))
    return lookup_join(
        ordering.accumulate(counts, last_position=running_sum("copies")),
        group_sizes,
        keys,
    )


def value_at_position(column: str, position: Column) -> Column:
    """Aggregate `compute_value_positions` output to the value at the 1-based `position`, rounding the position up."""
    return F.min(F.when(F.col("last_position") >= position, F.col(column)))


def percentile_value(column: str, percent: int) -> Column:
    """Aggregate `compute_value_positions` output to the nearest-rank percentile."""
    return value_at_position(column, F.expr(f"(group_size * {percent:d} + 99) div 100"))


def compute_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count."""
    lower = value_at_position(column, F.expr("(group_size + 1) div 2"))
    upper = value_at_position(column, F.expr("group_size div 2 + 1"))
    return (
        compute_value_positions(df, keys, column)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias(output_col))
    )
