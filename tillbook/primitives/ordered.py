"""Skew-resistant running totals, ranks and as-of joins.

A window function processes each group in a single task, which fails on a hot key, such as a customer
or product with a third of all rows. This module instead range-partitions rows by group key and sort
order into roughly equal partitions. Each partition is scanned independently, and a group that spans
a boundary carries over its partial aggregates from the preceding partitions.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize
from tillbook.session import get_shuffle_partitions

RANGE = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be re-aggregated or merged with `combine`."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a cumulative sum aggregate that is 0 until the first non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda previous, current: F.zeroifnull(previous) + F.zeroifnull(current),
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class Ordering:
    """A window specification that groups rows by `keys` (one global group if empty) and sorts by `order`.

    Rows with identical key and sort values cannot be split across partitions, so count or number
    such duplicates beforehand.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def scan(
        self, df: DataFrame, *, inclusive: bool = True, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregate columns, including the current row unless `inclusive` is false."""
        return self.accumulate(self.split(df), inclusive=inclusive, **columns).drop(
            RANGE
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Add a range partition ID to each row. Boundaries are sampled, so materialize to keep the IDs stable."""
        return materialize(
            df.repartitionByRange(*self.keys, *self.order).withColumn(
                RANGE, F.spark_partition_id()
            )
        )

    def accumulate(
        self, ranges: DataFrame, *, inclusive: bool = True, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregate columns to the output of `split` or a previous `accumulate` call."""
        running_window = (
            Window.partitionBy(*self.keys, RANGE)
            .orderBy(*self.order)
            .rowsBetween(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1
            )
        )
        partitioned = ranges.repartitionById(
            get_shuffle_partitions(ranges.sparkSession), RANGE
        )
        scanned = partitioned.withColumns(
            {n: c.aggregate(c.value).over(running_window) for n, c in columns.items()}
        )
        carry = F.col("_carry")
        join_condition = [
            F.col(key).eqNullSafe(carry[key]) for key in (*self.keys, RANGE)
        ]
        # Safe to broadcast: a boundary splits at most one group, so there are fewer carry rows than shuffle partitions.
        return (
            scanned.join(
                F.broadcast(self._carries(ranges, columns)), join_condition, "left"
            )
            .withColumns(
                {
                    name: c.combine(carry[name], F.col(name))
                    for name, c in columns.items()
                }
            )
            .drop("_carry")
        )

    def _carries(
        self, ranges: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each partition of a group except its first, return the group's aggregates over preceding partitions."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partials = ranges.groupBy(*self.keys, RANGE).agg(
            *[c.aggregate(c.value).alias(n) for n, c in columns.items()]
        )
        carry_columns = [
            c.aggregate(name).over(preceding_window).alias(name)
            for name, c in columns.items()
        ]
        carry = F.when(
            F.count("*").over(preceding_window) > 0,
            F.struct(*self.keys, RANGE, *carry_columns),
        )
        return partials.select(carry.alias("_carry")).dropna()


def as_of_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
) -> DataFrame:
    """Join each row of `left` to the latest event with the same keys at or before its time.

    Adds `latest`, a struct of `time_col` and `tiebreaker`. Ties on time resolve to the greatest
    `tiebreaker`. `latest` is null if no event matches, and null keys or times never match. To avoid
    joining each row to every event for its key, both sides are unioned into one timeline and scanned once.
    """
    on = [*keys, time_col]
    lookup_times = left.select(*on).dropna().distinct()
    candidates = lookup_join(
        events.dropna(subset=on), left.select(*keys).distinct(), keys, "left_semi"
    )
    deduped = (
        candidates.select(*on, tiebreaker)
        .distinct()
        .select(*on, F.struct(time_col, tiebreaker).alias("_event"))
    )
    ordering = Ordering(keys, [time_col, F.col("_event").asc_nulls_last()])
    scanned = ordering.scan(
        union_all([deduped, lookup_times]), latest=running_max("_event")
    )
    return lookup_join(
        left, scanned.filter(F.col("_event").isNull()).drop("_event"), on, "left"
    )


def count_at_most(
    sorted_values: Sequence[str | int], value: Column, data_type: DataType
) -> Column:
    """Count the elements of `sorted_values` (ascending) less than or equal to `value`, using binary search."""
    constants = F.from_json(
        F.lit(json.dumps(list(sorted_values))), ArrayType(data_type)
    )
    steps = F.lit(
        [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(constants, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance).alias("count_at_most")
