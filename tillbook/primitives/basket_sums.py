"""Iterative sums over each item's baskets, without reshuffling the baskets.

Baskets are partitioned by `block` and items by `share`, and both sides are cached. Each item partition
sends a block the values it needs as one array and receives the sums as another. An item's value is
therefore shuffled once per block that contains it, however many of its baskets are in that block.
"""

import math
from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_BLOCK = 2_000_000


class BasketSums:
    """Basket sums over materialized, distinct rows of `basket` and numeric `item`, cached within a ``with`` block."""

    def __init__(self, basket_items: DataFrame, block_lines: int = LINES_PER_BLOCK):
        cores = basket_items.sparkSession.sparkContext.defaultParallelism
        self._parts = max(cores, math.ceil(basket_items.count() / block_lines))
        self._share = self._part_of(F.col("item")).alias("share")
        self._blocks = self._packed(
            basket_items.select(
                "basket", "item", self._part_of(F.hash("basket")).alias("block")
            )
        )

    def __enter__(self) -> Self:
        # Spark only uses a cached table's partitioning once the cache is populated.
        self._blocks.persist().count()
        block_items = self._dealt(
            self._blocks.select("block", F.inline("holders")).drop("places"), "share"
        )
        self._routes = block_items.groupBy("share").agg(
            _collect_sorted("block", "items").alias("routes")
        )
        self._routes.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()
        self._blocks.unpersist()

    def around(self, values: DataFrame) -> DataFrame:
        """For each `item`, sum `value` over the contents of all its baskets, itself included, as `around`.

        `values` must have one row for every `item` from 0 to the highest ID.
        """

        def gather_values(route: Column) -> Column:
            selected = F.transform(
                route["items"],
                lambda item: F.get("values", (item / self._parts).cast("int")),
            )
            return F.struct(route["block"].alias("block"), selected.alias("values"))

        def sum_basket_totals(entry: Column) -> Column:
            return F.struct(
                entry["share"].alias("share"),
                _sums(entry["places"], "totals").alias("values"),
            )

        partitioned = self._dealt(values.select("item", "value", self._share), "share")
        packed = partitioned.groupBy("share").agg(
            _collect_sorted("item", "value")["value"].alias("values")
        )
        messages = _join_copartitioned(self._routes, packed, "share").select(
            "share", _explode_to_rows("routes", gather_values)
        )
        blocks = _join_copartitioned(
            self._blocks, self._delivered(messages, "share", "block"), "block"
        )
        # Emit the totals from a generator so Spark does not recompute them for each reference.
        totals = F.explode(F.array(_sums("contents", "values"))).alias("totals")
        replies = blocks.select("block", "holders", totals).select(
            "block", _explode_to_rows("holders", sum_basket_totals)
        )
        received = _join_copartitioned(
            self._routes, self._delivered(replies, "block", "share"), "share"
        )
        partial_sums = F.inline(
            F.arrays_zip(F.flatten("routes.items"), "values")
        ).alias("item", "part")
        return (
            received.select("share", partial_sums)
            .groupBy("share", "item")
            .agg(F.sum("part").alias("around"))
            .drop("share")
        )

    def _delivered(
        self, messages: DataFrame, sender_col: str, receiver_col: str
    ) -> DataFrame:
        """Concatenate each receiver's `values` into one array, ordered by sender."""
        values = F.flatten(_collect_sorted(sender_col, "values")["values"])
        return (
            self._dealt(messages, receiver_col)
            .groupBy(receiver_col)
            .agg(values.alias("values"))
        )

    def _packed(self, basket_items: DataFrame) -> DataFrame:
        """Pack each `block` into one row, where baskets and items reference each other by block-local index.

        `contents` lists each basket's items. `holders` lists each item's baskets, grouped by `share`.
        """
        lines = self._dealt(basket_items, "block")

        def collect_indices(key: str, *order_by: Column | str) -> DataFrame:
            indexed = lines.withColumn(
                "place",
                F.dense_rank().over(Window.partitionBy("block").orderBy(*order_by)) - 1,
            )
            return indexed.groupBy("block", key).agg(
                F.collect_list("place").alias("places")
            )

        by_basket = _collect_sorted("basket", "places")
        by_item = _collect_sorted("item", "places")
        basket_index = (
            collect_indices("basket", self._share, "item")
            .groupBy("block")
            .agg(by_basket["places"].alias("contents"))
        )
        item_index = (
            collect_indices("item", "basket")
            .groupBy("block", self._share)
            .agg(by_item["item"].alias("items"), by_item["places"].alias("places"))
            .groupBy("block")
            .agg(F.collect_list(F.struct("share", "items", "places")).alias("holders"))
        )
        return _join_copartitioned(basket_index, item_index, "block")

    def _part_of(self, key: Column) -> Column:
        return F.pmod(key, F.lit(self._parts)).cast("int")

    def _dealt(self, df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartitionById(self._parts, partition_col)


def _join_copartitioned(
    left: DataFrame, right: DataFrame, partition_col: str
) -> DataFrame:
    """Join co-partitioned DataFrames without a shuffle. Rows are few but large, so neither side may be broadcast."""
    return left.join(right.hint("merge"), partition_col)


def _collect_sorted(key: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(key, value)))


def _explode_to_rows(array_col: str, to_struct: Callable[[Column], Column]) -> Column:
    return F.inline(F.transform(array_col, to_struct))


def _sums(index_lists: Column | str, values_col: str) -> Column:
    """For each list of indices, sum the corresponding elements of `values_col`."""
    return F.transform(
        index_lists,
        lambda indices: F.aggregate(
            indices, F.lit(0.0), lambda acc, i: acc + F.get(values_col, i)
        ),
    )
