"""Exact item co-occurrence counts that scale to very large baskets.

Pairs are generated only for narrow baskets, those with at most `MAX_BASKET_SIZE` items, which bounds
the cost per line. Wide baskets are counted exactly too. Items that appear in exactly the same wide
baskets are merged into an equivalence class, and the wide baskets become baskets of classes: a smaller
instance of the same problem. A single invoice containing the whole catalogue reduces to one row.
Wide baskets need full pair generation only when they differ too much for merging to shrink them. A
small tail of slightly larger baskets is treated as narrow, because pairing is cheaper than merging.

Most pairs occur only once, so they are not shuffled. Instead, basket contents are shuffled to each
plain (non-hub) item, whose partners are counted within one task. Only pairs of two hubs are shuffled
as rows. A hub is an item that appears in a wide basket, or in enough baskets to overload a task.

Throughout, self-pairs are included: an item co-occurs with itself in all of its baskets.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import fingerprint
from tillbook.functions.rows import explode_rows
from tillbook.primitives.grouping import (
    count_copies,
    lookup_join,
    repartition_for_explode,
    top_per_group,
    union_all,
)
from tillbook.primitives.scratch import materialize

MAX_BASKET_SIZE = 512
# Baskets up to this multiple of the size limit are treated as narrow if that at most doubles the pair count.
TAIL_FACTOR = 8
HUB_BASKETS = 2_000
# Counting a pair takes a hash table entry, while collecting a partner takes only an array element.
PAIRS_PER_TASK = 1_000_000
PARTNERS_PER_TASK = 16_000_000


class Cooccurrence:
    """Co-occurrence counts over materialized, distinct rows of `basket`, `item` and `weight` (items represented)."""

    def __init__(
        self,
        basket_items: DataFrame,
        max_width: int = MAX_BASKET_SIZE,
        *,
        merged: bool = False,
    ):
        width = F.col("width")
        widths = basket_items.groupBy("basket").agg(
            F.count("*").alias("width"), F.max("weight").alias("weight")
        )
        pair_counts = [
            F.sum(F.when(width <= cutoff, width * width))
            for cutoff in (max_width, TAIL_FACTOR * max_width)
        ]
        stats = [F.min(width), F.max(width), F.max("weight"), *pair_counts]
        narrowest, widest, max_weight, self._partners, pairs_with_tail = widths.agg(
            *map(F.zeroifnull, stats)
        ).first()
        # If every basket is still wide after merging, pair the narrowest anyway, splitting each across tasks.
        limit = 2 * narrowest if merged and narrowest > max_width else max_width
        self._merged = merged
        self._blocks = math.ceil(limit / max_width)
        if not merged and self._partners < pairs_with_tail <= 2 * self._partners:
            limit = TAIL_FACTOR * max_width
            self._partners = pairs_with_tail
        self._narrow = basket_items
        self._classes = None
        self._wide = None
        self._lists = None
        if widest > limit:
            wide_baskets = materialize(widths.filter(width > limit).select("basket"))
            self._narrow = lookup_join(
                basket_items, wide_baskets, ["basket"], "left_anti"
            )
            self._merge(
                lookup_join(basket_items, wide_baskets, ["basket"], "left_semi"),
                max_width,
            )
        if not merged and max_weight == 1:
            self._list_plain_items(basket_items)

    def pairs(self, at_least: int) -> DataFrame:
        """Return (`item`, `other`) pairs, in both directions, whose basket count `together` is `at_least` or more."""
        frequent_pairs = _symmetrize_pairs(
            self._links().filter(F.col("together") >= at_least)
        )
        if self._wide is not None:
            frequent_pairs = self._with_wide_pairs(
                frequent_pairs, self._wide.pairs(at_least), self._classes
            )
        return frequent_pairs.select("item", "other", "together")

    def best_partners(self, places: int, at_least: int = 1) -> DataFrame:
        """Return the top `places` pairs for each item, ranked by `together` descending and then by `other`."""
        order_by = [F.desc("together"), "other"]
        top_pairs = top_per_group(
            _symmetrize_pairs(self._links().filter(F.col("together") >= at_least)),
            ["item"],
            order_by,
            places,
        )
        if self._wide is not None:
            # A partner seen only in wide baskets can rank only if it is a top item of a top-ranked class.
            top_items = top_per_group(self._classes, ["class"], ["item"], places)
            candidates = self._with_wide_pairs(
                top_pairs, self._wide.best_partners(places, at_least), top_items
            )
            top_pairs = top_per_group(candidates, ["item"], order_by, places)
        return top_pairs.select("item", "other", "together")

    def reach(self) -> DataFrame:
        """Return the total weight of each item's distinct partners."""
        partial_sums = _symmetrize_pairs(
            self._hub_links().filter(F.col("in_wide") == 0),
            reach=("other_weight", "weight"),
        )
        if self._lists is not None:
            partial_sums = union_all([partial_sums, self._plain_reach()])
        if self._wide is not None:
            partial_sums = union_all(
                [
                    partial_sums,
                    lookup_join(
                        self._classes,
                        self._wide.reach().toDF("class", "reach"),
                        ["class"],
                    ),
                ]
            )
        return partial_sums.groupBy("item").agg(F.sum("reach").alias("reach"))

    def _merge(self, basket_items: DataFrame, max_width: int) -> None:
        """Merge items with identical wide baskets into classes, labelled by their smallest item, and recurse."""
        items = materialize(
            basket_items.groupBy("item", "weight").agg(
                fingerprint("basket").alias("baskets")
            )
        )
        classes = items.groupBy("baskets").agg(
            F.min("item").alias("class"), F.sum("weight").alias("class_weight")
        )
        self._classes = materialize(
            lookup_join(items, classes, ["baskets"]).select(
                "item", "class", "class_weight"
            )
        )
        representatives = self._classes.filter(F.col("item") == F.col("class")).select(
            "item", F.col("class_weight").alias("weight")
        )
        self._wide = Cooccurrence(
            materialize(
                lookup_join(basket_items.drop("weight"), representatives, ["item"])
            ),
            max_width,
            merged=True,
        )

    def _list_plain_items(self, basket_items: DataFrame) -> None:
        """Collect each narrow basket into `plain` and `hubs` arrays, leaving only the hubs for pair generation."""
        hubs = (
            basket_items.groupBy("item")
            .count()
            .filter(F.col("count") > HUB_BASKETS)
            .select("item")
        )
        if self._wide is not None:
            hubs = hubs.union(self._classes.select("item")).distinct()
        flagged = lookup_join(
            self._narrow,
            materialize(hubs.withColumn("hub", F.lit(True))),
            ["item"],
            "left",
        )
        conditions = {"plain": F.isnull("hub"), "hubs": F.col("hub")}
        item_lists = [
            F.sort_array(F.collect_list(F.when(cond, F.col("item")))).alias(name)
            for name, cond in conditions.items()
        ]
        baskets = (
            flagged.groupBy("basket")
            .agg(*item_lists)
            .drop("basket")
            .filter(F.size("plain") > 0)
        )
        self._lists = repartition_for_explode(
            count_copies(baskets), *conditions
        ).select("*", F.posexplode("plain").alias("at", "item"))
        self._narrow = flagged.filter("hub").drop("hub")

    def _plain_links(self) -> DataFrame:
        """Count each unordered pair that has a plain `item`. These pairs never occur in wide baskets."""
        later_items = F.concat(
            F.slice("plain", F.col("at") + 1, F.size("plain")), "hubs"
        ).alias("later")
        num_partitions = math.ceil(self._partners / 2 / PAIRS_PER_TASK)
        item_lists = repartition_for_explode(
            self._lists.select("item", "copies", later_items),
            "item",
            at_least=num_partitions,
        )
        pairs = item_lists.select("item", "copies", F.explode("later").alias("other"))
        return pairs.groupBy("item", "other").agg(F.sum("copies").alias("together"))

    def _plain_reach(self) -> DataFrame:
        """Return the `reach` of each plain `item`, plus a row with a reach of 1 for each hub it co-occurs with."""
        num_partitions = math.ceil(self._partners / PARTNERS_PER_TASK)
        item_lists = repartition_for_explode(
            self._lists.select("item", "plain", "hubs"), "item", at_least=num_partitions
        )
        plain, hubs = (
            F.array_distinct(F.flatten(F.collect_list(name)))
            for name in ("plain", "hubs")
        )
        counts = item_lists.groupBy("item").agg(
            (F.size(plain) + F.size(hubs)).alias("reach"), hubs.alias("hubs")
        )
        exploded = counts.select(
            "reach", F.posexplode(F.concat(F.array("item"), "hubs")).alias("at", "item")
        )
        return exploded.select(
            "item", F.when(F.col("at") == 0, F.col("reach")).otherwise(1).alias("reach")
        )

    @cached_property
    def _narrow_pairs(self) -> DataFrame:
        """The number of narrow baskets shared by each pair with `item` <= `other`, excluding plain items.

        Baskets are split into blocks of bounded size. Each block is paired with itself and with later blocks,
        so every pair is generated once. Identical blocks from different baskets are deduplicated first.
        """
        block = F.pmod(F.xxhash64("item"), F.lit(self._blocks)).alias("block")
        contents = F.sort_array(F.collect_list(F.struct("item", "weight")))
        blocks = self._narrow.groupBy("basket", block).agg(
            contents["item"].alias("items"), contents["weight"].alias("weights")
        )
        diagonal_blocks = count_copies(blocks.select("items", "weights")).withColumns(
            {"other_items": F.col("items"), "other_weights": F.col("weights")}
        )
        pairs = _generate_pairs(diagonal_blocks, first_other=F.col("at"))
        if self._blocks > 1:
            other_blocks = blocks.toDF(
                "basket", "other_block", "other_items", "other_weights"
            )
            block_pairs = (
                blocks.join(other_blocks, "basket")
                .filter("block < other_block")
                .drop("basket", "block", "other_block")
            )
            cross_pairs = _generate_pairs(
                count_copies(block_pairs), first_other=F.lit(0)
            )
            is_ordered = F.col("item") < F.col("other")
            swaps = {
                "item": "other",
                "other": "item",
                "weight": "other_weight",
                "other_weight": "weight",
            }
            ordered_cols = {
                name: F.when(is_ordered, F.col(name)).otherwise(F.col(swap))
                for name, swap in swaps.items()
            }
            pairs = pairs.union(cross_pairs.withColumns(ordered_cols))
        weights = [F.max(name).alias(name) for name in ("weight", "other_weight")]
        pair_counts = pairs.groupBy("item", "other").agg(
            *weights, F.sum("copies").alias("in_narrow")
        )
        return materialize(pair_counts) if self._merged else pair_counts

    def _links(self) -> DataFrame:
        """Return each unordered pair that shares a narrow basket, with its total basket count in `together`."""
        pairs = self._hub_links().select("item", "other", "together")
        return pairs if self._lists is None else pairs.union(self._plain_links())

    def _hub_links(self) -> DataFrame:
        """Return the narrow pairs with their wide-basket count (`in_wide`) and total count (`together`).

        A pair's wide count is the count for its classes, which recursively have a narrow and a wide count.
        """
        join_keys = ["_one", "_two"]
        left = F.col("_one")
        right = F.col("_two")
        ordered_keys = {
            "_one": F.when(left <= right, left).otherwise(right),
            "_two": F.when(left <= right, right).otherwise(left),
        }
        pairs = self._narrow_pairs.withColumns(
            {"_one": F.col("item"), "_two": F.col("other"), "in_wide": F.lit(0)}
        )
        level = self
        while level._wide is not None:
            for key in join_keys:
                classes = level._classes.select(F.col("item").alias(key), "class")
                pairs = (
                    lookup_join(pairs, classes, [key], "left")
                    .withColumn(key, F.col("class"))
                    .drop("class")
                )
            level = level._wide
            class_counts = level._narrow_pairs.select(
                "item", "other", "in_narrow"
            ).toDF(*join_keys, "_shared")
            pairs = lookup_join(
                pairs.withColumns(ordered_keys), class_counts, join_keys, "left"
            )
            pairs = pairs.withColumn(
                "in_wide", F.col("in_wide") + F.zeroifnull("_shared")
            ).drop("_shared")
        return pairs.withColumn("together", F.col("in_narrow") + F.col("in_wide")).drop(
            *join_keys
        )

    def _with_wide_pairs(
        self, item_pairs: DataFrame, class_pairs: DataFrame, partners: DataFrame
    ) -> DataFrame:
        """For each class pair, add the pairs of every item in the first class with the `partners` in the second.

        A pair already in `item_pairs` keeps its count, which includes its narrow baskets.
        """
        class_counts = class_pairs.toDF("class", "other_class", "together")
        class_partners = lookup_join(
            partners.select("item", "class").toDF("other", "other_class"),
            class_counts,
            ["other_class"],
        )
        all_pairs = union_all(
            [item_pairs, lookup_join(self._classes, class_partners, ["class"])]
        )
        return all_pairs.groupBy("item", "other").agg(
            F.max("together").alias("together")
        )


def _generate_pairs(block_pairs: DataFrame, first_other: Column) -> DataFrame:
    """Pair each element of `items`, indexed by `at`, with the `other_items` from index `first_other` onwards."""
    exploded = repartition_for_explode(block_pairs, "items", "other_items").select(
        "*", F.posexplode("items").alias("at", "item")
    )
    pairs = exploded.select("*", F.posexplode("other_items").alias("other_at", "other"))
    weights = F.get("weights", "at").alias("weight"), F.get(
        "other_weights", "other_at"
    ).alias("other_weight")
    return pairs.filter(F.col("other_at") >= first_other).select(
        "item", "other", *weights, "copies"
    )


def _symmetrize_pairs(pairs: DataFrame, **value_cols: tuple[str, str]) -> DataFrame:
    """Add the reverse of each pair except self-pairs. `value_cols` maps output names to (forward, reverse) columns."""
    item, other = F.col("item"), F.col("other")
    directions = [
        {"item": item, "other": other},
        {"item": F.when(item != other, other), "other": item},
    ]
    rows = [
        keys | {name: F.col(cols[i]) for name, cols in value_cols.items()}
        for i, keys in enumerate(directions)
    ]
    return pairs.select(explode_rows(rows), "together").dropna(subset="item")
