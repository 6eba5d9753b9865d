"""Market basket analysis. A basket is the set of merchandise products on one invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.primitives.cooccurrence import MAX_BASKET_SIZE, Cooccurrence
from tillbook.primitives.grouping import (
    count_copies,
    lookup_join,
    repartition_for_explode,
    top_per_group,
    union_all,
)
from tillbook.primitives.scratch import materialize


def build_basket_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the (`basket`, `item`, `weight`) rows that `Cooccurrence` and this module's functions expect."""
    distinct_items = items.select("invoice_no", "stock_code").distinct()
    basket_items = filter_merchandise_lines(
        distinct_items, products
    ).withColumnsRenamed({"invoice_no": "basket", "stock_code": "item"})
    return materialize(basket_items).withColumn("weight", F.lit(1))


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequently_bought_together(
    basket_items: DataFrame,
    top_k: int = 5,
    min_baskets: int = 2,
    max_width: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Return each product's `top_k` most frequently co-purchased products, with confidence and lift."""
    # Only frequent items can form a frequent pair. Pair them by numeric IDs that preserve stock code order.
    frequent_items = (
        _count_baskets_per_item(basket_items)
        .filter(F.col("baskets") >= min_baskets)
        .orderBy("item")
    )
    item_ids = materialize(
        frequent_items.withColumn("number", F.monotonically_increasing_id())
    )
    encoded_items = lookup_join(basket_items, item_ids, ["item"]).select(
        "basket", F.col("number").alias("item"), "weight"
    )
    with_self_pairs = Cooccurrence(encoded_items, max_width).best_partners(
        top_k + 1, min_baskets
    )
    pairs = with_self_pairs.filter(F.col("item") != F.col("other"))
    confidence = F.col("together") / F.col("baskets")
    lift = (
        confidence
        * basket_items.agg(F.count_distinct("basket")).scalar()
        / F.col("other_baskets")
    )
    return (
        top_per_group(pairs, ["item"], [F.desc("together"), "other"], top_k)
        .join(item_ids.toDF("stock_code", "baskets", "item"), "item")
        .join(item_ids.toDF("other_code", "other_baskets", "other"), "other")
        .select(
            "stock_code",
            "place",
            "other_code",
            "together",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 10,
    one_in_n: int = 1_000,
    max_width: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` products in at least `min_baskets` baskets, with support >= 1 / `one_in_n`.

    Itemsets are extended one product at a time, and only by products that form a frequent pair with
    every existing member. Spark's FP-growth has no itemset size limit, so a few identical large orders
    would make it enumerate all their subsets.

    Regardless of data volume, the number of frequent products is at most `one_in_n` times the mean
    basket size. That bounds the size of every array below.
    """
    (basket_count,) = basket_items.agg(F.count_distinct("basket")).first()
    min_support_count = max(min_baskets, -(-basket_count // one_in_n))
    item_counts = materialize(
        _count_baskets_per_item(basket_items).filter(
            F.col("baskets") >= min_support_count
        )
    )
    basket_items = materialize(
        lookup_join(basket_items, item_counts, ["item"], "left_semi")
    )

    # Extend itemsets in ascending order of item frequency, so best sellers have very few successors.
    pairs = materialize(
        Cooccurrence(basket_items, max_width)
        .pairs(min_support_count)
        .join(item_counts, "item")
        .join(item_counts.toDF("other", "other_baskets"), "other")
        .filter(F.struct("baskets", "item") < F.struct("other_baskets", "other"))
        .select(
            F.array("item").alias("codes"),
            F.col("other").alias("next"),
            F.col("together").alias("baskets"),
        )
    )
    successors = _collect_itemset_extensions(pairs).select(
        F.col("codes")[0].alias("next"), F.col("extensions").alias("followers")
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        """Extend `codes` by each product in `rest`, keeping only that product's successors in `rest`.

        Rows are repartitioned on every call, so the itemsets of one large basket are spread over many tasks.
        """
        exploded = repartition_for_explode(occurrences, "codes", "rest").withColumn(
            "next", F.explode("rest")
        )
        return lookup_join(exploded, successors, ["next"]).select(
            F.array_append("codes", F.col("next")).alias("codes"),
            F.array_intersect("rest", "followers").alias("rest"),
            "copies",
        )

    paired_items = pairs.select(
        F.explode(F.array_append("codes", F.col("next"))).alias("item")
    ).distinct()
    baskets = lookup_join(basket_items, paired_items, ["item"], "left_semi").groupBy(
        "basket"
    )
    basket_contents = baskets.agg(F.sort_array(F.collect_list("item")).alias("rest"))
    occurrences = extend_itemsets(
        count_copies(basket_contents.select("rest")).withColumn(
            "codes", F.slice("rest", 1, 0)
        )
    )
    levels = [pairs]
    for size in range(3, max_size + 1):
        occurrences = materialize(
            extend_itemsets(occurrences).filter(F.size("rest") > 0)
        )
        candidates = occurrences.withColumn("next", F.explode("rest")).groupBy(
            "codes", "next"
        )
        levels.append(
            materialize(
                candidates.agg(F.sum("copies").alias("baskets")).filter(
                    F.col("baskets") >= min_support_count
                )
            )
        )
        if size < max_size:
            extendable = lookup_join(
                occurrences, _collect_itemset_extensions(levels[-1]), ["codes"]
            )
            occurrences = extendable.withColumn(
                "rest", F.array_intersect("rest", "extensions")
            ).drop("extensions")

    codes = F.sort_array(F.array_append("codes", F.col("next")))
    return union_all(levels).select(
        *[F.get(codes, index).alias(f"code_{index + 1}") for index in range(max_size)],
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _collect_itemset_extensions(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("codes").agg(F.collect_list("next").alias("extensions"))
