"""Recommend products a customer has not bought yet, based on co-occurrence with their past purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.operators.orders import join_invoice_headers
from tillbook.primitives.cooccurrence import Cooccurrence
from tillbook.primitives.grouping import (
    expand_copies,
    lookup_join,
    top_per_group,
    union_all,
)
from tillbook.primitives.ordered import Ordering, running_count
from tillbook.primitives.scratch import materialize

# Added to a product's basket count to shrink confidence estimates that rest on very few baskets.
SHRINKAGE_BASKETS = 5


def recommend(
    invoices: DataFrame,
    items: DataFrame,
    products: DataFrame,
    places: int = 10,
    best_sellers: int = 20,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Return the top `places` products per known customer, excluding best sellers and their past purchases.

    This is an item-to-item nearest-neighbour model. Each purchased product scores its neighbours by
    confidence, the probability of finding them in the same basket. A neighbour is any product that
    co-occurs more than once and reaches `min_confidence`, so a product's neighbour count is bounded by
    its mean basket size divided by that threshold. All other candidates score zero and rank by
    popularity, so each customer gets a full list as long as there are enough candidates.
    """
    lines = join_invoice_headers(
        invoices.dropna(subset="customer_id"),
        items.select("invoice_no", "stock_code").distinct(),
    )
    lines = materialize(
        filter_merchandise_lines(lines, products).select(
            "invoice_no", "customer_id", "stock_code"
        )
    )
    purchases = materialize(
        lines.groupBy("customer_id", "stock_code").agg(F.count("*").alias("baskets"))
    )
    product_stats = purchases.groupBy("stock_code").agg(
        F.count("*").alias("buyers"), F.sum("baskets").alias("all_baskets")
    )
    by_popularity = Ordering([], [F.desc("buyers"), "stock_code"]).scan(
        product_stats, rank=running_count()
    )
    # Use each product's popularity rank among the candidates as its item ID and as the tiebreaker.
    catalog = materialize(
        by_popularity.withColumn("item", F.col("rank") - best_sellers).filter(
            F.col("item") > 0
        )
    )
    item_ids = catalog.select("stock_code", "item")
    purchased_items = lookup_join(purchases, item_ids, ["stock_code"], "left")

    basket_items = lookup_join(lines, item_ids, ["stock_code"]).select(
        F.col("invoice_no").alias("basket"), "item"
    )
    pairs = Cooccurrence(basket_items.withColumn("weight", F.lit(1))).pairs(at_least=2)
    confidence = (F.col("together") - 0.5) / (F.col("all_baskets") + SHRINKAGE_BASKETS)
    neighbours = lookup_join(
        pairs, catalog.select("item", "all_baskets"), ["item"]
    ).filter(confidence >= min_confidence)
    # Scores are integers, so their sums and the ranking do not depend on row order.
    score = F.round(1e6 * F.sqrt("baskets") * confidence).cast("long")
    scores = lookup_join(purchased_items, neighbours, ["item"]).select(
        "customer_id", F.col("other").alias("item"), score.alias("votes")
    )
    # Taking this many of the most popular candidates guarantees `places` that the customer has not bought.
    fallback_counts = purchased_items.groupBy("customer_id").agg(
        (F.count("item") + places).alias("copies")
    )
    fallback_items = expand_copies(fallback_counts).withColumnRenamed("copy_no", "item")
    candidates = (
        union_all(
            [
                scores,
                fallback_items,
                purchased_items.select("customer_id", "item", "baskets").dropna(),
            ]
        )
        .groupBy("customer_id", "item")
        .agg(
            F.zeroifnull(F.sum("votes")).alias("votes"),
            F.count("baskets").alias("owned"),
        )
        .filter(F.col("owned") == 0)
    )
    top_candidates = top_per_group(
        candidates, ["customer_id"], [F.desc("votes"), "item"], places
    )
    return lookup_join(top_candidates, item_ids, ["item"]).select(
        "customer_id", "place", "stock_code"
    )
