"""PageRank on the product co-occurrence graph, with edges weighted by the number of shared baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.primitives.basket_sums import BasketSums
from tillbook.primitives.cooccurrence import MAX_BASKET_SIZE, Cooccurrence
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import Ordering, running_count
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently

MAX_ITERATIONS = 200


def compute_pagerank(
    basket_items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_basket_size: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Compute the degree (`partners`) and PageRank `score` of each product with at least one edge.

    `basket_items` comes from `build_basket_items`. Each score is within the relative `tolerance` of
    its exact value, and the scores sum to 1.
    """
    nodes, indexed_items = _index_items(basket_items)

    def compute_scores() -> DataFrame:
        with BasketSums(indexed_items.dropna(subset="basket")) as basket_sums:
            return _solve_pagerank(
                nodes.drop("stock_code"), basket_sums, damping, tolerance
            )

    scores, reach = run_concurrently(
        basket_items.sparkSession,
        [
            compute_scores,
            lambda: materialize(Cooccurrence(indexed_items, max_basket_size).reach()),
        ],
    )
    degree = (F.col("reach") - 1).alias("partners")
    return (
        scores.join(reach, "item")
        .join(nodes, "item")
        .select("stock_code", degree, "score")
    )


def _solve_pagerank(
    nodes: DataFrame, basket_sums: BasketSums, damping: float, tolerance: float
) -> DataFrame:
    """Solve for the scores with the conjugate gradient variant of Chronopoulos and Gear (1989).

    With W the weighted adjacency matrix and D the weighted degree matrix, the scores are D x where
    (D - damping W) x = (1 - damping) / n. The system is symmetric, so it can be solved in far fewer
    steps than power iteration needs. Its inverse is non-negative, so a residual within the tolerance
    relative to the right-hand side puts every score within the tolerance too.
    """
    strength = F.col("strength")
    residual = F.col("residual")
    nodes = materialize(
        _with_neighbour_sums(nodes, basket_sums, F.lit(1.0)).withColumnRenamed(
            "linked", "strength"
        )
    )
    node_count, total_strength = nodes.agg(
        F.count_if(strength > 0), F.sum(strength)
    ).first()
    if node_count == 0:
        return nodes.select("item", strength.alias("score"))

    # Initialize scores in proportion to strength so that they sum to 1 at every iteration.
    teleport = (1 - damping) / node_count
    state = nodes.withColumns(
        {
            "x": F.lit(1 / total_strength),
            "residual": F.when(
                strength > 0, teleport - (1 - damping) * strength / total_strength
            ).otherwise(0.0),
            "direction": F.lit(0.0),
            "direction_image": F.lit(0.0),
        }
    )
    # Isolated nodes keep a residual of 0.
    preconditioned = residual / F.greatest(strength, F.lit(1.0))
    matvec = (residual - damping * F.col("linked")).alias("image")
    gamma = alpha = None
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            _with_neighbour_sums(state, basket_sums, preconditioned).select(
                *state.columns, matvec
            )
        )
        max_residual, new_gamma, delta = state.agg(
            F.max(F.abs(residual)),
            F.sum(preconditioned * residual),
            F.sum(preconditioned * F.col("image")),
        ).first()
        if max_residual <= tolerance * teleport:
            return state.filter(strength > 0).select(
                "item", (strength * F.col("x")).alias("score")
            )
        beta = new_gamma / gamma if gamma else 0.0
        gamma = new_gamma
        alpha = new_gamma / (delta - (beta * new_gamma / alpha if alpha else 0.0))
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("direction_image")
        state = state.select(
            *nodes.columns,
            (F.col("x") + alpha * direction).alias("x"),
            (residual - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
    raise TillbookError(
        f"the scores did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} steps"
    )


def _index_items(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (`stock_code`, zero-based `item` index, `baskets` count) and the indexed basket items."""
    codes = materialize(
        basket_items.groupBy(F.col("item").alias("stock_code")).agg(
            F.count("basket").alias("baskets")
        )
    )
    item_index = F.col("item").cast("int" if codes.count() < 2**31 else "long")
    indexed_codes = Ordering([], ["stock_code"]).scan(
        codes, inclusive=False, item=running_count()
    )
    nodes = materialize(indexed_codes.withColumn("item", item_index))
    indexed_items = lookup_join(
        basket_items.withColumnRenamed("item", "stock_code"), nodes, ["stock_code"]
    )
    return nodes, materialize(indexed_items.select("basket", "item", "weight"))


def _with_neighbour_sums(
    state: DataFrame, basket_sums: BasketSums, value: Column
) -> DataFrame:
    """Add `linked`, the matrix-vector product of the adjacency matrix W and `value`.

    W is never materialized. Values are summed per basket and then per product, minus the product's
    own contribution, so the cost scales with the number of lines rather than product pairs.
    """
    item_sums = basket_sums.around(state.select("item", value.alias("value")))
    neighbour_sum = F.zeroifnull("around") - F.col("baskets") * value
    return state.join(item_sums.hint("merge"), "item", "left").select(
        *state.columns, neighbour_sum.alias("linked")
    )
