"""Temperature sampling: compute source weights from token counts and sample documents to match them.

A source's weight is its share of the tokens raised to an exponent, then normalized: 1 keeps the natural
distribution and 0 makes it uniform. The exponent is found by bisection, until the weights reach a target
entropy or the smallest source reaches the repetition limit.

Each source is then sampled up to its token budget. Its documents are hash-partitioned into blocks, every
epoch reads the blocks in a new pseudo-random order, and sampling stops when the budget is exhausted. Sample
counts for documents of the same source therefore differ by at most one. Only built-in functions are used,
no per-source table is collected to the driver, and no task sorts a whole source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import WORD, document_key, text_or_empty
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import Ordering, running_sum
from tillbook.primitives.scratch import materialize

ADDED_COLUMNS = ("n_tokens", "epoch", "position", "progress", "weight", "exponent")
BISECTION_PASSES = 4
HALVINGS_PER_PASS = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for temperature sampling.

    `target_entropy` is in bits. If unset, `evenness` interpolates the target between the natural and uniform
    entropies. `max_repeats` caps the number of epochs per source and takes precedence over the target.
    `budget` is the number of tokens to sample and defaults to the input's total token count.
    """

    target_entropy: float | None = None
    evenness: float = 0.75
    max_repeats: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.evenness <= 1
            or self.max_repeats <= 0
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "evenness must be from 0 to 1, and repeats, blocks and budget positive"
            )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Sample documents to match the weight of each `source`, with one row for each time a document is sampled.

    Returns the input columns plus the following, overwriting any of the same name: `n_tokens`, `epoch`
    (0-based), `position` (tokens sampled from the source before this row), `progress` (`position` as a fraction
    of the source's budget; sort by it to interleave sources), and the source's `weight` and `exponent`. A document
    is included if it starts within the budget, so a source exceeds its budget by less than one document.

    `n_tokens` gives each document's token count and defaults to its word count plus an end token. A null or
    empty document counts as one token. A null `source` is treated as its own source, and duplicate rows are
    separate documents. Documents are never truncated, and empty input yields an empty result.
    """
    sampled = _sample_documents(docs, config, n_tokens)
    return sampled.withColumn("row", F.col("row").dropFields(*ADDED_COLUMNS)).select(
        "row.*", *ADDED_COLUMNS
    )


def resample_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return the same sample as `mix_sources`, with only the original input columns."""
    return _sample_documents(docs, config, n_tokens).select("row.*")


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        n_tokens = F.regexp_count(text_or_empty(), F.lit(WORD)) + 1
    rows = docs.select(
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(config.seed), document_key()).alias("draw"),
        F.greatest(n_tokens.cast("long"), F.lit(1)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(rows.drop("row"))
    totals = doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("tokens"))
    plan = materialize(add_temperature_weights(totals, config))

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_counts = plan.select(
            "origin", F.ceil(F.col("tokens") / config.block_tokens).alias("blocks")
        )
        return lookup_join(df, block_counts, ["origin"]).withColumn(
            "block", F.pmod("draw", "blocks")
        )

    window = (
        Window.partitionBy("origin", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = assign_blocks(rows).withColumn(
        "within_block", F.zeroifnull(F.sum("n_tokens").over(window))
    )
    scheduled = with_offsets.join(
        _build_block_schedule(assign_blocks(doc_sizes), plan, config.seed),
        ["origin", "block"],
    )
    position = F.col("block_start") + F.col("within_block")
    sampled = scheduled.filter(position < F.col("budget"))
    return sampled.withColumns(
        {"position": position, "progress": position / F.col("budget")}
    )


def add_temperature_weights(
    totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to a DataFrame with one row per source and a positive `tokens` count.

    If the target is unreachable, the exponent is clamped to 0 or 1. Raises ValueError if even the natural
    distribution cannot fill the budget within the repetition limit.
    """
    totals = materialize(totals)
    tokens = F.col("tokens")
    aggregates = (
        F.count("*"),
        F.sum(tokens),
        F.min(tokens),
        _entropy(tokens.cast("double")),
    )
    n_sources, total_tokens, min_tokens, natural_entropy = totals.agg(
        *aggregates
    ).first()
    if not n_sources:
        return totals.withColumns(
            {"exponent": F.lit(1.0), "weight": F.lit(1.0), "budget": tokens}
        )
    budget = total_tokens if config.budget is None else config.budget
    if budget > config.max_repeats * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {config.max_repeats} repeats"
        )
    target = config.target_entropy
    if target is None:
        target = natural_entropy + config.evenness * (
            math.log2(n_sources) - natural_entropy
        )

    # Entropy and repeats both decrease as the exponent increases. Each pass batches several bisection steps
    # by evaluating every exponent they could reach.
    low, high, mass = 0.0, 1.0, float(total_tokens)
    for _ in range(BISECTION_PASSES):
        step = (high - low) / 2**HALVINGS_PER_PASS
        points = F.explode(F.sequence(F.lit(0), F.lit(2**HALVINGS_PER_PASS - 1)))
        grid = totals.select(tokens, points.alias("point")).withColumn(
            "exponent", low + F.col("point") * step
        )
        tempered = F.pow(tokens, "exponent")
        mixtures = grid.groupBy("exponent").agg(
            F.sum(tempered).alias("mass"), _entropy(tempered).alias("entropy")
        )
        repeats = (
            F.pow(F.lit(min_tokens), F.col("exponent") - 1) * budget / F.col("mass")
        )
        feasible = mixtures.filter(
            (F.col("entropy") <= target + 1e-12) & (repeats <= config.max_repeats)
        )
        high, mass = feasible.select("exponent", "mass").orderBy(
            "exponent"
        ).first() or (high, mass)
        low = max(low, high - step)

    weight = F.round(F.pow(tokens, high) / mass, 14)
    source_budget = F.least(
        F.round(weight * budget),
        F.floor(tokens * min(config.max_repeats, float(budget))),
    )
    return totals.withColumns(
        {
            "exponent": F.lit(high),
            "weight": weight,
            "budget": source_budget.cast("long"),
        }
    )


def _entropy(mass: Column) -> Column:
    """Return an aggregate expression for the entropy, in bits, of `mass` normalized across rows."""
    return F.log2(F.sum(mass)) - F.sum(mass * F.log2(mass)) / F.sum(mass)


def _build_block_schedule(
    doc_sizes: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return each (block, epoch) pair that starts within its source's budget, with its starting token offset."""
    blocks = doc_sizes.groupBy("origin", "block").agg(
        F.sum("n_tokens").alias("block_size")
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("cast((budget - 1) div tokens AS int)"))
    )
    block_epochs = lookup_join(
        blocks, plan.filter(F.col("budget") > 0), ["origin"]
    ).withColumn("epoch", epochs)
    permuted = block_epochs.withColumn(
        "turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block")
    )
    ordering = Ordering(["origin"], ["epoch", "turn", "block"])
    with_offsets = ordering.scan(
        permuted, inclusive=False, block_start=running_sum("block_size")
    )
    within_budget = with_offsets.filter(F.col("block_start") < F.col("budget"))
    return within_budget.select(
        "origin", "block", "epoch", "block_start", "budget", "weight", "exponent"
    )
