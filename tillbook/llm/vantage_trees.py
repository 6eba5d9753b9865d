"""Similarity self-join of 64-bit fingerprints using vantage-point trees (Yianilos, SODA 1993).

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle inequality,
two fingerprints that are r bits apart differ by at most r in that distance. Extending the inner branch r past
the boundary therefore keeps every close pair together in a branch, so no cross-branch comparison is needed.

The overlap grows with r at every level. To limit it, the search uses several trees, each measuring distance
on a separate slice of the bits: a pair that is 3 bits apart is at most 1 bit apart in one of the two halves.

The upper levels are Spark expressions whose leaves are the shards. Their vantage points are pseudo-random,
so the median distance is half the bit width and nothing needs to be fitted or collected. Shards skewed by a
dense cluster are split again, using their own members as vantage points. Each task then builds the subtree
for its shard and compares full fingerprints in the leaves. The search is exact: no pair is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import union_sets
from tillbook.llm.tasks import map_groups
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize
from tillbook.session import get_shuffle_partitions

BITS = 64
LEAF_SIZE = 192
MIN_SHARD_SIZE = 1_024
COMPARISONS_PER_BLOCK = 1 << 20
# Skip splits that leave more than this fraction in one branch. Only small-diameter sets have no better split.
MAX_BRANCH_FRACTION = 0.9

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Pairs within Hamming distance `max_distance` are close; other fields only affect performance."""

    max_distance: int = 3
    trees: int = 2
    shard_size: int = 250_000

    def __post_init__(self):
        if (
            self.max_distance < 0
            or self.trees not in (1, 2, 4, 8)
            or self.shard_size < 2
        ):
            raise ValueError(
                "the distance must not be negative, the trees 1, 2, 4 or 8, and a shard 2 or more"
            )

    @property
    def reach(self) -> int:
        """Per-tree search radius. Every close pair is within this distance in at least one tree."""
        return self.max_distance // self.trees


def find_close_pairs(
    fingerprints: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each close pair of distinct `bits` values once, with `source` < `target`."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        bits = np.unique(shard["bits"])
        index_pairs = [
            np.zeros((2, 0), np.int64),
            *_search_shard(bits, shard["mask"][0].as_py(), config),
        ]
        return pa.table(
            list(bits[np.concatenate(index_pairs, axis=1)]), ["source", "target"]
        )

    return map_groups(
        assign_shards(fingerprints, config),
        ["mask", "node"],
        find_shard_pairs,
        "source long, target long",
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return a spanning forest per shard over distinct `bits`, preserving the connected components of the close pairs."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        bits = np.unique(shard["bits"])
        roots = np.arange(len(bits))
        buffered_pairs = []
        num_buffered = 0
        for pairs in _search_shard(bits, shard["mask"][0].as_py(), config):
            buffered_pairs.append(pairs)
            if (num_buffered := num_buffered + len(pairs[0])) > len(bits):
                union_sets(roots, *np.concatenate(buffered_pairs, axis=1))
                buffered_pairs, num_buffered = [], 0
        if buffered_pairs:
            union_sets(roots, *np.concatenate(buffered_pairs, axis=1))
        has_parent = roots != np.arange(len(bits))
        return pa.table({"source": bits[roots[has_parent]], "target": bits[has_parent]})

    return map_groups(
        assign_shards(fingerprints, config),
        ["mask", "node"],
        find_shard_edges,
        "source long, target long",
    )


def assign_shards(fingerprints: DataFrame, config: SearchConfig) -> DataFrame:
    """Replicate each fingerprint to its shards, which are keyed by the tree's bit `mask` and the `node` id."""
    width = BITS // config.trees
    masks = [
        F.shiftleft(F.lit(-1 if width == BITS else 2**width - 1).cast("long"), shift)
        for shift in range(0, BITS, width)
    ]
    points = fingerprints.select("bits", F.explode(F.array(*masks)).alias("mask"))
    points = points.withColumn("node", F.xxhash64("mask"))
    boundary = (width - config.reach) // 2
    for _ in range(
        _estimate_tree_depth(
            fingerprints, width, boundary + config.reach, config.shard_size
        )
    ):
        # The node id is a hash, so it also serves as a pseudo-random vantage point.
        points = _assign_branches(
            points,
            F.expr("bit_count((bits ^ node) & mask)"),
            F.lit(boundary),
            config.reach,
        )

    leaf_dfs = []
    while not (splits := _find_oversized_node_splits(points, config)).isEmpty():
        with_splits = materialize(lookup_join(points, splits, ["node"], "left"))
        leaf_dfs.append(
            with_splits.filter(F.col("vantage").isNull()).select(*points.columns)
        )
        points_to_split = with_splits.filter(F.col("vantage").isNotNull())
        points = _assign_branches(
            points_to_split,
            F.expr("bit_count(bits ^ vantage)"),
            F.col("boundary"),
            config.max_distance,
        )
    return union_all([*leaf_dfs, points])


def _estimate_tree_depth(
    fingerprints: DataFrame, width: int, inner_radius: int, shard_size: int
) -> int:
    """Estimate the depth at which random fingerprints fill half a shard, or less if needed to give each task a shard."""
    count = fingerprints.count()
    target_size = min(
        shard_size / 2,
        max(MIN_SHARD_SIZE, count / get_shuffle_partitions(fingerprints.sparkSession)),
    )
    branch_fraction = (
        sum(math.comb(width, distance) for distance in range(inner_radius + 1))
        / 2**width
    )
    return (
        math.ceil(math.log(target_size / count, branch_fraction))
        if count > target_size and branch_fraction <= MAX_BRANCH_FRACTION
        else 0
    )


def _assign_branches(
    points: DataFrame, distance: Column, boundary: Column, radius: int
) -> DataFrame:
    """Assign each point to the inner branch (0), the outer (1), or both if it is at most `radius` past the boundary."""
    branches = F.sequence(
        (distance > boundary + radius).cast("int"), (distance > boundary).cast("int")
    )
    exploded = points.withColumn("branch", F.explode(branches))
    return exploded.select("bits", "mask", F.xxhash64("node", "branch").alias("node"))


def _find_oversized_node_splits(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Pick a member as `vantage` and the most balanced `boundary` for each oversized `node` that can be split."""
    sampled_member = F.min_by("bits", F.xxhash64("bits", "node"))
    node_sizes = points.groupBy("node").agg(
        F.count("*").alias("size"), sampled_member.alias("vantage")
    )
    oversized_nodes = node_sizes.filter(F.col("size") > config.shard_size)
    if oversized_nodes.isEmpty():
        return oversized_nodes.limit(0)
    members = lookup_join(points, materialize(oversized_nodes), ["node"])
    distance_counts = members.groupBy(
        "node", "size", "vantage", F.expr("bit_count(bits ^ vantage)").alias("boundary")
    ).count()
    distance_window = Window.partitionBy("node").orderBy("boundary")
    inner_size = F.sum("count").over(
        distance_window.rangeBetween(Window.unboundedPreceding, config.max_distance)
    )
    outer_size = F.col("size") - F.sum("count").over(distance_window)
    candidates = distance_counts.withColumn(
        "larger", F.greatest(inner_size, outer_size)
    ).filter(f"larger <= {MAX_BRANCH_FRACTION} * size")
    best_boundary = F.min(F.struct("larger", "boundary"))["boundary"]
    return materialize(
        candidates.groupBy("node", "vantage").agg(best_boundary.alias("boundary"))
    )


def _search_shard(bits: np.ndarray, mask: int, config: SearchConfig) -> Iterator[Pairs]:
    """Yield indices of close pairs, including all those within `config.reach` on the bits selected by `mask`."""
    bits = bits.view(np.uint64)
    metrics = (np.uint64(mask % 2**BITS), config.reach), (
        np.uint64(2**BITS - 1),
        config.max_distance,
    )
    rng = np.random.default_rng(0)
    stack = [np.arange(len(bits))]
    while stack:
        members = stack.pop()
        if len(members) > LEAF_SIZE and (
            branches := _split_by_vantage_point(bits[members], metrics, rng)
        ):
            stack += [members[branch] for branch in branches]
        else:
            yield from (
                (members[left], members[right])
                for left, right in _compare_all_pairs(
                    bits[members], config.max_distance
                )
            )


def _split_by_vantage_point(
    bits: np.ndarray, metrics: tuple, rng: np.random.Generator
) -> Pairs | None:
    """Return inner and outer branch masks for the first sampled vantage point that reduces comparisons, or None."""
    for mask, radius in metrics * 3:
        distances = np.bitwise_count((bits ^ rng.choice(bits)) & mask)
        cdf = np.cumsum(np.bincount(distances, minlength=BITS + 1 + radius)) / len(bits)
        cost = cdf[radius:] ** 2 + (1 - cdf[: BITS + 1]) ** 2
        if cost[boundary := int(cost.argmin())] < 0.95:
            return distances <= min(boundary + radius, BITS), distances > boundary
    return None


def _compare_all_pairs(bits: np.ndarray, max_distance: int) -> Iterator[Pairs]:
    block_size = max(1, COMPARISONS_PER_BLOCK // max(1, len(bits)))
    for start in range(0, len(bits), block_size):
        left, right = np.nonzero(
            np.bitwise_count(bits[start : start + block_size, None] ^ bits[start:])
            <= max_distance
        )
        if (upper_triangle := right > left).any():
            yield left[upper_triangle] + start, right[upper_triangle] + start
