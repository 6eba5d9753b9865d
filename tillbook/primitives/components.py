"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rows import explode_rows
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize


def _neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.col("source"), F.col("target")
    representative = F.least(
        *[
            F.struct(node_priority(node, seed).alias("turn"), node.alias("name"))
            for node in endpoints
        ]
    )
    return edges.select(
        explode_rows(
            {"node": node, "name": representative["name"]} for node in endpoints
        )
    )


def node_priority(node: Column | str, seed: int) -> Column:
    """Return the node's pseudo-random sort key for the iteration with this seed."""
    return F.xxhash64(F.lit(seed), node)


def connected_components(
    edges: DataFrame,
    propose_labels: Callable[[DataFrame, int], DataFrame] = _neighbour_labels,
) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`source`, `target`) to another node.

    A component is labelled with the ID of one of its nodes. In each iteration, every node takes the
    label of whichever of itself and its neighbours sorts first in a new pseudo-random order, and nodes
    with the same label are contracted. This removes a constant fraction of the nodes each time, so even
    a long chain converges in O(log n) iterations, and no task ever collects a node's adjacency list.

    `propose_labels` maps an iteration's edges and seed to candidate labels, as rows of `node` and `name`.
    It may propose any connected node, not just direct neighbours, to reduce the number of iterations.
    """
    edges = _simplify_edges(edges)
    label_mappings = []
    while not edges.isEmpty():
        seed = len(label_mappings)
        labels = materialize(
            _select_component_labels(propose_labels(edges, seed), seed)
        )
        label_mappings.append(labels)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "source", labels), "target", labels)
        )

    if not label_mappings:
        return edges.toDF("node", "component")
    components = label_mappings.pop()
    while label_mappings:
        components = _relabel_nodes(label_mappings.pop(), "component", components)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return materialize(
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _select_component_labels(candidates: DataFrame, seed: int) -> DataFrame:
    return candidates.groupBy("node").agg(
        F.min(F.struct(node_priority("name", seed), "name"))["name"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)
