"""Connected components of a graph with integer node ids, computed in few passes."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import union_sets
from tillbook.llm.tasks import Batches, map_batches
from tillbook.primitives.components import connected_components, node_priority

EDGES_PER_TASK = 1_000_000


def find_clusters(links: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`source`, `target`) to another node.

    In each contraction pass, a task takes a bounded partition of the edges and merges all nodes they
    connect, not just direct neighbours. Edges with the same source are usually colocated, but may span partitions.
    """
    return connected_components(
        links, partial(_propose_labels, links_per_task=links_per_task)
    )


def _propose_labels(links: DataFrame, seed: int, links_per_task: int) -> DataFrame:
    edges = links.repartitionByRange(
        math.ceil(links.count() / links_per_task), "source", "target"
    )
    priorities = [
        node_priority(endpoint, seed).alias(f"{endpoint}_turn")
        for endpoint in ("source", "target")
    ]
    return map_batches(
        edges.select("source", "target", *priorities),
        _label_local_components,
        "node long, name long",
    )


def _label_local_components(batches: Batches) -> Batches:
    """Label each node with the node that has the smallest priority value in its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints, priorities = (
        np.concatenate([edges[f"source{x}"], edges[f"target{x}"]])
        for x in ("", "_turn")
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices], kind="stable")
    ranks, nodes, roots = (
        np.argsort(priority_order)[node_indices],
        nodes[priority_order],
        np.arange(len(nodes)),
    )
    union_sets(roots, ranks[: len(edges)], ranks[len(edges) :])
    yield pa.record_batch({"node": nodes, "name": nodes[roots]})
