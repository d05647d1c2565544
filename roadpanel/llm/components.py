"""Connected components of a distributed graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import Columns, map_groups
from roadpanel.runtime import stage

EDGE_SCHEMA = "node bigint, parent bigint"

# Number of edges a task contracts in memory per batch.
_EDGES_PER_BATCH = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root node with its component's root (the smallest node) as ``parent``.

    Each edge points from a ``node`` to a smaller ``parent``. High-degree parents are safe because
    edges are only ever grouped by node. Each iteration contracts the edges within a task and then
    redirects each edge to its grandparent (pointer jumping), so a chain of n nodes converges in
    about log n iterations.
    """
    while True:
        links = stage(
            map_groups(
                links, "node", _contract_edges, EDGE_SCHEMA, min_rows=_EDGES_PER_BATCH
            )
        )
        unconverged = stage(_find_unconverged_nodes(links))
        if unconverged.isEmpty():
            return links
        joined = links.join(unconverged.hint("shuffle_hash"), "parent", "left")
        links = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find. ``labels`` maps each index to its set's minimum."""
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def build_root_edges(nodes: np.ndarray, labels: np.ndarray) -> Columns:
    """Build ``EDGE_SCHEMA`` rows from sorted distinct nodes and :func:`union_labels` output."""
    parents = nodes[labels]
    return {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}


def _contract_edges(links: pa.Table, _bounds: np.ndarray) -> Iterator[Columns]:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    yield build_root_edges(
        nodes, union_labels(np.arange(len(nodes)), *np.split(node_indices, 2))
    )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Find the smallest parent of each node with multiple parents, or both a parent and a child."""
    as_child = F.struct(F.col("node").alias("parent"), F.col("parent").alias("above"))
    as_parent = F.struct("parent", F.lit(None).cast("bigint").alias("above"))
    return (
        links.select(F.inline(F.array(as_child, as_parent)))
        .groupBy("parent")
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("n_links"))
        .filter(F.isnotnull("grandparent") & (F.col("n_links") > 1))
        .drop("n_links")
    )
