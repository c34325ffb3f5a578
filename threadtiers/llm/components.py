"""Distributed connected components for a graph with integer node ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from threadtiers.llm.batches import Columns, map_partitions
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import lookup_join

EDGE_SCHEMA = "node bigint, parent bigint"

# Approximate limit on the number of edges a task contracts at a time.
_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``parent``. Each iteration attaches a node's
    other parents to its smallest one and then applies pointer jumping, as in the star operations
    of Kiveris et al., until every component is a star. Each iteration's result is materialised in
    the shared directory.
    """
    edges = spooled(edges, "links")
    while True:
        parent_bounds = edges.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("highest")
        )
        parent_bounds = spooled(parent_bounds, "parents")
        roots = parent_bounds.select("node", "root")
        multi_parent_nodes = parent_bounds.filter("root < highest").select(
            "node", "root"
        )
        chains = roots.join(
            roots.select(col("node").alias("root")), "root", "left_semi"
        )
        if not multi_parent_nodes.count() and not chains.count():
            return roots
        other_parents = lookup_join(edges, multi_parent_nodes, "node").filter(
            "root < parent"
        )
        reparented = roots.union(other_parents.select("parent", "root"))
        shortcuts = lookup_join(reparented, roots.toDF("root", "above"), "root", "left")
        # Co-locate edges by parent so they contract well; rebalancing splits skewed partitions.
        shortcuts = shortcuts.select("node", coalesce("above", "root").alias("parent"))
        contracted = map_partitions(
            shortcuts.hint("rebalance", "parent"), _contract_partition, EDGE_SCHEMA
        )
        edges = spooled(contracted, "links")


def contract_to_stars(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[Columns]:
    """Contract a stream of edges in bounded memory, preserving connectivity."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = (
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
    return contract_to_stars(edges)


def _build_star_edges(edges: np.ndarray) -> Columns:
    nodes, edges = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
    has_parent = root < np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
