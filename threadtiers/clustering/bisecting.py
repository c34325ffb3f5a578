"""Hierarchical clustering that repeatedly splits the leaf with the largest cost reduction.

The tree is built like a decision tree. Each pass assigns the points to leaves and computes a
histogram along every axis for each new leaf. The best histogram split defines two children, centred
on the mean of each side. Only the histograms, which have a bounded number of bins, are collected.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadtiers.clustering.kmeans import fit_kmeans
from threadtiers.clustering.points import WeightedPoints
from threadtiers.functions.literals import numeric_literal_sql
from threadtiers.functions.nearest import squared_distance
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import DEFAULT_K, DEFAULT_MAX_ITER, Centres, StopRule

# Bins are log-scaled by distance from the leaf's centre, which suits long-tailed data and does not
# require a known value range.
BINS_PER_DOUBLING = 8
_MAX_DOUBLINGS = 40


@dataclass(frozen=True)
class Node:
    """A node in a tree stored as a list; ``parent`` and ``children`` are list indices."""

    centre: tuple[float, ...]
    parent: int | None = None
    children: tuple[int, ...] = ()


@dataclass(frozen=True)
class _Split:
    saving: float
    centres: tuple[tuple[float, ...], ...]


# The child indices from the root to a node, which identify it across tree rebuilds.
_Path = tuple[int, ...]


def build_tree(
    points: WeightedPoints,
    max_leaves: int = DEFAULT_K,
    bins_per_doubling: int = BINS_PER_DOUBLING,
) -> list[Node]:
    """Build a tree with ``max_leaves`` non-empty leaves, or one per distinct point if fewer.

    ``bins_per_doubling`` split thresholds are tried for each doubling of distance from a centre.
    """
    if not points.distinct:
        return []
    (root_stats,) = points.totals({0: (0,) * len(points.features)}).values()
    splits: dict[_Path, _Split | None] = {}
    while True:
        tree, paths = _build_greedy_tree(root_stats.mean(), splits, max_leaves)
        pending_ids = [
            node_id for node_id, path in enumerate(paths) if path not in splits
        ]
        if not pending_ids:
            return tree
        histograms = _compute_histograms(points, tree, pending_ids, bins_per_doubling)
        for node_id in pending_ids:
            splits[paths[node_id]] = _find_best_split(
                tree[node_id], histograms[node_id]
            )


def describe_tree(points: WeightedPoints, tree: Sequence[Node]) -> DataFrame:
    """Return each node with its centre and the ``size`` and ``cost`` of its subtree's points."""
    paths_sql = numeric_literal_sql(
        [_get_path_to_root(tree, n) for n in range(len(tree))], "array<array<int>>"
    )
    distance_sql = squared_distance(points.features, "centre", "double")
    node_stats_df = (
        _assign_leaves(points, tree)
        .selectExpr("*", f"explode({paths_sql}[leaf.id]) AS node_id")
        .withColumn("centre", expr(f"{_nodes_sql(tree)}[node_id].centre"))
        .groupBy("node_id")
        .agg(
            F.sum("weight").alias("size"), expr(f"sum(weight * {distance_sql}) AS cost")
        )
    )
    schema = "node_id int, parent_node_id int, is_leaf boolean, " + ", ".join(
        f"{name} double" for name in points.features
    )
    rows = (
        (n, node.parent, not node.children, *node.centre) for n, node in enumerate(tree)
    )
    return create_local_dataframe(points.frame.sparkSession, rows, schema).join(
        node_stats_df, "node_id"
    )


def fit_bisecting_centres(
    points: WeightedPoints,
    k: int = DEFAULT_K,
    relative_tol: float = 0.05,
    max_iter: int = DEFAULT_MAX_ITER,
    bins_per_doubling: int = BINS_PER_DOUBLING,
) -> Centres:
    """Fit real-valued centres without seeds by refining a tree's leaf centres with k-means.

    Centres are placed where they reduce cost the most, so high-variance regions get more of them.
    Cluster ids follow coordinate order. Refinement stops when the total squared shift is below
    ``relative_tol`` times the mean cost per point, or with a warning after ``max_iter`` iterations.
    """
    tree = build_tree(points, k, bins_per_doubling)
    centres = dict(enumerate(node.centre for node in tree if not node.children))
    cost = sum(
        stats.scatter() for stats in points.totals(centres, squares=True).values()
    )
    if cost > 0:
        stop_rule = StopRule(relative_tol * cost / points.rows, max_iter)
        centres = fit_kmeans(points, centres, stop_rule).centres
    return dict(enumerate(sorted(centres.values())))


def _build_greedy_tree(
    root_centre: tuple[float, ...], splits: dict[_Path, _Split | None], max_leaves: int
) -> tuple[list[Node], list[_Path]]:
    """Build a tree greedily from the splits computed so far."""
    tree: list[Node] = []
    paths: list[_Path] = []
    split_heap: list[tuple[float, int]] = []

    def add_node(centre: tuple[float, ...], parent: int | None, path: _Path) -> int:
        if split := splits.get(path):
            heapq.heappush(split_heap, (-split.saving, len(tree)))
        tree.append(Node(centre, parent))
        paths.append(path)
        return len(tree) - 1

    add_node(root_centre, None, ())
    while split_heap and len(tree) < 2 * max_leaves - 1:
        _, node_id = heapq.heappop(split_heap)
        node, path = tree[node_id], paths[node_id]
        children = (
            add_node(c, node_id, (*path, i)) for i, c in enumerate(splits[path].centres)
        )
        tree[node_id] = Node(node.centre, node.parent, tuple(children))
    return tree, paths


def _compute_histograms(
    points: WeightedPoints,
    tree: Sequence[Node],
    leaf_ids: Sequence[int],
    bins_per_doubling: int,
) -> dict[int, dict[int, list[Row]]]:
    """Return bins in ascending order per leaf and axis, using offsets from the leaf's centre."""
    axes = range(len(points.features))
    offsets = (
        f"{name} - leaf.centre[{axis}]" for axis, name in enumerate(points.features)
    )
    log_offset_sql = (
        f"least(greatest(log2(abs(along)) + {_MAX_DOUBLINGS}, 1), {2 * _MAX_DOUBLINGS})"
    )
    # Drop other leaves by exploding NULL instead of filtering, so each point is routed only once.
    leaf_offsets_sql = (
        f"if(leaf.id IN ({', '.join(map(str, leaf_ids))}), offsets, NULL)"
    )
    bins_df = (
        _assign_leaves(points, tree)
        .selectExpr("leaf", "weight", f"array({', '.join(offsets)}) AS offsets")
        .selectExpr(
            "leaf.id",
            "weight",
            "offsets",
            f"posexplode({leaf_offsets_sql}) AS (axis, along)",
        )
        .groupBy(
            "id",
            "axis",
            expr(f"sign(along) * ceil({bins_per_doubling} * {log_offset_sql})"),
        )
        .agg(
            expr("sum(weight) AS size"),
            expr(
                f"array({', '.join(f'sum(weight * offsets[{a}])' for a in axes)}) AS sums"
            ),
            expr("min(along) AS low"),
            expr("max(along) AS high"),
        )
    )
    histograms: dict[int, dict[int, list[Row]]] = defaultdict(lambda: defaultdict(list))
    for row in sorted(bins_df.collect()):
        histograms[row.id][row.axis].append(row)
    return histograms


def _find_best_split(leaf: Node, histograms: dict[int, list[Row]]) -> _Split | None:
    """Return the split between bins that reduces squared error most, or None for a single point."""
    candidates = []
    for axis, bins in histograms.items():
        sizes = np.cumsum([float(b.size) for b in bins])[:, None]
        sums = np.cumsum([b.sums for b in bins], axis=0)
        if len(bins) > 1:
            right_sizes = sizes[-1] - sizes[:-1]
            left_means = sums[:-1] / sizes[:-1]
            right_means = (sums[-1] - sums[:-1]) / right_sizes
            gains = (
                sizes[:-1] * right_sizes / sizes[-1] * (right_means - left_means) ** 2
            ).sum(axis=1)
            best_index = gains.argmax()
            candidates.append(
                (
                    gains[best_index],
                    np.array([left_means[best_index], right_means[best_index]]),
                )
            )
        elif bins[0].low < bins[0].high:
            endpoints = np.repeat(sums / sizes, 2, axis=0)
            endpoints[:, axis] = bins[0].low, bins[0].high
            candidates.append((0.0, endpoints))
    if not candidates:
        return None
    gain, offsets = max(candidates, key=lambda candidate: candidate[0])
    return _Split(float(gain), tuple(map(tuple, (offsets + leaf.centre).tolist())))


def _assign_leaves(points: WeightedPoints, tree: Sequence[Node]) -> DataFrame:
    """Add each point's ``leaf``, found by descending to the nearer child at every level."""
    nodes_sql = _nodes_sql(tree)
    depth = max(
        (len(_get_path_to_root(tree, node_id)) for node_id in range(len(tree))),
        default=1,
    )
    left_dist, right_dist = (
        squared_distance(points.features, f"_n.forks[{i}]", "double") for i in (0, 1)
    )
    child_sql = f"{nodes_sql}[_n.children[if({left_dist} <= {right_dist}, 0, 1)]]"
    step_sql = f"(_n, _level) -> if(size(_n.children) = 0, _n, {child_sql})"
    leaf_sql = f"aggregate(sequence(1, {depth}), get({nodes_sql}, 0), {step_sql})"
    return points.frame.withColumn("leaf", expr(leaf_sql))


def _nodes_sql(tree: Sequence[Node]) -> str:
    nodes = [
        {
            "id": node_id,
            "centre": node.centre,
            "children": node.children,
            "forks": [tree[child].centre for child in node.children],
        }
        for node_id, node in enumerate(tree)
    ]
    fields = "id: int, centre: array<double>, children: array<int>, forks: array<array<double>>"
    return numeric_literal_sql(nodes, f"array<struct<{fields}>>")


def _get_path_to_root(tree: Sequence[Node], node_id: int | None) -> list[int]:
    """Return the ids of a node and its ancestors, ending at the root."""
    path = []
    while node_id is not None:
        path.append(node_id)
        node_id = tree[node_id].parent
    return path
