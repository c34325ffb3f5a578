"""Brute-force reference implementations for validating the Spark jobs on small inputs."""

import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def parse_line(line: str) -> tuple | str:
    """Parse a CSV line into a record, or return the rejection reason if it is malformed."""
    fields = line.rstrip(",").split(",")
    if len(fields) < 5:
        return "too_few_fields"
    widths = {
        "posting_type": 32,
        "id": 64,
        "accepted_answer_id": 64,
        "parent_id": 64,
        "score": 32,
    }
    parsed_values = []
    for (name, bits), text in zip(widths.items(), fields):
        bound = 2 ** (bits - 1)
        if text == "" and name.endswith("_id"):
            parsed_values.append(None)
        elif re.fullmatch("[+-]?[0-9]+", text) and -bound <= int(text) < bound:
            parsed_values.append(int(text))
        else:
            return f"bad_{name}"
    posting_type, posting_id, *rest = parsed_values
    return (posting_id, posting_type, *rest, fields[5] if len(fields) > 5 else None)


def squared_distance(a, b):
    return sum((p - q) ** 2 for p, q in zip(a, b))


def nearest(point, centroids: dict) -> int:
    return min(centroids, key=lambda i: (squared_distance(point, centroids[i]), i))


def clusters(points, centroids: dict) -> dict[int, list]:
    points_by_cluster = {}
    for point, count in Counter(points).items():
        points_by_cluster.setdefault(nearest(point, centroids), []).extend(
            [point] * count
        )
    return points_by_cluster


def kmeans(points, centroids: dict, tol=20, max_iter=120) -> tuple[dict, list[int]]:
    """Return the final integer centroids and the total squared centroid shift per iteration."""
    shifts = []
    while not shifts or (shifts[-1] >= tol and len(shifts) < max_iter):
        updated = dict(centroids)
        for i, members in clusters(points, centroids).items():
            updated[i] = tuple(
                int(Fraction(sum(axis), len(members))) for axis in zip(*members)
            )
        shifts.append(
            sum(squared_distance(centroids[i], updated[i]) for i in centroids)
        )
        centroids = updated
    return centroids, shifts


def describe_cluster(members, labels, spread) -> tuple:
    """Return a cluster's dominant label and its percentage, size, median score and max score."""
    if not members:
        return (None, None, 0, None, None)
    counts = Counter(x // spread for x, _ in members)
    index = min(counts, key=lambda i: (-counts[i], i))
    scores = [y for _, y in members]
    percentage = 100 * counts[index] / len(members)
    return (
        labels[index],
        percentage,
        len(members),
        int(statistics.median(scores)),
        max(scores),
    )


def find_optimal_tiers(scores) -> list[list[int]]:
    """Find the three tiers that minimise squared error by exhaustive search in exact arithmetic."""
    values = sorted(set(scores))
    if len(values) < 3:
        return [[s for s in scores if s == value] for value in values]
    splits = (
        [[s for s in scores if (s > a) + (s > b) == tier] for tier in range(3)]
        for a, b in combinations(values[:-1], 2)
    )
    return max(
        splits, key=lambda tiers: sum(Fraction(sum(t) ** 2, len(t)) for t in tiers)
    )


def scatter(values) -> float:
    """Return the sum of squared distances from the mean for scalars or points."""
    return float(np.var(np.array(values, dtype=float), axis=0).sum() * len(values))
