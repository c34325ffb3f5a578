"""Farthest-point and k-means++ initialisation, which pick each centre far from the previous ones.

Both methods give every point a priority value (``due``), select the point with the lowest value,
and update the points that are closer to the new seed than to any earlier one. Values never
decrease, so one pass over all points can collect a small batch of the lowest-valued candidates.
Selecting from that batch gives the same result as selecting from the full dataset, until its
lowest value exceeds the batch's original cutoff.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, nullif

from threadtiers.clustering.points import WeightedPoints
from threadtiers.functions.nearest import squared_distance
from threadtiers.functions.randomness import DEFAULT_SEED, exponential
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.schemas import CENTRES
from threadtiers.settings import DEFAULT_K

_CANDIDATE_LIMIT = 256


class Seed(NamedTuple):
    """An integer point and its squared ``distance`` to the nearest earlier seed, if any."""

    place: tuple[int, ...]
    distance: int | None


class _Candidate(NamedTuple):
    due: float
    place: tuple[int, ...]
    distance: int


def farthest_point_seeds(points: WeightedPoints, k: int = DEFAULT_K) -> list[Seed]:
    """Select the most frequent point, then repeatedly the point farthest from its nearest seed.

    Ties are broken by the lowest coordinates.
    """
    return _select_seeds(
        points,
        k,
        first_due=-col("weight"),
        due=lambda n_selected: -col("distance"),
        put_off=lambda candidate, distance, now: -distance,
    )


def kmeans_plus_plus_seeds(
    points: WeightedPoints, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> list[Seed]:
    """Sample k-means++ seeds with probability proportional to each row's squared distance.

    Each point gets an exponential waiting time with rate ``weight * distance``, so taking the
    minimum samples with exactly that probability. When a point's rate decreases, its remaining
    waiting time is scaled up accordingly.
    """

    def sample_wait_time(n_selected: int) -> Column:
        return exponential(seed, lit(n_selected), *points.features) / col("weight")

    return _select_seeds(
        points,
        k,
        first_due=sample_wait_time(0),
        due=lambda n_selected: sample_wait_time(n_selected) / col("distance"),
        put_off=lambda old, distance, now: now
        + (old.due - now) * old.distance / distance,
    )


def seeds_to_df(spark: SparkSession, seeds: list[Seed]) -> DataFrame:
    """Convert seeds on ``x`` and ``y`` to a DataFrame of centres, with ids in selection order."""
    rows = (
        (cluster_id, *seed.place, seed.distance)
        for cluster_id, seed in enumerate(seeds)
    )
    return create_local_dataframe(spark, rows, f"{CENTRES}, distance bigint")


def _select_seeds(
    points: WeightedPoints,
    k: int,
    first_due: Column,
    due: Callable[[int], Column],
    put_off: Callable[[_Candidate, int, float], float],
) -> list[Seed]:
    n_seeds = min(k, points.distinct)
    ranked_df = points.frame.orderBy(first_due, *points.features).select(
        *points.features
    )
    seeds = [Seed(tuple(row), None) for row in ranked_df.take(min(n_seeds, 1))]
    while len(seeds) < n_seeds and (
        candidates := _collect_candidates(points, seeds, due(len(seeds)))
    ):
        cutoff = candidates[-1]
        while (
            len(seeds) < n_seeds and candidates and (best := min(candidates)) <= cutoff
        ):
            seeds.append(Seed(best.place, best.distance))
            distances = [
                sum((a - b) ** 2 for a, b in zip(c.place, best.place))
                for c in candidates
            ]
            candidates = [
                (
                    _Candidate(put_off(c, dist, best.due), c.place, dist)
                    if dist < c.distance
                    else c
                )
                for c, dist in zip(candidates, distances)
                if dist > 0
            ]
    return seeds


def _collect_candidates(
    points: WeightedPoints, seeds: list[Seed], due: Column
) -> list[_Candidate]:
    distance = expr(squared_distance(points.features, "centre", "decimal(20, 0)"))
    rows = (
        points.assign({cluster_id: seed.place for cluster_id, seed in enumerate(seeds)})
        .withColumn("distance", nullif(distance, lit(0)))
        .select(due.alias("due"), "distance", *points.features)
        .orderBy(asc_nulls_last("due"), *points.features)
        .take(_CANDIDATE_LIMIT)
    )
    return [
        _Candidate(row.due, tuple(row[2:]), int(row.distance))
        for row in rows
        if row.distance
    ]
