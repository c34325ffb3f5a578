"""Test cluster assignment and fitting against worked examples and a pure-Python reference."""

import random
from dataclasses import replace

import pytest

from tests import brute_force
from tests.support import make_weighted_points, rows, make_scores_df
from threadtiers.clustering.assignment import assign_clusters
from threadtiers.clustering.kmeans import (
    Fit,
    fit_kmeans,
    resume_kmeans,
    trace_until_stable,
)
from threadtiers.clustering.kmedians import fit_kmedians
from threadtiers.clustering.per_tag import kmeans_per_tag
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.studies import Study
from threadtiers.clustering.tiling import TiledPoints
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import RunConfig, StopRule

FOUR_POINTS = [(0, 0), (0, 1), (0, 10), (0, 13)]
THREE_SEEDS = [(0, 0), (0, 1), (50000, 0)]

# Points, initial centres, final centres, and the total squared shift per iteration.
WORKED_EXAMPLES = {
    "an empty centre stays": (
        FOUR_POINTS,
        THREE_SEEDS,
        [(0, 0), (0, 11), (50000, 0)],
        [49, 9],
    ),
    "a tie goes to the lowest id": (
        [(0, 5)],
        [(0, 0), (0, 10)],
        [(0, 5), (0, 10)],
        [25, 0],
    ),
    "exactly the tolerance goes on": ([(2, 4)], [(0, 0)], [(2, 4)], [20, 0]),
    "a twin wins points later": (
        [(0, 0), (0, 0), (0, 30)],
        [(0, 0), (0, 0)],
        [(0, 30), (0, 0)],
        [100, 400, 0],
    ),
    "means are cut toward zero": ([(0, -3), (0, -4)], [(0, 0)], [(0, -3)], [9]),
    "moves need 64 bits": ([(700000, 0)], [(0, 0)], [(700000, 0)], [490000000000, 0]),
    "the tolerance is for the sum": (
        [(0, 4), (50000, 4)],
        [(0, 0), (50000, 0)],
        [(0, 4), (50000, 4)],
        [32, 0],
    ),
}


def generate_long_tailed_points(count, spread, seed=0):
    rng = random.Random(seed)
    return [
        (rng.randrange(6) * spread, int(rng.paretovariate(0.6)) % 10**6 - 4)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "points, start, final, shifts", WORKED_EXAMPLES.values(), ids=WORKED_EXAMPLES
)
def test_fit_matches_worked_examples(spark, points, start, final, shifts):
    fit = fit_kmeans(make_weighted_points(spark, points), dict(enumerate(start)))
    assert list(fit.centres.values()) == final
    assert [step.total_shift for step in fit.steps] == shifts
    assert (fit.iterations, fit.converged) == (len(shifts), True)


def test_max_iter_returns_updated_centres_after_at_least_one_iteration(spark):
    points = make_weighted_points(spark, FOUR_POINTS)
    initial_centres = dict(enumerate(THREE_SEEDS))
    for max_iter in (1, 0):
        fit = fit_kmeans(points, initial_centres, StopRule(max_iter=max_iter))
        assert (fit.centres[1], fit.iterations, fit.converged) == ((0, 8), 1, False)
    resumed_fit = resume_kmeans(points, Fit(initial_centres, iterations=119))
    assert (resumed_fit.centres[1], resumed_fit.iterations) == ((0, 8), 120)


def test_handles_empty_points_or_centres(spark):
    fit = fit_kmeans(make_weighted_points(spark, []), {3: (1, 2)})
    assert (fit.centres, fit.iterations, fit.converged) == ({3: (1, 2)}, 1, True)
    points = make_weighted_points(spark, FOUR_POINTS)
    assert fit_kmeans(points, {}).centres == {}
    assert rows(points.assign({})) == rows(assign_clusters(points.frame, {})) == []


def test_points_use_reliable_checkpoint(spark):
    lineage = (
        make_weighted_points(spark, FOUR_POINTS).frame.rdd.toDebugString().decode()
    )
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage and "CachedPartitions" not in lineage


def test_rejects_null_coordinates(spark):
    with pytest.raises(ValueError, match="null"):
        make_weighted_points(spark, [(1, None)])


@pytest.mark.parametrize("k", [1, 7, 600])
def test_assignment_matches_brute_force(spark, k):
    points = generate_long_tailed_points(300, spread=2)
    centres = {
        50 - 3 * n: centre
        for n, centre in enumerate(generate_long_tailed_points(k, spread=3, seed=1))
    }
    cluster_ids = [brute_force.nearest(point, centres) for point in points]
    expected = [
        (*p, i, brute_force.squared_distance(p, centres[i]))
        for p, i in zip(points, cluster_ids)
    ]
    df = create_local_dataframe(spark, points, "x int, y int")
    assert rows(assign_clusters(df, centres)) == sorted(expected)


def test_distances_beyond_64_bits_are_compared_exactly(spark):
    int_max = 2**31 - 1
    points = [
        (int_max, int_max),
        (int_max, int_max - 1),
        (-int_max, -int_max),
        (0, 0),
        (0, 1),
        (-int_max, int_max),
    ] * 3
    df = create_local_dataframe(spark, points, "x bigint, y bigint")
    for centres in (
        {0: (-int_max, -int_max), 1: (int_max, int_max)},
        {0: (10**9, 0), 1: (0, 10**9), 2: (-9, -9)},
    ):
        expected = sorted(
            (*point, brute_force.nearest(point, centres)) for point in points
        )
        assert rows(assign_clusters(df, centres), "x", "y", "cluster_id") == expected
        fit = fit_kmeans(make_weighted_points(spark, points), centres)
        assert fit.centres == brute_force.kmeans(points, centres)[0]


def test_sums_beyond_64_bits_are_exact(spark):
    high_weight_rows = [(700_000, 2**31 - 1, 10**14), (700_000, 2**31 - 4, 10**14)]
    points = WeightedPoints.hold(
        create_local_dataframe(
            spark, high_weight_rows, "x bigint, y bigint, weight bigint"
        )
    )
    (totals,) = points.totals({0: (0, 0)}, squares=True).values()
    assert totals.truncated_mean() == (700_000, 2**31 - 3)
    assert totals.scatter() == 2 * 10**14 * 1.5**2


def test_3d_float_features_produce_untruncated_means(spark):
    df = create_local_dataframe(
        spark, [(0.5, 0, 0), (1.0, 1, 0), (9.0, 9, 9)], "a double, b int, c int"
    )
    fit = fit_kmeans(
        WeightedPoints.of(df, ["a", "b", "c"]), {0: (0, 0, 0), 1: (8, 8, 8)}
    )
    assert fit.centres == {0: (0.75, 0.5, 0.0), 1: (9.0, 9.0, 9.0)}
    assigned_df = assign_clusters(df, fit.centres, ["a", "b", "c"])
    assert rows(assigned_df, "cluster_id", "distance") == [
        (0, 0.3125),
        (0, 0.3125),
        (1, 0.0),
    ]


def test_float_centres_are_reported_without_truncation(spark):
    fit = fit_kmeans(make_weighted_points(spark, [(0, 0), (0, 1)]), {0: (0.0, 0.0)})
    assert rows(fit.centres_frame(spark)) == [(0, 0.0, 0.5, 1, True)]
    assert rows(fit.history_frame(spark)) == [
        (1, 0, 0.0, 0.0, 2, 0.0, 0.5, 0.25, 0.25, True)
    ]


def test_tiling_preserves_cluster_totals_with_ties(spark):
    points = make_weighted_points(
        spark, [(x, y) for x in range(-10, 11) for y in range(-10, 11)]
    )
    tiled_points = TiledPoints.of(points, "0", 1)
    for seed in range(3):
        rng = random.Random(seed)
        centres = {
            n: (2 * rng.randint(-4, 4), 2 * rng.randint(-4, 4)) for n in range(30)
        }
        assert tiled_points.totals([centres]) == [points.totals(centres)]


def test_batched_tiled_fits_across_partitions_match_individual_fits(spark):
    scores = [(label, (n * n) % 9973) for label in range(3) for n in range(1_500)]
    stop_rules = {
        1: StopRule(max_iter=4),
        40: StopRule(max_iter=2),
        9000: StopRule(30_000),
    }
    runs = [
        RunConfig(
            f"at {spread:04}",
            spread,
            18,
            stop_rule,
            {n: (n % 3 * spread, 550 * n) for n in range(18)},
        )
        for spread, stop_rule in stop_rules.items()
    ]
    study = Study.fit(
        make_scores_df(spark, scores), [*runs, RunConfig("without centres", 1, 3)]
    )
    assert study.points.frame.rdd.getNumPartitions() > 1
    for run, fit in zip(runs, study.fits, strict=True):
        points = [(label * run.spread, score) for label, score in scores]
        centres, shifts = brute_force.kmeans(
            points, run.centres, run.stop.tol, run.stop.max_iter
        )
        assert (fit.centres, fit.iterations) == (centres, len(shifts))


def test_equivalent_clusterings_agree_fully_and_ties_break_by_name(spark):
    base_run = RunConfig("b", 1, 2, centres={0: (0, 0), 1: (0, 12)})
    relabelled_run = replace(base_run, name="a", centres={0: (0, 12), 1: (0, 0)})
    single_cluster_run = RunConfig("c", 1, 1, centres={0: (0, 0)})
    study = Study.fit(
        make_scores_df(spark, FOUR_POINTS),
        [base_run, relabelled_run, single_cluster_run],
    )
    assert rows(study.agreement()) == [
        ("a", "b", 2, 1.0),
        ("a", "c", 2, 0.0),
        ("b", "c", 2, 0.0),
    ]
    assert rows(study.cheapest_fit()) == [
        (0, "a", 0, 11, 2, 5.0),
        (1, "a", 0, 0, 2, 1.0),
    ]
    assert rows(study.separation()) == [
        ("a", 2, 2, 5.0, 48.4, True),
        ("b", 2, 2, 5.0, 48.4, False),
        ("c", 1, 1, 126.0, None, False),
    ]


def test_truncation_can_increase_cost_of_stable_fit(spark):
    points = make_weighted_points(spark, [(0, 0), (0, 1), (0, 1)])
    assert rows(trace_until_stable(points, {0: (0, 1)})) == [
        (1, 3, 1, 1.0),
        (2, 0, 1, 2.0),
    ]
    assert rows(trace_until_stable(points, {0: (0, 1)}, max_iter=1)) == [(1, 3, 1, 1.0)]


def test_kmedians_is_robust_to_outliers(spark):
    fit = fit_kmedians(
        make_weighted_points(spark, [(0, -4), (0, -4), (0, -3), (0, 10**9)]),
        {0: (5, 5)},
    )
    assert (fit.centres, fit.iterations) == ({0: (0, -3)}, 2)


def test_per_tag_fit_is_independent_of_max_scores(spark):
    tag_scores = [
        (f"tag {x}", max(y, 0)) for x, y in generate_long_tailed_points(300, spread=1)
    ]
    tag_scores += [("", 4), ("", 5), ("one", 7), (None, 1)]
    scores_df = create_local_dataframe(
        spark, tag_scores, "tag string, high_score bigint"
    )
    baseline_rows = rows(kmeans_per_tag(scores_df))
    assert baseline_rows[:3] == [
        ("", 0, 4, 1, 1),
        ("", 2, 5, 1, 1),
        ("one", 0, 7, 1, 1),
    ]
    assert rows(kmeans_per_tag(scores_df, max_scores=2)) == baseline_rows
