"""Test score tiers, bisecting k-means, coresets and mixtures against brute-force results."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    answer,
    make_weighted_points,
    make_postings_df,
    question,
    rows,
    make_scores_df,
    fetch_sql_rows,
)
from threadtiers.clustering import bisecting
from threadtiers.clustering.coreset import build_coreset
from threadtiers.clustering.mixture import fit_score_mixture
from threadtiers.clustering.thread_groups import cluster_threads
from threadtiers.clustering.tiers import optimal_score_tiers
from threadtiers.queries import learning, samples
from threadtiers.queries.learning_sql import OPTIMAL_SCORE_TIERS, THREAD_FEATURES
from threadtiers.settings import StopRule
from threadtiers.sources.catalog import Catalog

SCORES_SQL = "SELECT label_index, score FROM score_points"


@pytest.fixture(scope="module")
def wide_points(medium_folder):
    return [
        (label * 50_000, score)
        for label, score in fetch_sql_rows(medium_folder, SCORES_SQL)
    ]


@pytest.fixture(scope="module")
def cost_of_best_tiers(medium_folder):
    return sum(row[-1] for row in fetch_sql_rows(medium_folder, OPTIMAL_SCORE_TIERS))


@pytest.mark.parametrize("fan_out", [3, 32])
def test_tiers_are_optimal_and_ties_break_by_lowest_boundary(spark, fan_out):
    rng = random.Random(3)
    groups = [[4], [1, 1, 2], [1, 2, 3], [-(2**31), 0, 1, 3, 2**31 - 1]]
    groups += [list(range(size)) * 3 for size in (4, 5, 7, 8, 34, 35)]
    groups += [[2**31 - 1 - n for n in range(10)], [*range(11), 2**31 - 1]]
    groups += [[int(rng.paretovariate(0.7)) - 5 for _ in range(60)] for _ in range(10)]
    groups += [[rng.randint(-99, 99) for _ in range(40)] for _ in range(10)]
    scores_df = make_scores_df(
        spark, ((label, s) for label, group in enumerate(groups) for s in group)
    )
    expected = [
        (
            label,
            tier,
            min(scores),
            max(scores),
            len(scores),
            np.mean(scores),
            brute_force.scatter(scores),
        )
        for label, group in enumerate(groups)
        for tier, scores in enumerate(brute_force.find_optimal_tiers(group), start=1)
    ]
    actual = rows(optimal_score_tiers(scores_df, fan_out))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


def test_bisecting_tree_is_consistent_and_within_cost_bound(
    spark, medium_folder, wide_points, cost_of_best_tiers
):
    nodes = sorted(learning.bisecting_kmeans(spark, medium_folder).collect())
    assert [node.node_id for node in nodes] == list(range(89))
    points_by_node = {0: wide_points}
    for node in nodes:
        members = points_by_node[node.node_id]
        children = {
            n.node_id: (n.x, n.y) for n in nodes if n.parent_node_id == node.node_id
        }
        assert len(children) == (0 if node.is_leaf else 2)
        assert node.size == len(members)
        assert node.cost == pytest.approx(
            sum(brute_force.squared_distance(p, node[3:5]) for p in members)
        )
        points_by_node |= brute_force.clusters(members, children) if children else {}
    assert sum(node.cost for node in nodes if node.is_leaf) <= 1.5 * cost_of_best_tiers


def test_fitted_centres_are_within_cost_bound(
    spark, medium_folder, wide_points, cost_of_best_tiers
):
    actual = rows(learning.fit_kmeans_centres(spark, medium_folder))
    centres = {cluster_id: (x, y) for cluster_id, x, y, _, _ in actual}
    assert list(centres) == list(range(45)) and list(centres.values()) == sorted(
        centres.values()
    )
    clusters = brute_force.clusters(wide_points, centres)
    for cluster_id, x, y, size, cost in actual:
        members = clusters.get(cluster_id, [])
        assert size == len(members)
        assert cost == pytest.approx(
            sum(brute_force.squared_distance(p, (x, y)) for p in members)
        )
    assert sum(row[-1] for row in actual) <= 1.5 * cost_of_best_tiers


@pytest.mark.parametrize(
    "scores",
    [list(range(60)), [mode + n for mode in (0, 1_000, 2_000) for n in range(5)]],
    ids=["evenly spread", "three tight modes"],
)
def test_bisecting_tree_is_within_cost_bound_for_identical_distributions(spark, scores):
    points = make_weighted_points(
        spark, [(50_000 * label, score) for label in range(15) for score in scores]
    )
    tree_df = bisecting.describe_tree(points, bisecting.build_tree(points))
    optimal_cost = 15 * sum(
        map(brute_force.scatter, brute_force.find_optimal_tiers(scores))
    )
    assert (
        sum(cost for (cost,) in rows(tree_df.filter("is_leaf"), "cost"))
        <= 1.5 * optimal_cost
    )


def test_fewer_than_k_distinct_points_each_get_a_centre(spark):
    points = [(0, 0)] * 500 + [
        (0, 1),
        (0, 2**31 - 1),
        (0, 2**31 - 2),
        (50_000, -7),
        (1, 0),
    ]
    centres = bisecting.fit_bisecting_centres(make_weighted_points(spark, points))
    assert sorted(tuple(map(round, centre)) for centre in centres.values()) == sorted(
        set(points)
    )
    assert bisecting.fit_bisecting_centres(make_weighted_points(spark, [])) == {}


def test_thread_clusters_have_low_within_cluster_variance(spark, medium_folder):
    actual = rows(learning.cluster_thread_features(spark, medium_folder))
    assert [row[:4] for row in actual] == fetch_sql_rows(medium_folder, THREAD_FEATURES)
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})
    log_features = np.log1p([row[1:4] for row in actual])
    cluster_ids = np.array([row[4] for row in actual])
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(cluster_ids) <= set(range(45))
    assert (
        sum(brute_force.scatter(features[cluster_ids == i]) for i in set(cluster_ids))
        / len(cluster_ids)
        <= 0.25
    )


def test_threads_with_constant_features_form_one_cluster(spark):
    postings_df = make_postings_df(
        spark, [question(1), question(2), answer(3, 1, -1), answer(4, 2, 0)]
    )
    assert rows(cluster_threads(postings_df)) == [(1, 0, 1, 0, 0), (2, 0, 1, 0, 0)]


def test_coreset_preserves_weights_and_approximates_costs(spark, medium_folder):
    coreset = rows(samples.build_point_coreset(spark, medium_folder))
    original = [
        (*point, n)
        for point, n in Counter(fetch_sql_rows(medium_folder, SCORES_SQL)).items()
    ]
    assert len({row[:2] for row in coreset}) == len(coreset) <= 1_000 < len(original)
    for label in range(15):
        coreset_weight, original_weight = (
            sum(r[2] for r in dataset if r[0] == label)
            for dataset in (coreset, original)
        )
        assert coreset_weight == original_weight

    def compute_cost(points, run):
        coords = np.array(
            [(row[0] * run.spread, row[1]) for row in points], dtype=float
        )
        deltas = coords[:, None] - np.array(list(run.centres.values()))
        return (deltas**2).sum(axis=2).min(axis=1) @ [row[2] for row in points]

    runs = Catalog(spark, medium_folder).runs_with_centres()
    max_relative_error = max(
        abs(compute_cost(coreset, run) / compute_cost(original, run) - 1)
        for run in runs
    )
    assert max_relative_error <= 0.02
    assert [row[3] for row in coreset] == pytest.approx(
        [max_relative_error] * len(coreset), abs=1e-12
    )


def test_coreset_rejects_size_below_language_count(spark):
    scores_df = make_scores_df(spark, [(0, 1), (0, 3), (1, 5)])
    assert rows(build_coreset(scores_df, [])) == [
        (0, 1, 1, 0),
        (0, 3, 1, 0),
        (1, 5, 1, 0),
    ]
    with pytest.raises(ValueError, match="too many languages"):
        build_coreset(scores_df, [], size=1)


def test_mixture_improves_log_likelihood_over_single_gaussian(spark, medium_folder):
    edge_cases = [(20, -5), (21, 0), (21, 2**31 - 1), *[(22, 7)] * 900, (22, 2**31 - 1)]
    scores = fetch_sql_rows(medium_folder, SCORES_SQL) + edge_cases
    log_scores_by_label = defaultdict(list)
    for label, score in scores:
        log_scores_by_label[label].append(math.log1p(max(score, 0)))

    def weighted_log_density(value, weight, mean, variance):
        return (
            np.log(weight)
            - (np.log(2 * np.pi * variance) + (value - mean) ** 2 / variance) / 2
        )

    actual = rows(fit_score_mixture(make_scores_df(spark, scores)))
    loglik_gain = 0
    for label, log_scores in log_scores_by_label.items():
        log_scores = np.array(log_scores)
        components = [row[1:] for row in actual if row[0] == label]
        tiers, counts, weights, means, variances, logliks = zip(*components)
        assert (
            tiers == (1, 2, 3)
            and set(counts) == {len(log_scores)}
            and list(means) == sorted(means)
        )
        assert sum(weights) == pytest.approx(1) and min(variances) >= 0.1
        log_densities = [
            weighted_log_density(log_scores, *component)
            for component in zip(weights, means, variances)
        ]
        assert logliks == pytest.approx([np.logaddexp.reduce(log_densities).mean()] * 3)
        baseline_loglik = weighted_log_density(
            log_scores, 1, log_scores.mean(), max(log_scores.var(), 0.1)
        ).mean()
        assert logliks[0] >= baseline_loglik - 1e-12
        loglik_gain += (logliks[0] - baseline_loglik) * len(log_scores)
    assert loglik_gain / len(scores) >= 0.08


def test_fits_warn_only_when_max_iter_is_reached(spark, caplog):
    caplog.set_level("WARNING", "threadtiers")
    points = [(0, n * n) for n in range(200)]
    bisecting.fit_bisecting_centres(make_weighted_points(spark, points), k=3)
    fit_score_mixture(make_scores_df(spark, points))
    assert caplog.messages == []

    bisecting.fit_bisecting_centres(
        make_weighted_points(spark, points), k=3, relative_tol=0, max_iter=1
    )
    fit_score_mixture(
        make_scores_df(spark, points), stop=StopRule(tol=1e-7, max_iter=2)
    )
    assert caplog.messages == [
        "the fit reached its limit of 1 iterations before it converged",
        "1 mixtures reached the limit of 2 iterations",
    ]
