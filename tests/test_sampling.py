"""Tests for sampling and seeding: exact sizes, unbiased draws and independence from partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests import brute_force
from tests.support import make_weighted_points, rows, make_scores_df, fetch_sql_rows
from threadtiers.clustering.distant_seeds import (
    kmeans_plus_plus_seeds,
    farthest_point_seeds,
)
from threadtiers.clustering.seeding import draw_seeds, seed_runs
from threadtiers.operators import sampling
from threadtiers.queries import fits, samples
from threadtiers.settings import RunConfig, Seeding, Settings
from threadtiers.vocabulary import Vocabulary

ALL_POINTS_SQL = "SELECT point_id, label_index, score FROM score_points"


def make_balanced_points(spread):
    return [(n % 15 * spread, n) for n in range(150)]


def test_exact_sample_is_deterministic_across_partitionings(spark, small):
    sample = rows(samples.sample_exact(spark, small.folder))
    assert [row[0] for row in sample] == list(range(45))
    assert (
        len(
            {row[1:] for row in sample}
            & set(fetch_sql_rows(small.folder, ALL_POINTS_SQL))
        )
        == 45
    )
    repartitioned_df = (
        small.score_points().repartition(5).sortWithinPartitions(desc("score"))
    )
    resampled_df = sampling.sample_exact(repartitioned_df, 45, "point_id")
    assert rows(resampled_df, "draw_no", "point_id", "label_index", "score") == sample
    assert rows(samples.sample_exact(spark, small.folder, seed=7)) != sample
    assert sampling.sample_exact(spark.range(3), 45, "id").count() == 3


def test_samples_three_rows_per_language(spark, odd_folder):
    sample = samples.sample_per_group(spark, odd_folder).collect()
    points = fetch_sql_rows(odd_folder, ALL_POINTS_SQL)
    group_sizes = Counter(label for _, label, _ in points)
    expected = [
        (label, draw_no, size)
        for label, size in group_sizes.items()
        for draw_no in range(3)
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected)
    assert len(
        {(r.point_id, r.label_index, r.score) for r in sample} & set(points)
    ) == len(sample)


def test_group_size_check_does_not_change_sample(spark):
    df = spark.range(20_000).selectExpr("id", "least(id % 10, 2) AS part")
    checked_df = sampling.sample_per_group(df, "part", 5, "id")
    unchecked_df = sampling.sample_up_to(df, "part", 5, "id")
    assert rows(checked_df, "id", "part", "draw_no") == rows(unchecked_df)


def test_sample_per_group_returns_full_samples_with_duplicate_keys(spark):
    df = spark.range(100_000).selectExpr("id % 7 AS key", "id % 10 AS part")
    sample_df = sampling.sample_per_group(df, "part", 3, "key")
    assert rows(sample_df, "part", "draw_no") == [
        (part, n) for part in range(10) for n in range(3)
    ]


def test_sampling_is_uniform_within_groups(spark):
    df = spark.range(10_000).selectExpr("id", "id DIV 10 AS part")
    position_counts = Counter(
        n % 10 for (n,) in rows(sampling.sample_up_to(df, "part", 3, "id"), "id")
    )
    assert all(abs(position_counts[position] - 300) < 60 for position in range(10))


def test_sample_per_group_raises_when_group_is_too_small(spark):
    scores = make_scores_df(spark, [(1, 0)] * 3 + [(4, 0)] * 2)
    with pytest.raises(ValueError, match="label_index is 4: it has only 2"):
        sampling.sample_per_group(scores, "label_index", 3, "point_id")


def test_sampled_threads_include_all_their_postings(spark, odd_folder):
    all_postings = fetch_sql_rows(
        odd_folder,
        """SELECT if(posting_type = 1, id, parent_id) AS thread, * FROM postings
        WHERE posting_type IN (1, 2)
            AND thread IN (SELECT id FROM postings WHERE posting_type = 1)""",
    )
    num_threads = len({row[0] for row in all_postings})
    thread_id_sets = []
    for seed in (42, 43):
        sample = rows(samples.sample_threads(spark, odd_folder, seed))
        thread_id_sets.append({row[0] for row in sample})
        assert sample == [row for row in all_postings if row[0] in thread_id_sets[-1]]
        assert abs(len(thread_id_sets[-1]) - num_threads / 10) <= 1.5 * math.sqrt(
            num_threads
        )
    assert thread_id_sets[0] != thread_id_sets[1]


@pytest.mark.parametrize(
    "spread, stratified", [(50_000, True), (500, True), (499, False)]
)
def test_spread_determines_sampling_strategy(spark, spread, stratified):
    points = make_weighted_points(spark, make_balanced_points(spread))
    seeds = draw_seeds(points, Vocabulary.of(), Settings(spread))
    xs = [x for x, _ in seeds.values()]
    assert list(seeds) == list(range(45)) and xs == sorted(xs)
    assert len(set(seeds.values()) & set(make_balanced_points(spread))) == 45
    assert (set(Counter(xs).values()) == {3}) == stratified
    assert draw_seeds(points, Vocabulary.of(), Settings(spread, seed=1)) != seeds


def test_seeds_are_sampled_from_rows_without_replacement(spark):
    vocabulary = Vocabulary.of(map(str, range(1_500)))
    points = make_weighted_points(
        spark, [(500 * n, y) for n in range(1_500) for y in (0, 0, 0, 1)]
    )
    seeds = draw_seeds(points, vocabulary, Settings(500, k=3_000))
    rare_xs = [x for x, y in seeds.values() if y == 1]
    assert len(set(rare_xs)) == len(rare_xs)
    assert abs(len(rare_xs) - 750) < 80


@pytest.mark.parametrize(
    "points, settings, message",
    [
        (
            make_balanced_points(500)[:44],
            Settings(500),
            "stratified seeding needs 45 points",
        ),
        (
            [p for p in make_balanced_points(500) if p[0]],
            Settings(500),
            "could draw 42",
        ),
        (make_balanced_points(1)[:44], Settings(1), "uniform seeding needs 45 points"),
    ],
)
def test_seeding_raises_on_too_few_points(spark, points, settings, message):
    with pytest.raises(ValueError, match=message):
        draw_seeds(make_weighted_points(spark, points), Vocabulary.of(), settings)


def test_uniform_seeding_accepts_k_not_divisible_by_language_count(spark):
    points = make_weighted_points(spark, make_balanced_points(50_000))
    assert (
        len(
            draw_seeds(points, Vocabulary.of(), Settings(k=44, seeding=Seeding.UNIFORM))
        )
        == 44
    )


def test_compare_seedings_reports_fit_metrics_per_method(spark, small_folder):
    points = [
        (label * 50_000, score)
        for _, label, score in fetch_sql_rows(small_folder, ALL_POINTS_SQL)
    ]
    weighted_points = make_weighted_points(spark, points)
    actual = rows(fits.compare_seedings(spark, small_folder))
    assert {row[0] for row in actual} == set(Seeding) - {Seeding.AUTO}
    for method, *metrics in actual:
        seeds = draw_seeds(weighted_points, Vocabulary.of(), Settings(seeding=method))
        centres, shifts = brute_force.kmeans(points, seeds)
        clusters = brute_force.clusters(points, centres)
        cost = sum(
            brute_force.squared_distance(p, centres[i])
            for i, cluster in clusters.items()
            for p in cluster
        )
        assert metrics == [len(shifts), shifts[-1] < 20, len(clusters), cost]


def test_every_configured_run_is_seeded_or_rejected(spark, odd_folder):
    points_by_id = {
        point_id: point
        for point_id, *point in fetch_sql_rows(odd_folder, ALL_POINTS_SQL)
    }
    seed_rows = sorted(samples.sample_initial_centres(spark, odd_folder).collect())
    rejection_reasons = {
        "flat": "bad_parameters",
        "k40": "k_not_multiple",
        "k450": "too_few_points",
    }
    for name, spread, k in fetch_sql_rows(
        odd_folder, "SELECT run_name, spread, k FROM cluster_runs"
    ):
        seeds = [row for row in seed_rows if row.run_name == name]
        strategy = "uniform" if spread < 500 else "stratified"
        if name in rejection_reasons:
            assert seeds == [
                (name, -1, strategy, rejection_reasons[name], None, None, None)
            ]
            continue
        seed_points = [points_by_id[row.point_id] for row in seeds]
        assert [row[1:4] for row in seeds] == [
            (index, strategy, "ok") for index in range(k)
        ]
        assert [(row.x, row.y) for row in seeds] == [
            (i * spread, score) for i, score in seed_points
        ]
        assert len({row.point_id for row in seeds}) == k
        labels = [label for label, _ in seed_points]
        assert labels == sorted(labels) and set(labels) <= set(range(15))
        assert strategy == "uniform" or set(Counter(labels).values()) == {k // 15}
    seed_id_sets = [
        {row.point_id for row in seed_rows if row.run_name == n}
        for n in ("start_a", "start_b")
    ]
    assert seed_id_sets[0] != seed_id_sets[1]


def test_runs_sample_independently_from_all_rows(spark):
    points = make_scores_df(spark, ((n % 15, n) for n in range(6_000)))
    runs = [RunConfig(f"run {n}", spread=1, k=45) for n in range(40)]
    seed_rows = rows(seed_runs(points, runs, Vocabulary.of()))
    # 1,800 independent draws should cover about 1,560 distinct rows out of 6,000.
    assert len({row[4] for row in seed_rows}) > 1_500
    two_run_seeds_df = seed_runs(
        points, [runs[0], RunConfig("large", spread=1, k=600)], Vocabulary.of()
    )
    assert rows(two_run_seeds_df.filter("run_name = 'run 0'")) == seed_rows[:45]


def test_runs_are_rejected_when_vocabulary_is_empty(spark):
    rejected_df = seed_runs(
        make_scores_df(spark, [(0, 0)]), [RunConfig("a", 1, 1)], Vocabulary.of([])
    )
    assert rows(rejected_df, "status") == [("bad_parameters",)]


def test_distance_based_seeding_stops_when_distinct_points_are_exhausted(spark):
    points = make_weighted_points(spark, [(0, 0), (0, 4), (0, 4), (0, 8), (0, 5)])
    assert farthest_point_seeds(points) == [
        ((0, 4), None),
        ((0, 0), 16),
        ((0, 8), 16),
        ((0, 5), 1),
    ]
    assert len(kmeans_plus_plus_seeds(points)) == 4
    assert farthest_point_seeds(make_weighted_points(spark, [])) == []


def test_weighted_seeds_cover_every_language_first(spark, small_folder):
    seeds = rows(samples.sample_distance_weighted_seeds(spark, small_folder))
    seed_points = [(x, y) for _, x, y, _ in seeds]
    input_points = {
        (label * 50_000, score)
        for _, label, score in fetch_sql_rows(small_folder, ALL_POINTS_SQL)
    }
    assert len(set(seed_points) & input_points) == 45
    assert len({x for x, _ in seed_points[:15]}) == 15
    for index, x, y, distance in seeds[1:]:
        assert distance == min(
            brute_force.squared_distance((x, y), point) for point in seed_points[:index]
        )
    assert rows(samples.sample_distance_weighted_seeds(spark, small_folder)) == seeds


def test_kmeans_plus_plus_samples_in_proportion_to_weight(spark):
    points = [(10**6 * n, y) for n in range(200) for y in (0, 0, 0, 1)]
    seeds = kmeans_plus_plus_seeds(make_weighted_points(spark, points), k=200)
    assert len({seed.place[0] for seed in seeds}) == 200
    assert abs(sum(seed.place[1] for seed in seeds) - 50) < 20
