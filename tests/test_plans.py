"""Test the skew-handling and planning utilities, and the physical plans of the main queries."""

import random
import statistics
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.support import answer, get_executed_plan, make_postings_df, question, rows
from threadtiers.operators.features import posting_vectors
from threadtiers.plans import skew
from threadtiers.plans.bounded import collect_bounded, create_local_dataframe
from threadtiers.plans.lineage import create_scratch_folder, get_checkpoint_dir
from threadtiers.plans.ordering import running_totals, top_per_group, weighted_medians
from threadtiers.plans.skew import bounded_join, hot_keys, lookup_join, add_salt
from threadtiers.queries import centres, changes, languages, samples, threads
from threadtiers.vocabulary import Vocabulary


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame: a third of the rows are duplicates of one key; a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(
        f"{key_expr} AS key", "id % 3 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, skewed, how):
    lookup_df = spark.range(1, 20_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, no_broadcast, configure, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, spark.range(100).toDF("key"), "key", "left")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 30_000 / 4


def test_salting_is_deterministic_when_task_retry_reorders_rows(skewed):
    salt_counts = hot_keys(skewed, ["key"])
    reordered_df = skewed.sortWithinPartitions(desc("key"))
    assert len(salt_counts) == 2
    assert rows(add_salt(skewed, ["key"], salt_counts, {})) == rows(
        add_salt(reordered_df, ["key"], salt_counts, {})
    )


def test_salt_count_scales_with_key_frequency(spark):
    key_expr = (
        "CASE WHEN id % 10 < 7 THEN -1 WHEN id % 10 = 7 THEN -2 ELSE id END AS key"
    )
    assert sorted(
        hot_keys(spark.range(500_000).selectExpr(key_expr), ["key"]).values()
    ) == [8, 64]
    assert (
        hot_keys(spark.range(500_000), ["id"]) == hot_keys(spark.range(0), ["id"]) == {}
    )


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, spark.range(3).selectExpr("int(id) AS key"), "key")


def test_lookup_is_broadcast_only_when_row_bound_is_small(spark, no_broadcast, skewed):
    lookup_df = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(
        bounded_join(skewed, lookup_df, "key", 100)
    )
    assert "Broadcast" not in get_executed_plan(
        bounded_join(skewed, lookup_df, "key", 10**9)
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_returns_top_n_rows_per_group(spark, configure, threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    numbers_df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(numbers_df, ["parity"], [desc("id")], 3, "place")
    assert rows(top_df) == [
        (0, 94, 3),
        (0, 96, 2),
        (0, 98, 1),
        (1, 95, 3),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_running_totals_across_range_buckets(spark):
    boundary_values = [-(2**31), -65537, -65536, -1, 0, 65535, 65536, 2**31 - 1]
    values = sorted({*boundary_values, *range(5, 10**6, 9973)})
    weights = [value % 7 + 1 for value in values]
    histogram_df = create_local_dataframe(
        spark, zip(values, weights), "v bigint, weight bigint"
    )
    expected = [
        (v, running_total, sum(weights))
        for v, running_total in zip(values, accumulate(weights))
    ]
    totals_df = running_totals(histogram_df.withColumn("g", lit("all")), ["g"], "v")
    assert rows(totals_df, "v", "weight_so_far", "weight_in_all") == expected


@pytest.mark.parametrize("row_bound", [None, 1_000])
def test_medians_are_exact_and_truncated_toward_zero(spark, row_bound):
    rng = random.Random(1)
    groups = [[1, 4], [-3, -4], [5], [2**31 - 1, 2**31 - 2], [-(2**31), 2**31 - 1]]
    groups += [
        [rng.randint(-5, 5) * 40_001 for _ in range(size)] for size in range(1, 30)
    ]
    weighted_rows = [
        (g, v, n) for g, values in enumerate(groups) for v, n in Counter(values).items()
    ]
    df = create_local_dataframe(spark, weighted_rows, "g int, v bigint, weight bigint")
    expected = [
        (g, min(v), int(statistics.median(v)), max(v)) for g, v in enumerate(groups)
    ]
    assert rows(weighted_medians(df, ["g"], "v", row_bound)) == expected


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "a")
    second_path = create_scratch_folder(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def mock_cluster_session(conf):
    """Return a mock YARN session and a list recording the paths passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_session_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({})[0])


def test_scoring_shuffles_each_side_once_and_aggregates_before_join(
    spark, small_folder, no_broadcast
):
    plan = get_executed_plan(threads.high_scores(spark, small_folder))
    assert plan.count("Exchange") == 2
    assert plan.index("partial_max") > plan.index("SortMergeJoin")


def test_vocabulary_filter_is_pushed_down_to_scan(spark, small_folder, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "In(tag, [" in get_executed_plan(
        threads.check_row_count(spark, small_folder)
    )


def test_vocabulary_filter_is_pushed_down_through_salted_join(
    spark, tmp_path, configure, no_broadcast
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    records = [question(1, score=n) for n in range(9_000)] + [answer(2, 1, 5)]
    make_postings_df(spark, records).write.parquet(f"{tmp_path}/postings")
    plan = get_executed_plan(
        posting_vectors(spark.read.parquet(f"{tmp_path}/postings"), Vocabulary.of())
    )
    (question_scan,) = (
        line for line in plan.splitlines() if "EqualTo(posting_type,1)" in line
    )
    assert "_salt" in plan and ", In(tag, [" in question_scan


@pytest.mark.parametrize(
    "query",
    [
        threads.check_row_count,
        changes.merge_posting_updates,
        changes.refresh_high_scores,
    ],
)
def test_hot_key_detection_runs_once_per_table_and_key(
    spark, small_folder, no_broadcast, monkeypatch, query
):
    call_counts = Counter()

    def hot_keys_spy(df, key):
        call_counts[frozenset(df.inputFiles()), tuple(key)] += 1
        return hot_keys(df, key)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    query(spark, small_folder)
    assert set(call_counts.values()) == {1}


def test_flatten_threads_prunes_unused_nested_fields(spark, small_folder, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "posting_type" not in get_executed_plan(
        threads.flatten_threads(spark, small_folder)
    )


def test_assignment_plan_has_no_shuffle_join_or_python_udf(spark, small_folder):
    plan = get_executed_plan(centres.assign_clusters(spark, small_folder))
    assert not any(node in plan for node in ("Exchange", "Join", "Python"))


@pytest.mark.parametrize(
    "query",
    [
        samples.sample_per_group,
        threads.top_answers,
        languages.top_questions_per_language,
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_folder, query):
    plan_lines = get_executed_plan(query(spark, small_folder)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
