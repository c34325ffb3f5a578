"""Tests for large-table query plans, using synthetic rows and lowered size thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.odd_rows import make_update
from tests.support import (
    answer,
    sort_records,
    get_executed_plan,
    make_postings_df,
    question,
    rows,
    count_rows_read,
    make_scores_df,
    parquet_round_trip,
)
from threadtiers import schemas
from threadtiers.clustering import seeding
from threadtiers.jobs import exchange
from threadtiers.jobs.maintenance import HighScoreStore, PostingStore
from threadtiers.operators.features import posting_vectors
from threadtiers.operators.history import high_score_history
from threadtiers.operators.languages import accepted_versus_best
from threadtiers.operators.scoring import deduplicate_answers, top_answers
from threadtiers.operators.threads import question_ids
from threadtiers.plans import sieve, sizing, skew
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import RunConfig
from threadtiers.vocabulary import Vocabulary


@pytest.fixture
def many_keys(no_broadcast, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "_FEW_KEYS", 0)


@pytest.fixture
def joined_rows(many_keys, monkeypatch):
    """Record the row count of each DataFrame checked for hot keys before a shuffle join."""
    row_counts, original_hot_keys = [], skew.hot_keys

    def hot_keys_spy(df, key):
        row_counts.append(df.count())
        return original_hot_keys(df, key)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    return row_counts


def make_single_answer_threads(count):
    """Build questions with ids 1 to `count`, each with one answer whose id is the negated question id."""
    return [
        row for n in range(1, count + 1) for row in (question(n), answer(-n, n, n % 7))
    ]


def make_updates_df(spark, *updates):
    return create_local_dataframe(spark, updates, schemas.POSTING_UPDATES)


@pytest.mark.parametrize("most_words", [20, 1_000], ids=["crowded", "roomy"])
def test_key_filter_join_matches_plain_join(spark, many_keys, monkeypatch, most_words):
    monkeypatch.setattr(sieve, "_MAX_WORDS", most_words)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id - 500 END AS key"
    )
    df = spark.range(12_000, numPartitions=3).selectExpr("id % 2 AS value", key_expr)
    lookup_df = spark.range(-700, 3_500, 7, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS found"
    )
    key_filter = sieve.KeyFilter(lookup_df, "key")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(key_filter.join(df, how)) == rows(df.join(lookup_df, "key", how))


def test_revision_shuffles_only_potentially_affected_rows(spark, tmp_path, joined_rows):
    store = PostingStore(spark, str(tmp_path))
    store.load(make_postings_df(spark, make_single_answer_threads(1_000)))
    store.merge(make_updates_df(spark, make_update(1, answer(-1, 2, 9), 0)))
    revision = store.revision(
        make_updates_df(spark, make_update(2, answer(-1, 3, 8), 1))
    )
    before, after = (Counter(rows(df)) for df in (revision.before, revision.after))
    assert before - after == {answer(-1, 2, 9): 1} and after - before == {
        answer(-1, 3, 8): 1
    }
    assert Counter(make_single_answer_threads(3)[2:]) <= before
    assert max(joined_rows) < 100


def test_batch_scans_stored_postings_twice(spark, tmp_path, many_keys):
    store = PostingStore(spark, str(tmp_path))
    store.load(make_postings_df(spark, make_single_answer_threads(1_000)))
    store.merge(make_updates_df(spark, make_update(1, answer(-1, 2, 9), 0)))
    batch_df = make_updates_df(spark, make_update(2, answer(-1, 3, 8), 1))
    assert (
        4_000
        <= count_rows_read(spark, lambda: store.apply(store.revision(batch_df)))
        < 5_000
    )


def test_loaded_questions_and_answers_are_scanned_separately(
    spark, tmp_path, no_broadcast
):
    postings = parquet_round_trip(
        make_postings_df(spark, make_single_answer_threads(1_000)), tmp_path / "input"
    )
    loaded_df = PostingStore(spark, str(tmp_path / "store")).load(postings)
    assert rows(loaded_df) == rows(postings)
    assert (
        count_rows_read(
            spark, lambda: posting_vectors(loaded_df, Vocabulary.of()).collect()
        )
        == 3_000
    )


@pytest.mark.parametrize("few_keys", [0, 100], ids=["sifted", "broadcast"])
def test_revision_handles_nulls_and_duplicate_ids(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(sieve, "_FEW_KEYS", few_keys)
    unchanged = [question(1, None), question(1, None), question(2), answer(None, 1, 4)]
    replaced = [answer(10, 1, 5), answer(10, 1, 5), answer(10, 2, None), question(10)]
    outdated = [answer(11, 1, 6), answer(12, 1, 7), answer(13, 1, 8)]
    without_thread = [answer(14, None, 9), (15, None, None, 1, 9, None)]
    store = PostingStore(spark, str(tmp_path), fold_share=100)
    store.load(
        make_postings_df(spark, unchanged + replaced + outdated + without_thread)
    )
    earlier_records = [
        answer(11, 2, 1),
        answer(12, 2, 2),
        answer(13, 1, 8),
        answer(None, 2, 3),
    ]
    pending_updates = (
        make_update(n, record, 0, deleted=n == 2)
        for n, record in enumerate(earlier_records)
    )
    store.merge(make_updates_df(spark, *pending_updates))

    new_records = [
        answer(10, None, 0),
        answer(11, 3, 0),
        answer(14, 1, 0),
        answer(None, 1, 0),
    ]
    revision = store.revision(
        make_updates_df(
            spark, *(make_update(n, r, 1) for n, r in enumerate(new_records, 10))
        )
    )
    unchanged += [answer(12, 2, 2), answer(None, 2, 3)]
    assert rows(revision.before) == sort_records(
        [*unchanged, *replaced, answer(11, 2, 1)]
    )
    assert rows(revision.after) == sort_records(unchanged + new_records)
    assert "Join" not in get_executed_plan(revision.after)


@pytest.mark.parametrize(
    "point_id", ["point_id", "point_id % 2"], ids=["unique", "repeated"]
)
def test_seeds_from_top_candidates_match_full_ranking(spark, monkeypatch, point_id):
    points = make_scores_df(spark, ((n % 15, n % 2) for n in range(9_000)))
    points = points.withColumn("point_id", expr(point_id))
    runs = [RunConfig("together", spread=1, k=45), RunConfig("apart", spread=500, k=30)]
    seed_rows = rows(seeding.seed_runs(points, runs, Vocabulary.of()))
    monkeypatch.setattr(seeding, "_SPARE_ROWS", 9_000)
    assert len(seed_rows) == 75 and seed_rows == rows(
        seeding.seed_runs(points, runs, Vocabulary.of())
    )


def test_seeding_sorts_bounded_number_of_rows(spark, monkeypatch):
    row_counts = []
    original_top_per_group = seeding.top_per_group

    def top_per_group_spy(df, *args):
        row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(seeding, "top_per_group", top_per_group_spy)
    points = make_scores_df(spark, ((n % 15, n) for n in range(30_000)))
    runs = [RunConfig("together", spread=1, k=45), RunConfig("apart", spread=500, k=30)]
    assert seeding.seed_runs(points, runs, Vocabulary.of()).count() == 75
    assert sum(row_counts) < 1_500


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 100)


@pytest.mark.parametrize("fold_share", [0, 100], ids=["folded", "pending"])
def test_large_merge_is_split_across_partitions(
    spark, tmp_path, many_keys, small_tasks, fold_share
):
    store = PostingStore(spark, str(tmp_path), fold_share)
    store.load(make_postings_df(spark, map(question, [0, *range(1_000)])))
    updates = (
        make_update(n, question(n, "C#"), 0, deleted=n == 500)
        for n in range(500, 2_500)
    )
    store.merge(make_updates_df(spark, *updates))
    merged_df = store.read_with_origin()
    assert rows(merged_df) == [
        *((*question(n), "kept") for n in [0, *range(500)]),
        *(
            (*question(n, "C#"), "updated" if n < 1_000 else "inserted")
            for n in range(501, 2_500)
        ),
    ]
    if fold_share:
        changed_df = merged_df.withColumn("task", spark_partition_id()).filter(
            "origin <> 'kept'"
        )
        assert max(Counter(rows(changed_df, "task")).values()) < 200


def test_aggregate_by_key_combines_salted_partials_for_hot_key(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id < 100, id, NULL) AS key", "1L AS n"
    )
    counts_df = sizing.aggregate_by_key(skewed_df, ["key"], 5, F.sum("n").alias("n"))
    assert "_salt" in get_executed_plan(counts_df)
    assert rows(counts_df) == [*((key, 1) for key in range(100)), (None, 19_900)]


def test_consolidation_scales_partitions_with_record_count(
    spark, tmp_path, many_keys, small_tasks, monkeypatch
):
    partition_counts = []
    original_spooled = exchange.spooled

    def spooled_spy(df, purpose):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_spooled(df, purpose)

    monkeypatch.setattr(exchange, "spooled", spooled_spy)
    postings = make_postings_df(spark, make_single_answer_threads(999))
    lines = [(0, "a", "1,1,,,0,Java"), (1, "a", "1,1,,,5,Java")]
    lines = create_local_dataframe(spark, lines, schemas.POSTING_LINES)
    archive = create_local_dataframe(spark, [], schemas.THREADS)
    consolidated_df = exchange.consolidate_postings(
        postings, lines, archive, str(tmp_path)
    )
    expected = [
        (*question(1, score=score), score == 0, True, False, 2) for score in (0, 5)
    ]
    expected += [
        (*record, True, False, False, 1)
        for record in make_single_answer_threads(999)[1:]
    ]
    assert rows(consolidated_df) == sort_records(expected)
    assert partition_counts == [20, 20]


def test_consolidation_detects_hot_keys_in_one_scan(spark, tmp_path, no_broadcast):
    postings = make_postings_df(
        spark, [*make_single_answer_threads(1_000), question(1, score=5)]
    )
    postings = parquet_round_trip(postings, tmp_path / "input")
    empty_dfs = [
        create_local_dataframe(spark, [], schema)
        for schema in (schemas.POSTING_LINES, schemas.THREADS)
    ]
    rows_read = count_rows_read(
        spark,
        lambda: exchange.consolidate_postings(postings, *empty_dfs, str(tmp_path)),
    )
    assert rows_read // postings.count() == 5


def test_small_key_filter_broadcasts_without_shuffle(spark, no_broadcast):
    joined_df = sieve.KeyFilter(spark.range(10), "id").join(spark.range(1_000), "left")
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("copies", "versions"),
    [(2, 2), (6_000, 1), (1, 6_000)],
    ids=["even", "copies", "versions"],
)
def test_consolidation_handles_nulls_and_duplicate_ids(
    spark, tmp_path, many_keys, copies, versions
):
    same_id_records = [question(7, None, score) for score in range(versions)]
    null_id_records = [question(None), question(None, "")]
    postings = make_postings_df(spark, same_id_records * copies + null_id_records * 2)
    # Synthetic lines; the last two are intentionally malformed.
    lines = [(0, "a", "1,7,,,0"), (1, "a", ""), (2, "a", None)]
    lines = create_local_dataframe(spark, lines, schemas.POSTING_LINES)
    pairs = [
        {
            "question": dict(zip(schemas.POSTING_COLUMNS, same_id_records[0])),
            "answer": None,
        }
    ]
    archive = create_local_dataframe(
        spark, [(7, pairs), (8, []), (9, None)], schemas.THREADS
    )
    consolidated_df = exchange.consolidate_postings(
        postings, lines, archive, str(tmp_path)
    )
    expected = [
        (*record, True, n == 0, n == 0, versions)
        for n, record in enumerate(same_id_records)
    ]
    expected += [(*record, True, False, False, 1) for record in null_id_records]
    assert rows(consolidated_df) == sort_records(expected)


def test_refresh_shuffles_only_potentially_affected_rows(spark, tmp_path, joined_rows):
    store = HighScoreStore(spark, str(tmp_path))
    store.load(make_postings_df(spark, make_single_answer_threads(1_000)))
    batch_df = make_updates_df(
        spark, make_update(1, answer(-1, 2, 9), 0), make_update(2, answer(-3, 3, -4), 0)
    )
    expected = [(1, 1, None, "removed"), (2, 2, 9, "raised"), (3, 3, 0, "lowered")]
    assert rows(store.refresh(batch_df)) == expected
    assert rows(store.refresh(batch_df)) == []
    assert max(joined_rows) < 100


def test_high_score_history_bounds_partition_size(spark, joined_rows, small_tasks):
    updates = make_updates_df(spark, make_update(1, answer(-1, 2, 9), 0))
    history = high_score_history(
        make_postings_df(spark, make_single_answer_threads(1_000)), updates
    )
    expected = [*((n, 1, n % 7) for n in range(1, 1_001)), (2, 2, 9)]
    assert rows(history, "question_id", "version", "high_score") == sort_records(
        expected
    )
    assert max(Counter(rows(history.select(spark_partition_id()))).values()) < 100
    assert max(joined_rows) < 100


def test_accepted_answer_comparison_scales_partitions_with_row_count(
    spark, no_broadcast, small_tasks
):
    questions_with_accepted = [
        question(1, accepted=-1),
        question(2, accepted=-2),
        question(3, accepted=-4),
    ]
    postings = make_postings_df(
        spark,
        [
            *make_single_answer_threads(998),
            *questions_with_accepted,
            answer(5_000, 2, 6),
        ],
    )
    outcomes = accepted_versus_best(postings, Vocabulary.of())
    assert set(
        re.findall(
            r"hashpartitioning.*answer_id\S+ (\d+)\)", get_executed_plan(outcomes)
        )
    ) == {"20"}
    assert rows(outcomes) == [
        ("Java", "beaten", 1, 4.0),
        ("Java", "best", 1, 0.0),
        ("Java", "none", 998, None),
        ("Java", "not_in_thread", 1, None),
    ]


def test_answer_ranking_bounds_partition_size_for_skewed_thread(spark, small_tasks):
    answers = [answer(n, 1, n - offset) for n in range(2, 1_002) for offset in (0, 5)]
    postings = make_postings_df(spark, [question(1), *answers])
    partition_sizes = Counter(
        rows(deduplicate_answers(postings).select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 100
    assert rows(top_answers(postings)) == [
        (1, n + 1, 1_001 - n, 1_001 - n, n) for n in range(3)
    ]


def test_answer_ranking_scales_partitions_with_thread_count(
    spark, no_broadcast, small_tasks
):
    tied_answers = [
        answer(n, 1, n // 2 - offset) for n in range(2_000, 2_200) for offset in (0, 5)
    ]
    orphans = [answer(4_001, 0, 1), *(answer(n, 9_999, n) for n in range(3_000, 3_200))]
    others = [question(1), question(2), answer(-2, 2, -8), answer(4_000, 2, -1)]
    top_df = top_answers(
        make_postings_df(
            spark,
            [*make_single_answer_threads(1_000), *tied_answers, *orphans, *others],
        )
    )
    expected = [
        (1, 1, 2_198, 1_099, 0),
        (1, 2, 2_199, 1_099, 0),
        (1, 3, 2_196, 1_098, 1),
    ]
    expected += [(2, 2, 4_000, -1, 3), *((n, 1, -n, n % 7, 0) for n in range(2, 1_001))]
    assert rows(top_df) == sort_records(expected)
    assert max(Counter(rows(top_df.select(spark_partition_id()))).values()) < 100


def test_large_groups_returns_only_groups_that_overload_a_task(spark):
    keys_df = spark.range(500_000).selectExpr("if(id < 200000, -1, id % 10) AS key")
    assert rows(sizing.large_groups(keys_df, ["key"])) == [(-1,)]


def test_question_ids_deduplicates_hot_key_with_salting(spark):
    ids_df = question_ids(
        make_postings_df(
            spark, [*[question(1)] * 9_000, *make_single_answer_threads(50)]
        ),
        tasks=5,
    )
    assert "_salt" in get_executed_plan(ids_df)
    assert rows(ids_df) == [(n,) for n in range(1, 51)]
