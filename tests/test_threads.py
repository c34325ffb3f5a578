"""Tests for joining, nesting and scoring threads on a small sample dataset."""

import pytest
from pyspark.sql.functions import monotonically_increasing_id, size, spark_partition_id

from tests.support import (
    answer,
    sort_records,
    get_executed_plan,
    make_postings_df,
    question,
    rows,
)
from threadtiers.jobs.loading import store_threads, store_vectors
from threadtiers.operators import features, languages, scoring, tags, threads
from threadtiers.sources.table import Table
from threadtiers.vocabulary import Vocabulary

RECORDS = [
    *[question(1, "Java", score=100), answer(11, 1, 3), answer(12, 1, 9)],
    *[question(2, "JavaScript"), answer(21, 2, -4), answer(22, 2, -1)],
    *[question(3, "Python")],
    *[question(4, "Rust"), answer(41, 4, 5)],
    *[question(5, None), answer(51, 5, 6)],
    *[question(6, "java"), answer(61, 6, 7)],
    *[question(7, "Groovy"), question(7, "Groovy"), answer(71, 7, 2)],
    *[question(8, "PHP"), question(8, "Ruby"), answer(81, 8, 4)],
    *[question(9, "Java"), answer(91, 9, 9)],
    *[answer(92, None, 50), answer(93, 999, 50), (94, 3, None, 1, 50, None)],
]
VECTORS = [
    (1, 50000, 9),
    (2, 0, 0),
    (7, 700000, 2),
    (8, 100000, 4),
    (8, 300000, 4),
    (9, 50000, 9),
]


@pytest.fixture
def postings(spark):
    return make_postings_df(spark, RECORDS)


def test_high_scores_applies_floor_and_groups_by_full_record(postings):
    expected = [(1, 9), (2, 0), (4, 5), (5, 6), (6, 7), (7, 2), (8, 4), (8, 4), (9, 9)]
    assert rows(scoring.high_scores(postings), "id", "high_score") == expected
    assert (2, -1) in rows(
        scoring.high_scores(postings, floor=None), "id", "high_score"
    )


def test_deduplication_ignores_extra_columns(postings):
    numbered_df = postings.withColumn("line_id", monotonically_increasing_id())
    assert rows(features.posting_vectors(numbered_df, Vocabulary.of())) == VECTORS


def test_group_and_flatten_round_trip_preserves_pairs(postings):
    pairs = rows(threads.question_answer_pairs(postings))
    flattened_df = threads.flatten_threads(threads.group_threads(postings)).drop(
        "pair_no"
    )
    assert len(pairs) == 12
    assert rows(flattened_df) == pairs
    assert threads.group_threads(postings).count() == 8


def test_nested_thread_scores_match_flat_posting_scores(postings):
    nested_scores_df = scoring.score_threads(
        threads.group_threads(postings, max_pairs=1)
    )
    assert rows(nested_scores_df) == rows(
        scoring.high_scores(postings).drop("top_score")
    )


def test_large_thread_with_duplicates_is_chunked_by_max_pairs(spark):
    postings = make_postings_df(spark, [question(1)] * 2 + [answer(2, 1, 3)] * 50)
    chunks_df = threads.group_threads(postings, max_pairs=30)
    assert rows(chunks_df.select(size("pairs"))) == [(10,), (30,), (30,), (30,)]
    assert rows(threads.describe_threads(chunks_df)) == [(1, 100, 1, 1, 300)]


def test_check_row_count(postings):
    vectors_df = features.posting_vectors(postings, Vocabulary.of())
    assert rows(features.check_row_count(vectors_df, 6, strict=True)) == [(6, 6, True)]
    assert rows(features.check_row_count(vectors_df.limit(0), 7)) == [(0, 7, False)]
    with pytest.raises(Exception, match="expected 7 rows, found 6"):
        features.check_row_count(vectors_df, 7, strict=True).count()


def test_vectors_are_not_published_on_row_count_mismatch(spark, postings, tmp_path):
    store_vectors(postings, str(tmp_path), Vocabulary.of(), expected_rows=6)
    with pytest.raises(ValueError, match="expected 6 rows, found 2"):
        store_vectors(postings, str(tmp_path), Vocabulary.of(["Java"]), expected_rows=6)
    assert rows(Table(spark, f"{tmp_path}/vectors").read()) == VECTORS


def test_rejects_spread_below_one(postings):
    with pytest.raises(ValueError, match="spread"):
        features.posting_vectors(postings, Vocabulary.of(), spread=0)


def test_labels_allow_special_characters_and_duplicates_keep_first_index(spark):
    labels = ["it's", 'a\\"b', "${x}", "\N{SNOWMAN}", "it's"]
    tagged_df = make_postings_df(
        spark, (question(n, label) for n, label in enumerate(labels))
    )
    encoded_df = features.encode_labels(tagged_df, Vocabulary.of(labels))
    assert rows(encoded_df, "id", "label_index") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
    ]


def test_large_vocabulary_with_non_contiguous_indices(spark):
    vocabulary = Vocabulary({f"L{n}": 10 * n for n in range(130)})
    labels = ["L0", "L63", "L64", "L129"]
    postings = make_postings_df(
        spark, [*(question(1, tag) for tag in labels), answer(2, 1, 7)]
    )
    histogram_df = languages.thread_size_histogram(postings, vocabulary)
    assert rows(histogram_df) == sort_records((label, 1, 1, 1, 7.0) for label in labels)
    assert rows(tags.encode_tag_lists(postings, vocabulary)) == [(1, 0, "L0", 4)]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
@pytest.mark.parametrize("n_questions, n_answers", [(1_500, 1_500), (900, 300)])
def test_thread_with_high_join_fanout_is_distributed_across_partitions(
    spark, configure, broadcast_bytes, n_questions, n_answers
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    records = [question(1, score=n) for n in range(n_questions)]
    records += [answer(-n, 1, 0) for n in range(n_answers)]
    records += [
        row for n in range(2, 30_002) for row in (question(n), answer(-n, n, 0))
    ]
    pairs_df = threads.question_answer_pairs(make_postings_df(spark, records))
    counts_df = (
        pairs_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [count for (count,) in rows(counts_df, "count")]
    assert sum(partition_sizes) == n_questions * n_answers + 30_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_describe_threads_aggregates_all_chunks_of_salted_thread(spark, tmp_path):
    records = [question(1, score=n % 40) for n in range(60)] + [
        question(2),
        answer(3, 2, -5),
    ]
    records += [answer(n % 70, 1, 2) for n in range(80)]
    stats_df = threads.describe_threads(
        store_threads(make_postings_df(spark, records), str(tmp_path))
    )
    unsplit_plan = get_executed_plan(stats_df).split("HashAggregate")[0]
    assert "Expand" not in get_executed_plan(stats_df)
    assert "FileScan" in unsplit_plan and not {"Exchange", "Generate"} & set(
        unsplit_plan.split()
    )
    assert rows(stats_df) == [(1, 4_800, 40, 70, 9_600), (2, 1, 1, 1, -5)]
