"""Tests that compare sketch estimates with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

from tests.support import rows, fetch_sql_rows
from threadtiers.operators import sketches
from threadtiers.queries import changes, threads


def test_finds_all_skewed_threads_with_counts_within_error_bound(spark, medium_folder):
    parent_ids_sql = (
        "SELECT parent_id FROM postings WHERE posting_type = 2 AND parent_id NOTNULL"
    )
    answer_counts = Counter(
        parent_id for (parent_id,) in fetch_sql_rows(medium_folder, parent_ids_sql)
    )
    actual = rows(threads.find_skewed_threads(spark, medium_folder))
    assert {
        p for p, n in answer_counts.items() if n * 1_000 >= answer_counts.total()
    } <= {row[0] for row in actual}
    for parent_id, estimate, total in actual:
        assert total == answer_counts.total()
        assert (
            abs(estimate - answer_counts[parent_id])
            <= total / 2_000
            <= answer_counts[parent_id]
        )


def test_finds_skewed_thread_exactly_at_threshold(spark):
    postings = spark.range(400_000).selectExpr(
        "id", "2 AS posting_type", "if(id % 1000 = 0, -1, id) AS parent_id"
    )
    assert rows(sketches.heavy_threads(postings), "parent_id", "total") == [
        (-1, 400_000)
    ]
    assert sketches.heavy_threads(postings.filter("id < 1000")).count() == 1_000
    assert rows(sketches.heavy_threads(postings.filter("id < 0"))) == []


def test_estimates_distinct_updated_threads_per_utc_day(spark, odd_folder):
    threads_by_day = defaultdict(set)
    for day, thread_id in fetch_sql_rows(
        odd_folder,
        """SELECT make_timestamp(epoch_us(changed_at))::DATE,
            CASE posting_type WHEN 1 THEN id WHEN 2 THEN parent_id END AS thread
        FROM posting_updates WHERE thread NOTNULL""",
    ):
        threads_by_day[day].add(thread_id)
    actual = rows(changes.approx_distinct_threads(spark, odd_folder))
    assert [row[0] for row in actual] == sorted(threads_by_day)
    for day, *estimates in actual:
        weekly_threads = set().union(
            *(threads_by_day[day - timedelta(days_ago)] for days_ago in range(7))
        )
        for estimate, exact in zip(
            estimates, (len(threads_by_day[day]), len(weekly_threads))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark,
):
    updates = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "id",
        "1 AS posting_type",
        "bigint(NULL) AS parent_id",
        "timestamp_seconds(array(0, 6, 7)[id % 3] * 86400) AS changed_at",
    )
    actual = rows(sketches.approx_distinct_threads(updates))
    for (_, daily_estimate, weekly_estimate), active_days in zip(
        actual, (1, 2, 2), strict=True
    ):
        assert (
            abs(daily_estimate / 50_000 - 1) < 0.05
            and abs(weekly_estimate / (active_days * 50_000) - 1) < 0.05
        )
    assert (
        rows(sketches.approx_distinct_threads(updates.union(updates).repartition(40)))
        == actual
    )
