"""Tests for streaming jobs: arrival order and recovery from crashes between batch write and commit."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.odd_rows import make_update
from tests.support import (
    answer,
    assert_matches_sql,
    sort_records,
    make_postings_df,
    question,
    rows,
    count_rows_read,
    parquet_round_trip,
)
from threadtiers import schemas
from threadtiers.filesystem import Folder
from threadtiers.operators.sampling import sample_per_group
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.plans.lineage import get_checkpoint_dir
from threadtiers.queries import dumps_sql, streams, streams_sql
from threadtiers.sources.journal import Journal
from threadtiers.sources.table import IdRangePartitioner, Table
from threadtiers.streaming.points import StreamingSummary, SeedSampler, StreamingKMeans
from threadtiers.streaming.postings import DumpIngest, HighScoreTracker, PairMatcher
from threadtiers.streaming.replay import read_parquet_stream
from threadtiers.streaming.updates import (
    DailyLanguageScores,
    LatestPostings,
    StreamingReport,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the stream source and runs a job on all available data."""

    def run(job, input_df, transform=lambda stream: stream):
        source_dir = str(tmp_path / "inbox")
        input_df.write.mode("append").parquet(source_dir)
        job.catch_up(transform(read_parquet_stream(spark, source_dir, input_df.schema)))
        return job

    return run


@pytest.fixture
def with_a_crash(deliver, monkeypatch):
    """Stream a DataFrame in two batches, crash after the second batch's first journal write, then restart."""
    original_add = Journal.add

    def add_then_crash(journal, *args):
        original_add(journal, *args)
        raise RuntimeError("simulated crash")

    def run(make_job, input_df, first_batch_filter="hash(*) > 0"):
        deliver(make_job(), input_df.filter(first_batch_filter))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Journal, "add", add_then_crash)
            deliver(make_job(), input_df.filter(~expr(first_batch_filter)))
        return deliver(make_job(), input_df.limit(0))

    return run


def list_intermediate_results(spark):
    checkpoint_dirs = get_checkpoint_dir(spark), spark.sparkContext.getCheckpointDir()
    return [Folder(spark, path).names() for path in checkpoint_dirs]


def test_lines_are_stored_exactly_once(spark, small, output, deliver):
    def fail_on_high_line_ids(lines):
        return lines.filter("assert_true(line_id < 2000, 'simulated crash') IS NULL")

    lines = small.posting_lines()
    job = DumpIngest(spark, output)
    deliver(job, lines.filter("line_id < 1000"))
    remaining_lines = lines.filter("line_id >= 1000").repartitionByRange(4, "line_id")
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(job, remaining_lines, fail_on_high_line_ids)
    assert (
        job.result().count() + job.quarantine().count()
        == lines.filter("line_id < 1000").count()
    )

    deliver(job, lines.limit(0))
    assert_matches_sql(job.result(), small.folder, streams_sql.NUMBERED_POSTINGS)
    assert_matches_sql(job.quarantine(), small.folder, dumps_sql.MALFORMED_LINES)


def test_pairs_are_stored_exactly_once(spark, small, output, with_a_crash):
    job = with_a_crash(lambda: PairMatcher(spark, output), small.postings())
    assert_matches_sql(job.result(), small.folder, streams_sql.DISTINCT_PAIRS)


def test_answer_rows_are_counted_exactly_once(spark, small, output, with_a_crash):
    vocabulary = small.vocabulary()
    job = with_a_crash(
        lambda: HighScoreTracker(spark, output, vocabulary), small.postings()
    )
    assert_matches_sql(job.result(), small.folder, streams_sql.THREAD_SCORES)


def test_latest_postings_recovers_from_crash(spark, small, output, with_a_crash):
    job = with_a_crash(lambda: LatestPostings(spark, output), small.posting_updates())
    assert_matches_sql(job.result(), small.folder, streams_sql.LATEST_RECORDS)


def test_duplicate_updates_are_counted_once(
    spark, small, output, with_a_crash, deliver
):
    def make_job():
        return DailyLanguageScores(spark, output, small.postings(), small.vocabulary())

    with_a_crash(make_job, small.posting_updates())
    job = deliver(make_job(), small.posting_updates())
    assert_matches_sql(job.result(), small.folder, streams_sql.DAILY_LANGUAGE_SCORES)

    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert "RocksDB" in Folder(spark, f"{output}/checkpoint/offsets").read_text("0")


def test_streaming_report_recovers_from_crash(spark, small, output, with_a_crash):
    def make_job():
        centres = small.start_centres("wide")
        return StreamingReport(
            spark, output, small.postings(), centres, small.vocabulary()
        )

    job = with_a_crash(make_job, small.posting_updates())
    assert_matches_sql(job.result(), small.folder, streams_sql.SUMMARY_AFTER_UPDATES)


def test_streaming_summary_recovers_from_crash(spark, small, output, with_a_crash):
    def make_job():
        return StreamingSummary(
            spark, output, small.start_centres("close"), small.vocabulary(), 20
        )

    intermediates_before = list_intermediate_results(spark)
    job = with_a_crash(make_job, small.score_points())
    assert_matches_sql(job.result(), small.folder, streams_sql.NARROW_SPREAD_SUMMARY)
    assert list_intermediate_results(spark) == intermediates_before


def test_streaming_sample_matches_batch_sample(spark, small, output, with_a_crash):
    stream_sample = with_a_crash(
        lambda: SeedSampler(spark, output), small.score_points()
    ).result()
    batch_sample = sample_per_group(small.score_points(), "label_index", 3, "point_id")
    expected = rows(
        batch_sample.withColumnRenamed("group_size", "n_seen"), *stream_sample.columns
    )
    assert (
        rows(stream_sample)
        == rows(streams.stream_seed_sample(spark, small.folder))
        == expected
    )


def test_streaming_kmeans_recovers_from_crash_between_deliveries(
    spark, small, output, with_a_crash
):
    def make_job():
        return StreamingKMeans(spark, output, small.start_centres("wide"))

    job = with_a_crash(
        make_job, small.score_points(), first_batch_filter="month(delivered_on) < 7"
    )
    assert_matches_sql(job.result(), small.folder, streams_sql.CENTRES_BY_DELIVERY)


def test_interrupted_replay_resumes(spark, small, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LatestPostings, "publish", lambda job, batch_df, batch_id: 1 / 0)
        streams.stream_latest_postings(spark, small.folder, output)
    for _ in range(2):
        result = streams.stream_latest_postings(spark, small.folder, output)
        assert_matches_sql(result, small.folder, streams_sql.LATEST_RECORDS)


def test_long_running_job_processes_one_file_per_trigger(
    spark, small, output, tmp_path
):
    small.postings().repartition(3).write.parquet(f"{tmp_path}/inbox")
    stream = read_parquet_stream(
        spark, f"{tmp_path}/inbox", schemas.POSTINGS, maxFilesPerTrigger=1
    )
    job = HighScoreTracker(spark, output, small.vocabulary())
    query = job.start(stream, processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_matches_sql(job.result(), small.folder, streams_sql.THREAD_SCORES)


def test_pair_matcher_buffers_early_answers_and_ignores_duplicates(
    spark, output, deliver
):
    job = PairMatcher(spark, output)
    early_answer = answer(10, 1, 5)
    assert (
        rows(
            deliver(job, make_postings_df(spark, [early_answer, early_answer])).result()
        )
        == []
    )
    assert rows(
        deliver(job, make_postings_df(spark, [question(1), early_answer])).result()
    ) == [(1, 10, 5)]
    duplicate_ids_df = make_postings_df(
        spark, [question(1, "Perl"), early_answer, answer(10, 1, 6)]
    )
    assert rows(deliver(job, duplicate_ids_df).result()) == [(1, 10, 5), (1, 10, 6)]


def test_pair_matcher_reads_batch_and_partitioned_answers_once(spark, output, tmp_path):
    records = [question(0), *(answer(n, n % 2, 5) for n in range(2, 1_002))]
    batch_df = parquet_round_trip(make_postings_df(spark, records), tmp_path / "in")
    job = PairMatcher(spark, output)
    assert 2_000 <= count_rows_read(spark, lambda: job.publish(batch_df, 0)) < 2_500
    assert rows(job.result()) == [(0, n, 5) for n in range(2, 1_002, 2)]
    assert not batch_df.storageLevel.useDisk


def test_pair_matcher_handles_nulls_unknown_types_and_empty_batches(
    spark, output, deliver
):
    job = PairMatcher(spark, output)
    without_thread = [
        question(None),
        answer(9, None, 1),
        (2, 3, None, 1, 0, None),
        (2, *[None] * 5),
    ]
    early_answers = [
        answer(None, 1, 1),
        answer(10, 1, None),
        answer(10, 1, None),
        answer(11, 2, 1),
    ]
    for records in (
        [],
        without_thread,
        early_answers,
        [question(1, None), question(1), answer(1, 1, 7)],
    ):
        deliver(job, make_postings_df(spark, records))
    assert rows(job.result()) == sort_records([(1, None, 1), (1, 10, None), (1, 1, 7)])
    assert rows(Table(spark, f"{output}/waiting").read()) == [(2, 11, 1)]


def test_pair_matcher_evicts_matched_answers_and_bounds_folder_count(
    spark, output, tmp_path
):
    for n in range(20):
        records = [question(n), answer(100 + n, n + 1, 5), answer(100, 1, 5)]
        make_postings_df(spark, records).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/{n}"
        )
    intermediates_before = list_intermediate_results(spark)
    job = PairMatcher(spark, output, IdRangePartitioner("question_id", bits=4))
    job.catch_up(
        read_parquet_stream(
            spark, f"{tmp_path}/inbox", schemas.POSTINGS, maxFilesPerTrigger=1
        )
    )

    tables = {
        name: Table(spark, f"{output}/{name}")
        for name in ("pairs", "waiting", "questions")
    }
    assert tables["pairs"].has_batch(19)
    assert rows(tables["pairs"].read()) == [(n + 1, 100 + n, 5) for n in range(19)]
    assert rows(tables["waiting"].read()) == [(20, 119, 5)]
    for table in tables.values():
        folders_per_range = Counter(
            folder.rpartition("=")[2] for folder in table.folders()
        )
        assert len(folders_per_range) <= 2 and max(folders_per_range.values()) <= 8
    assert list_intermediate_results(spark) == intermediates_before


def test_reading_table_by_path_returns_current_scores(spark, small, output, deliver):
    job = HighScoreTracker(spark, output, small.vocabulary())
    scores_table = Table(spark, f"{output}/scores")
    deliver(job, make_postings_df(spark, [answer(10, 1, -5), question(2)]))
    assert rows(scores_table.read()) == []
    deliver(job, make_postings_df(spark, [question(1, "PHP"), answer(11, 1, -2)]))
    assert [row.asDict() for row in scores_table.read().collect()] == [
        {"question_id": 1, "label_index": 2, "high_score": 0, "n_answer_rows": 2}
    ]


def test_reading_table_by_path_returns_current_records(spark, output, deliver):
    def apply_and_read(*updates):
        deliver(
            LatestPostings(spark, output),
            create_local_dataframe(spark, updates, schemas.POSTING_UPDATES),
        )
        return rows(Table(spark, f"{output}/changes").read().drop("changed_at"))

    assert (
        len(
            apply_and_read(
                make_update(1, question(1), 5), make_update(2, question(2), 5)
            )
        )
        == 2
    )
    assert apply_and_read(make_update(3, question(1), 9, deleted=True)) == [
        (*question(2), 2)
    ]
    late_updates = (
        make_update(3 + n, question(n, "Perl"), 1, timedelta(days=3)) for n in (1, 2)
    )
    assert apply_and_read(*late_updates) == [(*question(2), 2)]


def test_streaming_kmeans_accepts_multi_batch_delivery_but_rejects_late_data(
    spark, output, deliver
):
    def make_point_df(score, day):
        return create_local_dataframe(
            spark, [(score, 0, score, date(2023, 1, day))], schemas.SCORE_POINTS
        )

    job = StreamingKMeans(spark, output, {0: (0, 0), 1: (0, 10)})
    deliver(job, make_point_df(5, day=2))
    deliver(job, make_point_df(6, day=2))
    assert rows(job.result().drop("delivered_on")) == [(0, 0, 5, 1, 1), (1, 0, 6, 1, 1)]
    with pytest.raises(StreamingQueryException, match="came after"):
        deliver(job, make_point_df(7, day=1))
