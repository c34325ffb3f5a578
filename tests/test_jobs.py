"""End-to-end tests for batch jobs: results, persistence, validation and failure recovery."""

import logging
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.odd_rows import make_update
from tests.support import (
    answer,
    sort_records,
    make_postings_df,
    question,
    rows,
    fetch_sql_rows,
)
from threadtiers import schemas
from threadtiers.clustering.kmeans import Fit
from threadtiers.clustering.model import Model, ModelStore
from threadtiers.jobs.clustering import cluster_dump, cluster_postings
from threadtiers.jobs.maintenance import HighScoreStore, PostingStore
from threadtiers.jobs.resumable import ResumableFit
from threadtiers.jobs.runs import report_runs
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.queries import dumps, whole_job
from threadtiers.queries.common_sql import (
    MERGED_POSTINGS,
    posting_points_sql,
    scored_questions_sql,
)
from threadtiers.queries.dumps_sql import FEATURE_VECTORS
from threadtiers.settings import RunConfig, Settings, StopRule
from threadtiers.sources.dump import read_postings
from threadtiers.sources.table import Table
from threadtiers.vocabulary import DEFAULT_LANGUAGES, Vocabulary

SLOW_CONVERGENCE_SCORES = [n * n for n in range(40)]
SLOW_CONVERGENCE_CENTRES = {0: (0, 0), 1: (0, 1), 2: (0, 4)}


@pytest.fixture
def slow_to_settle(spark):
    """Postings that take many iterations to converge from ``SLOW_CONVERGENCE_CENTRES``."""
    threads = (
        (question(n, "JavaScript"), answer(-n, n, s))
        for n, s in enumerate(SLOW_CONVERGENCE_SCORES, 1)
    )
    return make_postings_df(spark, (record for thread in threads for record in thread))


@pytest.mark.parametrize(
    "query, statement, spread",
    [
        (whole_job.cluster_postings, f"({FEATURE_VECTORS})", 50_000),
        (whole_job.cluster_postings_mixed, posting_points_sql(1), 1),
    ],
    ids=["stratified", "uniform"],
)
def test_clustering_job_matches_brute_force_from_same_seeds(
    spark, small_folder, tmp_path, caplog, query, statement, spread
):
    with caplog.at_level(logging.INFO, "threadtiers"):
        actual = rows(query(spark, small_folder, str(tmp_path)))
    points = fetch_sql_rows(small_folder, f"SELECT x, y FROM {statement}")
    seeds = {row[0]: row[1:3] for row in actual}
    assert list(seeds) == list(range(45)) and Counter(seeds.values()) <= Counter(points)
    assert spread == 1 or [x for x, _ in seeds.values()] == [
        n // 3 * spread for n in range(45)
    ]

    centres, shifts = brute_force.kmeans(points, seeds)
    clusters = brute_force.clusters(points, centres)
    expected = [
        brute_force.describe_cluster(clusters.get(i), DEFAULT_LANGUAGES, spread)
        for i in seeds
    ]
    assert [row[3:] for row in actual] == expected
    assert ModelStore(spark, f"{tmp_path}/model").load().fit.centres == centres
    log_lines = [message.splitlines()[0] for message in caplog.messages]
    assert log_lines == [
        f"iteration {n}: total shift {s}, tol 20" for n, s in enumerate(shifts, 1)
    ]

    report = [line for (line,) in Table(spark, f"{tmp_path}/report").read().collect()]
    assert [int(line.split()[1]) for line in report[3:]] == sorted(
        e[3] for e in expected if e[2]
    )


@pytest.mark.parametrize(
    "settings, message",
    [
        (Settings(spread=0), "spread must be at least 1"),
        (Settings(k=44), "no multiple"),
        (Settings(spread=1, k=44), "no multiple"),
        (Settings(k=0), "k must be from 1"),
    ],
)
def test_rejects_invalid_settings_before_reading_input(
    spark, tmp_path, settings, message
):
    with pytest.raises(ValueError, match=message):
        cluster_dump(spark, f"{tmp_path}/absent", str(tmp_path), settings=settings)
    assert list(tmp_path.iterdir()) == []


def test_job_fails_on_row_count_mismatch(slow_to_settle, tmp_path):
    with pytest.raises(ValueError, match="expected 41 rows, found 40"):
        cluster_postings(
            slow_to_settle, str(tmp_path), settings=Settings(expected_rows=41)
        )


def test_model_save_load_round_trip(spark, tmp_path):
    fit = Fit({-3: (0, 2**40), 7: (1, -1)}, StopRule(0.5, 9), iterations=4)
    model = Model(fit, Vocabulary({"C#": 4, "\N{SNOWMAN}": 0}), 20)
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, str(tmp_path)).load()
    ModelStore(spark, str(tmp_path)).save(model)
    assert ModelStore(spark, str(tmp_path)).load() == model


def test_resumed_fit_skips_completed_iterations_and_respects_max_iter(
    spark, slow_to_settle, tmp_path
):
    def make_job():
        return ResumableFit(spark, str(tmp_path))

    make_job().begin(
        slow_to_settle,
        settings=Settings(stop=StopRule(max_iter=4)),
        centres=SLOW_CONVERGENCE_CENTRES,
    )
    assert [step.iteration for step in make_job().run(pause_after=2).steps] == [1, 2]
    final_fit = make_job().run()
    assert [step.iteration for step in final_fit.steps] == [
        3,
        4,
    ] and not final_fit.converged
    expected_centres, _ = brute_force.kmeans(
        [(0, score) for score in SLOW_CONVERGENCE_SCORES],
        SLOW_CONVERGENCE_CENTRES,
        max_iter=4,
    )
    assert final_fit.centres == expected_centres

    files_before = sorted(tmp_path.rglob("*"))
    assert make_job().run().centres == expected_centres
    with pytest.raises(FileExistsError):
        make_job().begin(slow_to_settle, centres=SLOW_CONVERGENCE_CENTRES)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_restarting_finished_job_reports_same_checkpoint(spark, small_folder, tmp_path):
    first_run_df = whole_job.cluster_postings_restart(
        spark, small_folder, str(tmp_path)
    )
    assert first_run_df.filter("rounds > 5 AND saved_y <> y").count()
    rerun_df = whole_job.cluster_postings_restart(spark, small_folder, str(tmp_path))
    assert rows(rerun_df) == rows(first_run_df)


def make_updates_df(spark, *updates):
    return create_local_dataframe(spark, updates, schemas.POSTING_UPDATES)


@pytest.mark.parametrize("fold_share", [0, 100], ids=["folded", "pending"])
def test_merge_handles_late_replayed_and_failed_batches(spark, tmp_path, fold_share):
    store = PostingStore(spark, str(tmp_path), fold_share)
    store.load(make_postings_df(spark, map(question, [1, 1, 2, 2, 3])))
    newer_df = make_updates_df(
        spark,
        make_update(5, question(2, None), 9),
        make_update(6, question(3), 9, deleted=True),
        make_update(7, question(4), 9),
    )
    delay = timedelta(days=2)
    older_df = make_updates_df(
        spark,
        make_update(8, question(2), 1, delay),
        make_update(9, question(3), 1, delay),
    )
    failing_df = older_df.repartition(2).withColumn(
        "tag", expr("string(raise_error('stopped'))")
    )
    for batch_df in (newer_df, older_df, newer_df):
        store.merge(batch_df)
    with pytest.raises(Exception, match="stopped"):
        store.merge(failing_df)

    assert rows(PostingStore(spark, str(tmp_path)).read_with_origin()) == [
        *[(*question(1), "kept")] * 2,
        (*question(2, None), "updated"),
        (*question(4), "inserted"),
    ]
    assert rows(store.read(), "id") == [(1,), (1,), (2,), (4,)]


def test_compaction_clears_pending_changes_and_preserves_origin(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path), fold_share=0)
    store.load(make_postings_df(spark, [question(1)]))
    tombstone = make_update(1, question(1), 1, deleted=True)
    store.merge(make_updates_df(spark, tombstone, make_update(2, question(2), 1)))
    store.merge(
        make_updates_df(
            spark, make_update(3, question(1), 2), make_update(4, question(2), 2)
        )
    )
    assert rows(store.read_with_origin(), "id", "origin") == [
        (1, "updated"),
        (2, "inserted"),
    ]
    assert Table(spark, f"{tmp_path}/changes").folders() == []


def test_incremental_refresh_matches_full_recompute(spark, small, tmp_path):
    store = HighScoreStore(spark, str(tmp_path))
    updates_df = small.posting_updates()
    store.load(small.postings())
    store.refresh(updates_df.filter("update_id % 3 = 0"))
    store.postings.fold()
    store.refresh(updates_df.filter("update_id % 3 = 1"))
    store.refresh(updates_df.filter("update_id % 3 = 2"))
    expected_sql = f"WITH {MERGED_POSTINGS} SELECT DISTINCT id, high_score FROM {scored_questions_sql('merged')}"
    assert rows(Table(spark, f"{tmp_path}/scores").read()) == fetch_sql_rows(
        small.folder, expected_sql
    )


def test_score_refresh_is_idempotent(spark, tmp_path):
    postings_df = make_postings_df(
        spark,
        [question(1), question(2), question(3), answer(11, 1, 5), answer(31, 3, 1)],
    )
    store = HighScoreStore(spark, str(tmp_path))
    store.load(postings_df)
    reparent_update = make_update(1, answer(11, 2, 5), 0)
    changes_df = store.refresh(make_updates_df(spark, reparent_update))
    assert rows(store.refresh(make_updates_df(spark, reparent_update))) == []
    assert rows(changes_df) == [(1, 5, None, "removed"), (2, None, 5, "added")]
    assert rows(store.read()) == [(2, 5), (3, 1)]

    next_batch_df = make_updates_df(spark, make_update(2, answer(11, 3, 5), 1))
    assert rows(store.refresh(next_batch_df)) == [
        (2, 5, None, "removed"),
        (3, 1, 5, "raised"),
    ]


def test_exported_and_quarantined_rows_reconcile_with_source(
    spark, odd_folder, tmp_path
):
    dumps.export_dump(spark, odd_folder, str(tmp_path))
    (dump_path,) = Table(spark, f"{tmp_path}/dump").folders()
    quarantined_rows = rows(
        Table(spark, f"{tmp_path}/quarantine").read().drop("status")
    )
    assert quarantined_rows
    all_rows = sort_records(rows(read_postings(spark, dump_path)) + quarantined_rows)
    assert all_rows == fetch_sql_rows(odd_folder, "SELECT * FROM postings")


def test_run_reaching_max_iter_logs_warning_and_writes_report(
    spark, slow_to_settle, tmp_path, caplog
):
    runs = [
        RunConfig("cut/short", 5, 3, StopRule(max_iter=2), SLOW_CONVERGENCE_CENTRES),
        RunConfig("unseeded", 5, 3),
    ]
    with caplog.at_level(logging.INFO, "threadtiers"):
        actual = rows(
            report_runs(slow_to_settle, runs, str(tmp_path)), "status", "rounds"
        )
    assert actual == [("limit_reached", 2)] * 3 + [("refused", None)]
    assert [record.levelname for record in caplog.records] == [
        "INFO",
        "INFO",
        "WARNING",
    ]
    assert Table(spark, f"{tmp_path}/reports/run-cut%2Fshort").read().count() == 3 + 3
