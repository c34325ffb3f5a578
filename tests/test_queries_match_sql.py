"""Test each deterministic query against its DuckDB reference SQL, including edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from threadtiers.queries import (
    centres,
    centres_sql,
    changes,
    changes_sql,
    dumps,
    dumps_sql,
    fits,
    fits_sql,
    languages,
    languages_sql,
    learning,
    learning_sql,
    quality,
    quality_sql,
    samples,
    samples_sql,
    streams,
    streams_sql,
    threads,
    threads_sql,
    whole_job,
    whole_job_sql,
)

SQL_BY_QUERY = {
    whole_job.cluster_postings_from_centres: whole_job_sql.DUMP_SUMMARY,
    whole_job.cluster_postings_restart: whole_job_sql.CHECKPOINT_AND_FINAL_CENTRES,
    whole_job.label_questions: whole_job_sql.LABELLED_QUESTIONS,
    whole_job.write_report: whole_job_sql.REPORT_LINES,
    whole_job.report_configured_runs: whole_job_sql.CLUSTERS_BY_RUN,
    dumps.parse_postings: dumps_sql.PARSED_POSTINGS,
    dumps.read_postings: dumps_sql.PARSED_POSTINGS,
    dumps.quarantine_lines: dumps_sql.MALFORMED_LINES,
    dumps.validate_dump_files: dumps_sql.FILE_VERDICTS,
    dumps.feature_vectors: dumps_sql.FEATURE_VECTORS,
    dumps.vector_funnel: dumps_sql.VECTOR_FUNNEL,
    dumps.export_dump: dumps_sql.EXPORTED_LINES,
    dumps.consolidate_postings: dumps_sql.POOLED_POSTINGS,
    threads.questions: threads_sql.QUESTIONS,
    threads.answers: threads_sql.ANSWERS,
    threads.split_postings: threads_sql.QUESTIONS_AND_ANSWERS,
    threads.question_answer_pairs: threads_sql.QUESTION_ANSWER_PAIRS,
    threads.group_threads: threads_sql.THREAD_STATS,
    threads.flatten_threads: threads_sql.FLATTENED_THREADS,
    threads.score_threads: threads_sql.ARCHIVED_HIGH_SCORES,
    threads.high_scores: threads_sql.HIGH_SCORES,
    threads.top_answers: threads_sql.TOP_ANSWERS,
    threads.encode_labels: threads_sql.ENCODED_LABELS,
    threads.check_row_count: threads_sql.VECTOR_COUNT,
    threads.weighted_points: threads_sql.WEIGHTED_POINTS,
    quality.unanswered_questions: quality_sql.UNANSWERED_QUESTIONS,
    quality.orphan_answers: quality_sql.ORPHAN_ANSWERS,
    quality.repeated_ids: quality_sql.DUPLICATE_IDS,
    quality.unknown_tags: quality_sql.UNKNOWN_TAGS,
    quality.encode_tag_lists: quality_sql.TAG_LIST_LANGUAGES,
    quality.derive_vocabulary: quality_sql.DERIVED_VOCABULARY,
    languages.language_profile: languages_sql.LANGUAGE_PROFILE,
    languages.accepted_versus_best: languages_sql.ACCEPTED_VERSUS_BEST,
    languages.top_questions_per_language: languages_sql.TOP_QUESTIONS_PER_LANGUAGE,
    languages.high_score_percentiles: languages_sql.HIGH_SCORE_PERCENTILES,
    languages.thread_size_histogram: languages_sql.THREAD_SIZE_HISTOGRAM,
    languages.delivery_drift: languages_sql.DRIFT_BY_DELIVERY,
    samples.farthest_point_seeds: samples_sql.FARTHEST_POINT_SEEDS,
    centres.assign_clusters: centres_sql.ASSIGNMENTS,
    centres.cluster_sizes: centres_sql.CLUSTER_SIZES,
    centres.dominant_labels: centres_sql.DOMINANT_LABELS,
    centres.dominant_shares: centres_sql.DOMINANT_SHARES,
    centres.median_scores: centres_sql.MEDIAN_SCORES,
    centres.max_scores: centres_sql.MAX_SCORES,
    centres.cluster_summary: centres_sql.CLUSTER_SUMMARY,
    centres.cluster_language_mix: centres_sql.LANGUAGE_MIX,
    centres.cluster_silhouette: centres_sql.SILHOUETTES,
    centres.approx_cluster_quantiles: centres_sql.CLUSTER_QUANTILES,
    fits.update_centres: fits_sql.CENTRE_MOVES,
    fits.fit_kmeans: fits_sql.FITTED_CENTRES,
    fits.kmeans_history: fits_sql.FIT_HISTORY,
    fits.kmeans_until_stable: fits_sql.MEMBERSHIP_HISTORY,
    fits.cluster_outliers: fits_sql.CLUSTER_OUTLIERS,
    fits.fit_kmedians: fits_sql.FITTED_MEDIANS,
    fits.kmeans_per_tag: fits_sql.TIERS_PER_TAG,
    fits.sweep_spread: fits_sql.MIXING_BY_SPREAD,
    fits.choose_k: fits_sql.SEPARATION_BY_K,
    fits.best_of_starts: fits_sql.LOWEST_COST_START,
    fits.compare_clusterings: fits_sql.AGREEMENT_OF_STARTS,
    learning.optimal_score_tiers: learning_sql.OPTIMAL_SCORE_TIERS,
    changes.merge_posting_updates: changes_sql.POSTINGS_AFTER_UPDATES,
    changes.refresh_high_scores: changes_sql.HIGH_SCORE_CHANGES,
    changes.high_score_history: changes_sql.HIGH_SCORE_HISTORY,
    changes.refit_after_updates: changes_sql.CENTRE_DRIFT,
    streams.stream_read_postings: streams_sql.NUMBERED_POSTINGS,
    streams.stream_question_answer_pairs: streams_sql.DISTINCT_PAIRS,
    streams.stream_high_scores: streams_sql.THREAD_SCORES,
    streams.stream_latest_postings: streams_sql.LATEST_RECORDS,
    streams.stream_daily_language_scores: streams_sql.DAILY_LANGUAGE_SCORES,
    streams.stream_maintain_report: streams_sql.SUMMARY_AFTER_UPDATES,
    streams.stream_cluster_summary: streams_sql.NARROW_SPREAD_SUMMARY,
    streams.stream_kmeans: streams_sql.CENTRES_BY_DELIVERY,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder):
    """Run the selected comparisons in a thread pool, as a single query leaves most cores idle."""
    session = spark.newSession()
    # Disable automatic broadcasting so joins are planned as they would be on large tables.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare_with_sql(query):
        assert_matches_sql(query(session, odd_folder), odd_folder, SQL_BY_QUERY[query])

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_queries = (test.callspec.params["query"] for test in module_tests)
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
