"""Score questions by their best answer.

Answers are always aggregated to one row per thread before the join to questions. Partial
aggregation reduces even the largest thread to one row per task, and question-answer pairs are
never materialised.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, desc, when

from threadtiers.functions.scalars import clip_lower
from threadtiers.operators.threads import (
    answers,
    flatten_threads,
    is_answer,
    is_question,
    question_ids,
    questions,
    thread_rows,
)
from threadtiers.plans.ordering import top_per_group
from threadtiers.plans.sizing import aggregate_by_key, large_groups, estimate_task_count
from threadtiers.plans.skew import lookup_join
from threadtiers.schemas import POSTING_COLUMNS


def high_score(floor: int | None = 0) -> Column:
    """Clip ``top_score`` to at least ``floor``; by default, a negative top score becomes 0."""
    return clip_lower(col("top_score"), floor).alias("high_score")


def top_scores(postings: DataFrame) -> DataFrame:
    """Return the answers' ``top_score`` per ``question_id``, even if the question is missing."""
    return (
        answers(postings).groupBy("question_id").agg(F.max("score").alias("top_score"))
    )


def answered_questions(postings: DataFrame) -> DataFrame:
    """Return answered question rows, including duplicates, with their ``top_score``."""
    return lookup_join(questions(postings), top_scores(postings), "question_id")


def high_scores(postings: DataFrame, floor: int | None = 0) -> DataFrame:
    """Return distinct answered question records with ``high_score`` and ``top_score``.

    Exact duplicates are removed; records that share an id but differ in other columns are kept.
    """
    records = answered_questions(postings).distinct()
    return records.select(*POSTING_COLUMNS, high_score(floor), "top_score")


def thread_high_scores(postings: DataFrame) -> DataFrame:
    """Compute the ``high_score`` of each answered ``question_id`` in one scan and one shuffle."""
    return (
        thread_rows(postings)
        .groupBy("question_id")
        .agg(
            bool_or(is_question()).alias("is_asked"),
            F.max(when(is_answer(), col("score"))).alias("top_score"),
        )
        .filter(col("is_asked") & col("top_score").isNotNull())
        .select("question_id", high_score())
    )


def score_threads(threads: DataFrame, floor: int | None = 0) -> DataFrame:
    """Compute the ``high_score`` of each distinct question record in nested threads.

    Pairs with a null question or answer score are skipped.
    """
    return (
        flatten_threads(
            threads, {"question": "question", "answer_score": "answer.score"}
        )
        .filter(col("question").isNotNull() & col("answer_score").isNotNull())
        .select("question.*", "answer_score")
        .groupBy(*POSTING_COLUMNS)
        .agg(F.max("answer_score").alias("top_score"))
        .select(*POSTING_COLUMNS, high_score(floor))
    )


def deduplicate_answers(postings: DataFrame) -> DataFrame:
    """Deduplicate answers by ``question_id`` and ``answer_id``, keeping the highest ``score``."""
    scores = _answer_scores(postings)
    n_tasks = estimate_task_count(postings.sparkSession, postings.count())
    return aggregate_by_key(
        scores, ["question_id", "answer_id"], n_tasks, F.max("score").alias("score")
    )


def answer_counts(postings: DataFrame) -> DataFrame:
    """Return the distinct answer id count (``n_answers``) and ``top_score`` per ``question_id``."""
    return (
        deduplicate_answers(postings)
        .groupBy("question_id")
        .agg(count("*").alias("n_answers"), F.max("score").alias("top_score"))
    )


def top_answers(postings: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` answers per question, with rank (``place``) and ``gap`` to the best.

    Each thread is ranked within one partition, and the partition count scales with the input.
    Skewed threads are first reduced to their top ``n`` answers across multiple tasks.
    """

    def select_top_n(scores: DataFrame) -> DataFrame:
        return top_per_group(
            scores, ["question_id"], [desc("score"), "answer_id"], n, "place"
        )

    n_tasks = estimate_task_count(postings.sparkSession, postings.count())
    hot_keys = broadcast(large_groups(answers(postings), ["parent_id"]))
    hot_top_n = select_top_n(
        deduplicate_answers(postings.join(hot_keys, "parent_id", "left_semi"))
    )
    candidates = (
        _answer_scores(postings.join(hot_keys, "parent_id", "left_anti"))
        .unionByName(hot_top_n.drop("place"))
        .repartition(n_tasks, "question_id")
        .groupBy("question_id", "answer_id")
        .agg(F.max("score").alias("score"))
    )
    gap = F.max("score").over(Window.partitionBy("question_id")) - col("score")
    return (
        select_top_n(candidates)
        .select("question_id", "place", "answer_id", "score", gap.alias("gap"))
        .join(question_ids(postings, n_tasks).hint("merge"), "question_id")
    )


def _answer_scores(postings: DataFrame) -> DataFrame:
    return answers(postings).select(
        "question_id", col("id").alias("answer_id"), "score"
    )
