"""Reports that compare the vocabulary's languages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, explode, when

from threadtiers.functions.bitsets import bitset_agg, bitset_to_array
from threadtiers.functions.literals import typed_literal
from threadtiers.functions.scalars import percent, power_of_two_floor
from threadtiers.operators.features import weigh_points
from threadtiers.operators.scoring import deduplicate_answers, high_score, top_scores
from threadtiers.operators.threads import (
    answers,
    is_answer,
    is_question,
    questions,
    thread_rows,
)
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.plans.lineage import checkpoint_reliably, spooled
from threadtiers.plans.ordering import running_totals, top_per_group, weighted_medians
from threadtiers.plans.sizing import estimate_task_count
from threadtiers.plans.skew import bounded_join, lookup_join, shuffled_join
from threadtiers.vocabulary import Vocabulary


def language_profile(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Report total and answered question counts and high score statistics per ``label``."""
    rows = _language_questions(_thread_facts(postings, vocabulary), vocabulary)
    histogram = checkpoint_reliably(weigh_points(rows, ["label", "top_score"])).select(
        "*", high_score()
    )
    weight = col("weight")
    is_answered = col("top_score").isNotNull()
    n_answered = F.sum(when(is_answered, weight))
    counts = histogram.groupBy("label").agg(
        F.sum(weight).alias("n_questions"),
        n_answered.alias("n_answered"),
        F.sum(when(col("top_score") < 0, weight)).alias("n_floored"),
        (F.sum(weight.cast("double") * col("high_score")) / n_answered).alias(
            "mean_score"
        ),
    )
    score_stats = weighted_medians(
        histogram.filter(is_answered),
        ["label"],
        "high_score",
        row_bound=histogram.count(),
    ).selectExpr("label", "median AS median_score", "highest AS max_score")
    labels = create_local_dataframe(
        postings.sparkSession, zip(vocabulary.indexes), "label string"
    )
    return (
        labels.join(counts, "label", "left")
        .join(score_stats, "label", "left")
        .fillna(0, ["n_questions", "n_answered", "n_floored"])
    )


def thread_size_histogram(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Report question and answer counts and mean score per ``label`` and power-of-two size bin."""
    per_answer = (
        _thread_facts(postings, vocabulary)
        .groupBy("question_id", "slot", "answer_id")
        .agg(F.max("score").alias("score"))
    )
    return (
        _language_questions(
            per_answer, vocabulary, count("answer_id").alias("n_answers")
        )
        .select("*", power_of_two_floor("n_answers").alias("size_from"), high_score())
        .groupBy("label", "size_from")
        .agg(
            count("*").alias("n_questions"),
            F.sum("n_answers").alias("n_answers"),
            avg("high_score").alias("mean_high_score"),
        )
    )


def top_questions_per_language(
    postings: DataFrame, vocabulary: Vocabulary, n: int = 100
) -> DataFrame:
    """Return the top ``n`` questions per language, ranked by high score.

    Answer ids are counted only for the selected questions, which avoids shuffling all answers.
    """
    answered = _answered_by_language(postings, vocabulary)
    top_n = top_per_group(
        answered, ["label"], [desc("high_score"), "question_id"], n, "place"
    )
    matched_answers = bounded_join(
        answers(postings), top_n, "question_id", n * len(vocabulary)
    )
    best_id = when(col("score") == col("top_score"), col("id"))
    return (
        matched_answers.groupBy("label", "place", "question_id", "high_score")
        .agg(
            count_distinct("id").alias("n_answers"),
            F.min(best_id).alias("best_answer_id"),
        )
        .withColumnRenamed("question_id", "id")
    )


def high_score_percentiles(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each answered question's rank (``place``) and exact percentile within its language.

    Ranks are computed on the score histogram and joined back, which avoids sorting the questions.
    """
    keys = ["label", "high_score"]
    answered = _answered_by_language(postings, vocabulary)
    scored = spooled(
        answered.select(*keys, col("question_id").alias("id")), "scored-questions"
    )
    cumulative_weight = col("weight_so_far")
    total_weight = col("weight_in_all")
    ranks = running_totals(
        checkpoint_reliably(weigh_points(scored, keys)), ["label"], "high_score"
    ).select(
        *keys,
        (total_weight - cumulative_weight + 1).alias("place"),
        percent(cumulative_weight, total_weight).alias("pct_at_or_below"),
    )
    ranked = lookup_join(scored, spooled(ranks, "score-ranks"), keys)
    return ranked.select("label", "id", "high_score", "place", "pct_at_or_below")


def accepted_versus_best(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compare accepted answers with the highest-scoring ones, per ``label`` and ``outcome``."""
    n_tasks = estimate_task_count(postings.sparkSession, postings.count())
    labelled_questions = questions(postings).filter(vocabulary.contains("tag"))
    accepted = (
        shuffled_join(
            labelled_questions, top_scores(postings), "question_id", tasks=n_tasks
        )
        .distinct()
        .withColumnsRenamed({"tag": "label", "accepted_answer_id": "answer_id"})
        .transform(weigh_points, ["question_id", "answer_id", "label", "top_score"])
        .repartition(n_tasks, "question_id", "answer_id")
    )
    gap = col("top_score") - col("score")
    outcome = (
        when(col("answer_id").isNull(), "none")
        .when(gap.isNull(), "not_in_thread")
        .when(gap == 0, "best")
        .otherwise("beaten")
    )
    return (
        accepted.join(
            deduplicate_answers(postings), ["question_id", "answer_id"], "left"
        )
        .groupBy("label", outcome.alias("outcome"))
        .agg(
            F.sum("weight").alias("n"),
            (F.sum(gap.cast("double") * col("weight")) / F.sum("weight")).alias(
                "mean_gap"
            ),
        )
    )


def question_languages(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the lowest ``label_index`` for each ``question_id`` in a known language."""
    labelled = questions(postings).filter(vocabulary.contains("tag"))
    return labelled.groupBy("question_id").agg(
        F.min(vocabulary.index_of("tag")).alias("label_index")
    )


def _thread_facts(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Select each question's language slot and each answer's id and score, keyed by thread."""
    slot = vocabulary.slot_of(vocabulary.index_of("tag"))
    return thread_rows(
        postings.filter(is_answer() | vocabulary.contains("tag"))
    ).select(
        "question_id",
        when(is_question(), slot).alias("slot"),
        when(is_answer(), col("id")).alias("answer_id"),
        when(is_answer(), col("score")).alias("score"),
    )


def _language_questions(
    facts: DataFrame, vocabulary: Vocabulary, *extra_aggs: Column
) -> DataFrame:
    """Return one row per ``question_id`` and ``label``, with ``top_score`` (null if unanswered).

    Aggregating a thread's languages and answers together avoids a join.
    """
    threads = facts.groupBy("question_id").agg(
        bitset_agg("slot", len(vocabulary)).alias("slots"),
        F.max("score").alias("top_score"),
        *extra_aggs,
    )
    labels = typed_literal(list(vocabulary.indexes), "array<string>")
    exploded = threads.select("*", explode(bitset_to_array("slots")).alias("slot"))
    return exploded.withColumn("label", labels[col("slot")]).drop("slots", "slot")


def _answered_by_language(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    rows = _language_questions(_thread_facts(postings, vocabulary), vocabulary)
    return rows.filter(col("top_score").isNotNull()).select("*", high_score())
