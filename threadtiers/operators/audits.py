"""Data quality checks for records that the clustering job would drop or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from threadtiers.operators.parsing import inspect_lines
from threadtiers.operators.threads import (
    answers,
    is_answer,
    is_question,
    questions,
    thread_id,
)
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import lookup_join
from threadtiers.schemas import POSTING_COLUMNS
from threadtiers.vocabulary import Vocabulary


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Return the distinct question records that no answer references as its parent."""
    answered_ids = answers(postings).select("question_id").distinct()
    unanswered = lookup_join(
        questions(postings), answered_ids, "question_id", "left_anti"
    )
    return unanswered.distinct().select(*POSTING_COLUMNS)


def orphan_answers(postings: DataFrame) -> DataFrame:
    """Return answers with no parent question, per ``id`` and ``parent_id``, with the ``reason``."""
    answer_rows = postings.filter(is_answer()).select("id", "parent_id", "score")
    reason = when(col("parent_id").isNull(), "no_parent").otherwise(col("reason"))
    return (
        lookup_join(
            answer_rows,
            spooled(_invalid_parents(postings), "parents"),
            "parent_id",
            "left",
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy("id", "parent_id", "reason")
        .agg(F.max("score").alias("score"))
        .select("id", "parent_id", "score", "reason")
    )


def duplicate_ids(postings: DataFrame) -> DataFrame:
    """Report each duplicate ``id`` with its distinct record count and the columns that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    # Count by id first so that full records are compared only for the few duplicate ids.
    counts = postings.groupBy("id").count()
    dup_ids = spooled(counts.filter(col("count") > 1).select("id"), "repeated-ids")
    versions = (
        lookup_join(postings, dup_ids, "id", "left_semi")
        .groupBy(*POSTING_COLUMNS)
        .count()
    )
    differing_cols = (
        when(has_conflict(name), name) for name in POSTING_COLUMNS if name != "id"
    )
    return versions.groupBy("id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        count_if(is_question()).alias("n_question_versions"),
        concat_ws(",", *differing_cols).alias("differing"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report line counts by type, the first malformed ``line_id`` and ``ok`` per ``file_name``."""
    is_malformed = col("reason").isNotNull()
    return (
        inspect_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_question()).alias("n_questions"),
            count_if(is_answer()).alias("n_answers"),
            count_if(~is_question() & ~is_answer()).alias("n_other"),
            count_if(is_malformed).alias("n_malformed"),
            F.min(when(is_malformed, col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("ok", col("n_malformed") == 0)
    )


def vector_funnel(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the lines retained and ``lost`` at each ``stage`` of the feature vector pipeline.

    The lines are parsed once and aggregated by record, then by thread, then globally.
    """
    question_fields = (
        when(is_question(), col(name)).alias(name) for name in POSTING_COLUMNS
    )
    records = (
        inspect_lines(lines)
        .groupBy(
            thread_id().alias("question_id"),
            col("reason").isNull().alias("is_parsed"),
            is_answer().alias("is_answer"),
            *question_fields,
        )
        .agg(count("*").alias("n"))
    )

    def count_if_answered(condition: Column) -> Column:
        return when(bool_or("is_answer"), count_if(condition))

    stages = {
        "lines": F.sum("n"),
        "well_formed": F.sum(when(col("is_parsed"), col("n"))),
        "question_rows": F.sum(when(is_question(), col("n"))),
        "distinct_questions": count_if(is_question()),
        "answered": count_if_answered(is_question()),
        "tagged": count_if_answered(col("tag").isNotNull()),
        "vectors": count_if_answered(vocabulary.contains("tag")),
    }
    threads = records.groupBy("question_id").agg(
        *(n.alias(name) for name, n in stages.items())
    )
    totals = threads.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in stages)
    )
    names = list(stages)
    stage_structs = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            col(name).alias("n"),
            (col(previous) - col(name)).alias("lost"),
        )
        for stage_no, (name, previous) in enumerate(
            zip(names, [names[0], *names]), start=1
        )
    )
    return totals.select(inline(array(*stage_structs)))


def _invalid_parents(postings: DataFrame) -> DataFrame:
    """Return each answer ``parent_id`` that matches no question, with the ``reason``."""
    id_occurrences = postings.select(
        is_question().alias("by_question"),
        posexplode(array("id", when(is_answer(), col("parent_id")))).alias(
            "role", "key"
        ),
    )
    is_posting_id = col("role") == 0
    reason = when(bool_or(is_posting_id), "parent_not_question").otherwise(
        "parent_missing"
    )
    is_invalid = bool_or(~is_posting_id) & ~bool_or(is_posting_id & col("by_question"))
    return (
        id_occurrences.filter(col("key").isNotNull())
        .groupBy(col("key").alias("parent_id"))
        .agg(when(is_invalid, reason).alias("reason"))
        .filter(col("reason").isNotNull())
    )
