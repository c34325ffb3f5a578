"""Build feature vectors for clustering from scored questions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from threadtiers.functions.scalars import clip_lower, assertion_filter
from threadtiers.operators.scoring import answer_counts, high_score, high_scores
from threadtiers.operators.threads import is_answer, questions
from threadtiers.plans.lineage import checkpoint_reliably
from threadtiers.plans.ordering import running_totals
from threadtiers.settings import DEFAULT_SPREAD, FEATURES, validate_spread
from threadtiers.vocabulary import Vocabulary

_ROW_COUNT_ERROR = "expected %d rows, found %d"


def encode_labels(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``label_index``: the vocabulary index of ``tag``, or null if there is no exact match."""
    return rows.withColumn("label_index", vocabulary.index_of("tag"))


def feature_vectors(
    scored: DataFrame, vocabulary: Vocabulary, spread: int = DEFAULT_SPREAD
) -> DataFrame:
    """Return ``id``, ``x`` and ``y`` for each scored question in a known language.

    ``x`` is the language's index times ``spread`` and ``y`` is the high score. A large spread
    keeps languages in separate clusters; a small one allows mixed-language clusters.
    """
    validate_spread(spread)
    encoded = encode_labels(scored.filter(vocabulary.contains("tag")), vocabulary)
    return with_coordinates(encoded, spread, "high_score").select("id", *FEATURES)


def posting_vectors(
    postings: DataFrame, vocabulary: Vocabulary, spread: int = DEFAULT_SPREAD
) -> DataFrame:
    """Score the questions in ``postings`` and return their :func:`feature_vectors`."""
    # Filter early because the optimizer cannot push a predicate down past salting.
    relevant = postings.filter(is_answer() | vocabulary.contains("tag"))
    return feature_vectors(high_scores(relevant), vocabulary, spread)


def with_coordinates(
    rows: DataFrame, spread: int | Column, score: str = "score"
) -> DataFrame:
    """Add ``x`` and ``y`` to rows that have a ``label_index`` and a score."""
    return rows.withColumns({"x": col("label_index") * spread, "y": col(score)})


def weigh_points(rows: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return each distinct point with its row count as ``weight``."""
    return rows.groupBy(*columns).agg(count("*").alias("weight"))


def score_histogram(vectors: DataFrame) -> DataFrame:
    """Return weighted points with ``at_or_below``, the cumulative weight over ``y`` per ``x``."""
    totals = running_totals(checkpoint_reliably(weigh_points(vectors)), ["x"], "y")
    return totals.select("x", "y", "weight", col("weight_so_far").alias("at_or_below"))


def check_row_count(rows: DataFrame, expected: int, strict: bool = False) -> DataFrame:
    """Return one row of ``actual``, ``expected`` and ``ok``. If ``strict``, fail on a mismatch."""
    result = rows.agg(
        count("*").alias("actual"), lit(expected).cast("bigint").alias("expected")
    ).withColumn("ok", col("actual") == col("expected"))
    if strict:
        message = format_string(_ROW_COUNT_ERROR, "expected", "actual")
        return result.filter(assertion_filter(col("ok"), message))
    return result


def require_row_count(actual: int, expected: int | None) -> None:
    """Raise if a precomputed row count differs from ``expected``; ``None`` skips the check."""
    if expected is not None and actual != expected:
        raise ValueError(_ROW_COUNT_ERROR % (expected, actual))


def thread_features(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``question_score``, ``n_answers`` and ``high_score`` per answered question ``id``.

    Both scores are floored at 0. ``extra_aggs`` are additional aggregates over the question's rows.
    """
    question_score = clip_lower(F.max("score")).alias("question_score")
    question_stats = (
        questions(postings).groupBy("question_id").agg(question_score, *extra_aggs)
    )
    return question_stats.join(answer_counts(postings), "question_id").select(
        col("question_id").alias("id"),
        *question_stats.columns[1:],
        "n_answers",
        high_score()
    )
