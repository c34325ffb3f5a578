"""Queries for joining questions to answers, scoring and feature encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtiers.jobs import loading
from threadtiers.operators import features, scoring, sketches, threads
from threadtiers.queries.common import output_folder
from threadtiers.sources.catalog import Catalog

# Default expected number of feature vectors for the row count check.
EXPECTED_VECTOR_COUNT = 2_121_822


def questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return question rows, keyed by question id."""
    return threads.questions(Catalog(spark, folder).postings())


def answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return answer rows with a non-null parent id, keyed by that id."""
    return threads.answers(Catalog(spark, folder).postings())


def split_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write question and answer tables keyed by question id, and return their union."""
    postings = Catalog(spark, folder).postings()
    questions_df, answers_df = loading.split_postings(
        postings, output_folder(spark, output)
    )
    columns = ["question_id", "id", "accepted_answer_id", "score", "tag"]
    return questions_df.select(lit("question").alias("kind"), *columns).unionByName(
        answers_df.select(lit("answer").alias("kind"), *columns)
    )


def question_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each question row to its answer rows."""
    pairs = threads.question_answer_pairs(Catalog(spark, folder).postings())
    fields = (col(path).alias(name) for name, path in threads.MAIN_FIELDS.items())
    return pairs.select("question_id", *fields)


def group_threads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write question-answer pairs nested by question id, and return stats per stored thread."""
    postings = Catalog(spark, folder).postings()
    return threads.describe_threads(
        loading.store_threads(postings, output_folder(spark, output))
    )


def flatten_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the archived threads into one row per question-answer pair."""
    return threads.flatten_threads(
        Catalog(spark, folder).thread_archive(), threads.MAIN_FIELDS
    )


def score_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest answer score for each question record in the archived threads."""
    return scoring.score_threads(Catalog(spark, folder).thread_archive())


def high_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest answer score per answered question record, raw and floored at zero."""
    return scoring.high_scores(Catalog(spark, folder).postings())


def top_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three answers per question, with the score gap to the best answer."""
    return scoring.top_answers(Catalog(spark, folder).postings())


def find_skewed_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Find threads that account for at least 0.1% of all answers."""
    return sketches.heavy_threads(Catalog(spark, folder).postings())


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each question row's tag as its vocabulary index."""
    tables = Catalog(spark, folder)
    question_tags = threads.questions(tables.postings()).select("id", "tag")
    return features.encode_labels(question_tags, tables.vocabulary())


def check_row_count(
    spark: SparkSession,
    folder: str,
    expected: int = EXPECTED_VECTOR_COUNT,
    strict: bool = False,
) -> DataFrame:
    """Compare the feature vector count with ``expected``; fail on a mismatch if ``strict``."""
    tables = Catalog(spark, folder)
    vectors = features.posting_vectors(tables.postings(), tables.vocabulary())
    return features.check_row_count(vectors, expected, strict)


def weighted_points(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate feature vectors into distinct weighted points (a score histogram per language)."""
    tables = Catalog(spark, folder)
    vectors = features.posting_vectors(tables.postings(), tables.vocabulary())
    return features.score_histogram(vectors)
