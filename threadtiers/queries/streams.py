"""Queries that backfill a streaming job from a stored table and return its output.

Each table is replayed in several batches, and the job restarts from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtiers.queries.common import SPREADS, output_folder
from threadtiers.sources.catalog import Catalog
from threadtiers.streaming.points import StreamingSummary, SeedSampler, StreamingKMeans
from threadtiers.streaming.postings import DumpIngest, HighScoreTracker, PairMatcher
from threadtiers.streaming.replay import replay
from threadtiers.streaming.updates import (
    DailyLanguageScores,
    LatestPostings,
    StreamingReport,
)


def stream_read_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse dump lines as they arrive and append them to a postings table exactly once."""
    job = DumpIngest(spark, output_folder(spark, output))
    return replay(Catalog(spark, folder).posting_lines(), job)


def stream_question_answer_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join streaming answers to their questions, regardless of arrival order."""
    job = PairMatcher(spark, output_folder(spark, output))
    return replay(Catalog(spark, folder).postings(), job)


def stream_high_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each question's highest answer score over a stream of postings."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    return replay(
        tables.postings(), HighScoreTracker(spark, output, tables.vocabulary())
    )


def stream_latest_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest record for each changed posting, handling late and duplicate updates."""
    job = LatestPostings(spark, output_folder(spark, output))
    return replay(Catalog(spark, folder).posting_updates(), job)


def stream_daily_language_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate answer activity and top scores by language and day from the change feed."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    job = DailyLanguageScores(spark, output, tables.postings(), tables.vocabulary())
    return replay(tables.posting_updates(), job)


def stream_maintain_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``wide`` run's report as postings are inserted, updated and deleted."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    centres = tables.start_centres("wide")
    job = StreamingReport(
        spark, output, tables.postings(), centres, tables.vocabulary()
    )
    return replay(tables.posting_updates(), job)


def stream_cluster_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign incoming points to the ``close`` run's centres and update the cluster summary."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    centres = tables.start_centres("close")
    job = StreamingSummary(
        spark, output, centres, tables.vocabulary(), SPREADS["close"]
    )
    return replay(tables.score_points(), job)


def stream_seed_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a uniform sample of three points per language over an unbounded stream."""
    job = SeedSampler(spark, output_folder(spark, output))
    return replay(Catalog(spark, folder).score_points(), job)


def stream_kmeans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run single-pass streaming k-means, updating the ``wide`` run's centres after each batch."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    job = StreamingKMeans(spark, output, tables.start_centres("wide"), SPREADS["wide"])
    return replay(tables.score_points(), job, delivery=col("delivered_on"))
