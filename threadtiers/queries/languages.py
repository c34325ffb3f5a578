"""Queries that compare languages."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.operators import drift, languages
from threadtiers.sources.catalog import Catalog


def language_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and answered question counts and best answer score statistics per language."""
    tables = Catalog(spark, folder)
    return languages.language_profile(tables.postings(), tables.vocabulary())


def accepted_versus_best(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often the accepted answer is also the highest-scoring one, per language."""
    tables = Catalog(spark, folder)
    return languages.accepted_versus_best(tables.postings(), tables.vocabulary())


def top_questions_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 questions per language by best answer score."""
    tables = Catalog(spark, folder)
    return languages.top_questions_per_language(tables.postings(), tables.vocabulary())


def high_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank answered questions within each language to make scores comparable across languages."""
    tables = Catalog(spark, folder)
    return languages.high_score_percentiles(tables.postings(), tables.vocabulary())


def thread_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a thread size histogram per language, with the mean best answer score per bucket."""
    tables = Catalog(spark, folder)
    return languages.thread_size_histogram(tables.postings(), tables.vocabulary())


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each delivery's score drift from earlier ones to show when tiers need refitting."""
    return drift.delivery_drift(Catalog(spark, folder).score_points())
