"""Data quality queries for postings and tags that clustering drops or double-counts."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.operators import audits, tags
from threadtiers.sources.catalog import Catalog


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """List the questions excluded from scoring because they have no answers."""
    return audits.unanswered_questions(Catalog(spark, folder).postings())


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """List the answers that have no matching question, with the reason for each."""
    return audits.orphan_answers(Catalog(spark, folder).postings())


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids and distinguish exact duplicates from conflicting records."""
    return audits.duplicate_ids(Catalog(spark, folder).postings())


def unknown_tags(spark: SparkSession, folder: str) -> DataFrame:
    """List the unknown tags that exclude answered questions, flagging misspelled language names."""
    tables = Catalog(spark, folder)
    return tags.unknown_tags(tables.postings(), tables.vocabulary())


def encode_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first language in a question's tag list, which whole-string matching misses."""
    tables = Catalog(spark, folder)
    return tags.encode_tag_lists(tables.postings(), tables.vocabulary())


def derive_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a candidate vocabulary from the 15 tags with the most answered questions."""
    tables = Catalog(spark, folder)
    return tags.derive_vocabulary(tables.postings(), tables.vocabulary())
