"""Batch queries over the ``posting_updates`` change feed."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering.model import ModelStore
from threadtiers.jobs import models
from threadtiers.jobs.maintenance import HighScoreStore, PostingStore
from threadtiers.operators import history, sketches
from threadtiers.operators.updates import apply_changes, latest_updates
from threadtiers.plans.lineage import spooled
from threadtiers.queries.common import output_folder, initial_model
from threadtiers.sources.catalog import Catalog
from threadtiers.sources.table import Table


def merge_posting_updates(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the postings, then merge in inserts, updates and deletes."""
    tables = Catalog(spark, folder)
    store = PostingStore(spark, output_folder(spark, output))
    store.load(tables.postings())
    store.catch_up(tables.posting_updates(), batches)
    return store.read_with_origin()


def refresh_high_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the best answer scores, refresh them from posting updates, and return the changes."""
    tables = Catalog(spark, folder)
    store = HighScoreStore(spark, output_folder(spark, output))
    store.load(tables.postings())
    return store.refresh(tables.posting_updates())


def high_score_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the daily history (SCD Type 2) of each question's best answer score."""
    tables = Catalog(spark, folder)
    history_table = Table(spark, f"{output_folder(spark, output)}/history")
    history_df = history.high_score_history(tables.postings(), tables.posting_updates())
    return history_table.replace(history_df).read()


def refit_after_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a model, refit from its saved centres after applying updates, and report centre drift."""
    tables = Catalog(spark, folder)
    store = ModelStore(spark, f"{output_folder(spark, output)}/model")
    store.save(initial_model(tables, "wide"))
    baseline_fit = models.refit(tables.postings(), store)
    changes_df = spooled(latest_updates(tables.posting_updates()), "changes")
    return models.compare_refits(
        baseline_fit, models.refit(apply_changes(tables.postings(), changes_df), store)
    )


def approx_distinct_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many distinct threads change and need rescoring, per day and trailing week."""
    return sketches.approx_distinct_threads(Catalog(spark, folder).posting_updates())
