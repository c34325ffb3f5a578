"""Queries that summarise and evaluate clusters for fixed centres, without fitting."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering import assignment, silhouette, summary
from threadtiers.queries.common import SPREADS, points_and_centres, score_vectors
from threadtiers.sources.catalog import Catalog


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its nearest centre in the ``mixed`` run, with the squared distance."""
    tables = Catalog(spark, folder)
    assigned_df = assignment.assign_clusters(
        score_vectors(tables, "mixed"), tables.start_centres("mixed")
    )
    return assigned_df.select("point_id", "cluster_id", "distance")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each non-empty cluster of the ``mixed`` run."""
    return summary.cluster_sizes(_assigned(Catalog(spark, folder), "mixed"))


def dominant_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent language in each cluster of the ``mixed`` run."""
    return _dominant_languages(Catalog(spark, folder), "mixed").select(
        "cluster_id", "dominant_label"
    )


def dominant_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dominant language's percentage share of each cluster of the ``mixed`` run."""
    return _dominant_languages(Catalog(spark, folder), "mixed").select(
        "cluster_id", "dominant_pct"
    )


def median_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median score in each cluster of the ``mixed`` run."""
    return summary.median_scores(_assigned(Catalog(spark, folder), "mixed"))


def max_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum score in each cluster of the ``mixed`` run."""
    return summary.max_scores(_assigned(Catalog(spark, folder), "mixed"))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the ``mixed`` clusters: dominant language and share, size, median and max score."""
    tables = Catalog(spark, folder)
    points, centres = points_and_centres(tables, "mixed")
    return summary.cluster_summary(
        points, centres, tables.vocabulary(), SPREADS["mixed"]
    )


def cluster_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each cluster of the ``close`` run by language, and each language by cluster."""
    tables = Catalog(spark, folder)
    return summary.language_mix(
        _assigned(tables, "close"), tables.vocabulary(), SPREADS["close"]
    )


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost and mean silhouette coefficient for each cluster of the ``close`` run."""
    return silhouette.cluster_silhouette(
        *points_and_centres(Catalog(spark, folder), "close")
    )


def approx_cluster_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper score percentiles for each cluster of the ``wide`` run."""
    return summary.cluster_quantiles(_assigned(Catalog(spark, folder), "wide"))


def _assigned(tables: Catalog, run: str) -> DataFrame:
    points, centres = points_and_centres(tables, run)
    return points.assign(centres)


def _dominant_languages(tables: Catalog, run: str) -> DataFrame:
    return summary.dominant_languages(
        _assigned(tables, run), tables.vocabulary(), SPREADS[run]
    )
