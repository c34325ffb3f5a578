"""Queries that fit tiering, clustering and prediction models without predefined initial centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtiers.clustering import bisecting, mixture, thread_groups, tiers
from threadtiers.clustering.summary import centre_costs
from threadtiers.prediction import accepted_answer, high_score
from threadtiers.queries.common import weighted_scores
from threadtiers.sources.catalog import Catalog


def optimal_score_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three optimal score tiers per language, which k-means only approximates."""
    return tiers.optimal_score_tiers(Catalog(spark, folder).score_points())


def score_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixture model on log scores to get three soft score tiers per language."""
    return mixture.fit_score_mixture(Catalog(spark, folder).score_points())


def bisecting_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cluster hierarchy with bisecting k-means, from language groups to score tiers."""
    points = weighted_scores(Catalog(spark, folder), "wide")
    return bisecting.describe_tree(points, bisecting.build_tree(points))


def fit_kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 45 real-valued centres, allocating more to languages with wider score distributions."""
    points = weighted_scores(Catalog(spark, folder), "wide")
    costs_df = centre_costs(points, bisecting.fit_bisecting_centres(points))
    return costs_df.withColumns(
        {name: col(name).cast("double") for name in points.features}
    )


def cluster_thread_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster threads on scaled features: question score, answer count and best answer score."""
    return thread_groups.cluster_threads(Catalog(spark, folder).postings())


def predict_high_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict the best answer score from question score, tag and answer count."""
    return high_score.predict_high_score(Catalog(spark, folder).postings())


def predict_accepted_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on accepted answers and return each answer's probability of being accepted."""
    return accepted_answer.predict_accepted_answer(Catalog(spark, folder).postings())
