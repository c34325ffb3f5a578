"""Queries that fit clustering models from initial centres and compare the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtiers.clustering import kmeans, kmedians, per_tag, summary
from threadtiers.clustering.studies import Study
from threadtiers.operators.scoring import high_scores
from threadtiers.queries.common import points_and_centres, score_vectors
from threadtiers.sources.catalog import Catalog


def update_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Perform one k-means iteration for the ``mixed`` run and report each centre's shift."""
    return kmeans.update_centres(*points_and_centres(Catalog(spark, folder), "mixed"))


def fit_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Fit integer k-means for the ``wide`` run until convergence or the iteration limit."""
    fit = kmeans.fit_kmeans(*points_and_centres(Catalog(spark, folder), "wide"))
    return fit.centres_frame(spark)


def kmeans_history(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means for the ``near`` run and return each centre's shift per iteration."""
    fit = kmeans.fit_kmeans(*points_and_centres(Catalog(spark, folder), "near"))
    return fit.history_frame(spark).drop("size")


def kmeans_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the ``wide`` run until no point changes cluster, and return the convergence history."""
    return kmeans.trace_until_stable(
        *points_and_centres(Catalog(spark, folder), "wide")
    )


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the ``wide`` run and return the ten points in each cluster farthest from its centre."""
    tables = Catalog(spark, folder)
    points, initial_centres = points_and_centres(tables, "wide")
    centres = kmeans.fit_kmeans(points, initial_centres).centres
    outliers_df = summary.cluster_outliers(
        score_vectors(tables, "wide"), points, centres, "point_id"
    )
    return outliers_df.select("cluster_id", "place", "point_id", "score", "distance")


def fit_kmedians(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-medians for the ``wide`` run, so that the centres are robust to outlier scores."""
    points, centres = points_and_centres(Catalog(spark, folder), "wide")
    fit = kmedians.fit_kmedians(points, centres)
    return kmedians.manhattan_costs(points, fit.centres).withColumn(
        "rounds", lit(fit.iterations)
    )


def kmeans_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three score tiers per tag. Scales to thousands of tags and needs no vocabulary."""
    return per_tag.kmeans_per_tag(high_scores(Catalog(spark, folder).postings()))


def sweep_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep the spread parameter to find where languages begin to share clusters."""
    return _fit_study(Catalog(spark, folder), "spread").language_mixing()


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """Fit several values of k; report the cost curve and the fit with the best variance ratio."""
    return _fit_study(Catalog(spark, folder), "k").separation()


def best_of_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest-cost fit of several initialisations to guard against poor local minima."""
    return _fit_study(Catalog(spark, folder), "start").cheapest_fit()


def compare_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted Rand index between fits from different initial centres."""
    return _fit_study(Catalog(spark, folder), "start").agreement()


def compare_seedings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare seeding strategies by convergence speed and final cost."""
    tables = Catalog(spark, folder)
    results_df = Study.of_seedings(
        tables.score_points(), tables.vocabulary()
    ).outcomes()
    return results_df.withColumnRenamed("run_name", "seeding")


def _fit_study(tables: Catalog, name: str) -> Study:
    return Study.fit(tables.score_points(), tables.runs_with_centres(name))
