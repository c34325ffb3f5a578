"""Queries for sampling and cluster centre initialisation."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering import coreset, distant_seeds, seeding
from threadtiers.functions.randomness import DEFAULT_SEED
from threadtiers.operators import sampling
from threadtiers.queries.common import weighted_scores
from threadtiers.settings import DEFAULT_K
from threadtiers.sources.catalog import Catalog


def sample_exact(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly 45 points."""
    points = Catalog(spark, folder).score_points()
    sample = sampling.sample_exact(points, DEFAULT_K, "point_id", seed)
    return sample.select("draw_no", "point_id", "label_index", "score")


def sample_per_group(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible stratified sample of three points per language, including rare ones."""
    points = Catalog(spark, folder).score_points()
    sample = sampling.sample_per_group(points, "label_index", 3, "point_id", seed)
    return sample.select("label_index", "draw_no", "group_size", "point_id", "score")


def sample_threads(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible 10% sample of postings, keeping questions with their answers."""
    return sampling.sample_threads(Catalog(spark, folder).postings(), 0.1, seed)


def sample_initial_centres(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Validate each configured run and sample initial centres, choosing the sampler by spread."""
    tables = Catalog(spark, folder)
    return seeding.seed_runs(
        tables.score_points(), tables.runs(), tables.vocabulary(), seed
    )


def farthest_point_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Select 45 distinct, well-separated initial centres by farthest-point traversal."""
    points = weighted_scores(Catalog(spark, folder), "wide")
    return distant_seeds.seeds_to_df(spark, distant_seeds.farthest_point_seeds(points))


def sample_distance_weighted_seeds(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 45 initial centres with k-means++, favouring points far from earlier centres."""
    points = weighted_scores(Catalog(spark, folder), "wide")
    seeds = distant_seeds.kmeans_plus_plus_seeds(points, seed=seed)
    return distant_seeds.seeds_to_df(spark, seeds)


def build_point_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a coreset of at most 1,000 weighted points that approximates the clustering cost."""
    tables = Catalog(spark, folder)
    return coreset.build_coreset(tables.score_points(), tables.runs_with_centres())
