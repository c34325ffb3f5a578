"""Refit a saved model on new postings, and use it to label questions."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from threadtiers.clustering.kmeans import fit_kmeans
from threadtiers.clustering.model import Model, ModelStore
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.summary import centre_costs
from threadtiers.operators.features import posting_vectors
from threadtiers.plans.skew import bounded_join
from threadtiers.sources.table import Table


def train(
    points: WeightedPoints, initial_model: Model, model_store: ModelStore
) -> Model:
    """Fit k-means from the centres of ``initial_model`` and save the result as the latest model."""
    trained_model = replace(
        initial_model,
        fit=fit_kmeans(points, initial_model.fit.centres, initial_model.fit.stop),
    )
    model_store.save(trained_model)
    return trained_model


def refit(postings: DataFrame, model_store: ModelStore) -> DataFrame:
    """Refit the latest saved model on ``postings``, warm-starting from its centres, and save it.

    Returns each cluster's new centre and ``size``, and the iteration count as ``rounds``.
    """
    saved_model = model_store.load()
    points = WeightedPoints.of(
        posting_vectors(postings, saved_model.vocabulary, saved_model.spread)
    )
    fit = train(points, saved_model, model_store).fit
    cluster_sizes = centre_costs(points, fit.centres).drop("cost")
    return cluster_sizes.withColumn("rounds", lit(fit.iterations))


def compare_refits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two :func:`refit` results on ``cluster_id``, prefixing ``before`` columns with ``old_``."""
    old_clusters = before.select(
        "cluster_id", *(col(c).alias(f"old_{c}") for c in ("x", "y", "size"))
    )
    return old_clusters.join(after, "cluster_id")


def label_questions(
    vectors: DataFrame,
    model: Model,
    output_dir: str,
    points: WeightedPoints | None = None,
) -> DataFrame:
    """Write each question's ``label``, ``cluster_id`` and ``tier`` to ``<output_dir>/labelled``.

    Tiers rank the clusters containing a language's questions by centre score, starting at 1.
    ``vectors`` must use the model's vocabulary and spread. Pass their ``points`` if precomputed.
    """
    points = points or WeightedPoints.of(vectors)
    assignments = points.assign(model.fit.centres)
    tier_window = Window.partitionBy("x").orderBy(col("centre")[1], "cluster_id")
    tiers = (
        assignments.select("x", "cluster_id", "centre")
        .distinct()
        .select(
            "x",
            "cluster_id",
            model.vocabulary.label_of(expr(f"x DIV {model.spread}")).alias("label"),
            row_number().over(tier_window).alias("tier"),
        )
    )
    max_tier_rows = len(model.vocabulary) * len(model.fit.centres)
    tiered_points = bounded_join(assignments, tiers, ["x", "cluster_id"], max_tier_rows)
    labelled = bounded_join(
        vectors, tiered_points, points.features, points.distinct
    ).select("id", "label", col("y").alias("high_score"), "cluster_id", "tier")
    return (
        Table(vectors.sparkSession, f"{output_dir}/labelled").replace(labelled).read()
    )
