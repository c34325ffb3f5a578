"""Queries that run variants of the end-to-end clustering pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtiers.clustering.model import ModelStore
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.summary import centre_costs, cluster_summary
from threadtiers.jobs import clustering, models
from threadtiers.jobs.loading import store_vectors
from threadtiers.jobs.resumable import ResumableFit
from threadtiers.jobs.runs import report_runs
from threadtiers.operators.features import posting_vectors
from threadtiers.queries.common import SPREADS, output_folder, initial_model, text_dump
from threadtiers.settings import CLUSTERS_PER_LANGUAGE, Settings, ShareMode
from threadtiers.sources.catalog import Catalog
from threadtiers.sources.report import format_report_lines


def cluster_postings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cluster a text dump by language and highest answer score (45 clusters by default)."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    vocabulary = tables.vocabulary()
    settings = settings or Settings(k=CLUSTERS_PER_LANGUAGE * len(vocabulary))
    return clustering.cluster_dump(
        spark, text_dump(tables), output, vocabulary, settings, strict=strict
    ).summary_by_seed()


def cluster_postings_mixed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline at spread 1, where seeding is unstratified and clusters span languages."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    return clustering.cluster_postings(
        tables.postings(),
        output,
        tables.vocabulary(),
        Settings(spread=SPREADS["mixed"]),
    ).summary_by_seed()


def cluster_postings_from_centres(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Cluster a text dump from the ``wide`` run's initial centres, without random sampling."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    centres = tables.start_centres("wide")
    return clustering.cluster_dump(
        spark,
        text_dump(tables),
        output,
        tables.vocabulary(),
        centres=centres,
        strict=strict,
    ).summary


def cluster_postings_restart(
    spark: SparkSession, folder: str, output: str | None = None, pause_after: int = 5
) -> DataFrame:
    """Pause a fit and resume it from its checkpoint; the result matches an uninterrupted run."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    initial_run = ResumableFit(spark, output)
    if not initial_run.has_begun():
        initial_centres = tables.start_centres("wide")
        initial_run.begin(
            tables.postings(), tables.vocabulary(), centres=initial_centres
        )
    initial_run.run(pause_after)

    resumed_run = ResumableFit(spark, output)
    fit = resumed_run.run()
    checkpoint_centres = resumed_run.saved_after(pause_after).centres_frame(spark)
    return (
        checkpoint_centres.selectExpr("cluster_id", "x AS saved_x", "y AS saved_y")
        .join(
            centre_costs(resumed_run.points(), fit.centres).drop("cost"), "cluster_id"
        )
        .withColumn("rounds", lit(fit.iterations))
    )


def label_questions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, then write every answered question with its cluster and tier."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    init_model = initial_model(tables, "wide")
    store = ModelStore(spark, f"{output}/model")
    vectors = store_vectors(
        tables.postings(), output, init_model.vocabulary, init_model.spread
    )
    points = WeightedPoints.of(vectors)
    models.train(points, init_model, store)
    return models.label_questions(vectors, store.load(), output, points)


def write_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ``close`` run's summary as a fixed-width text report and as a table."""
    tables = Catalog(spark, folder)
    spread = SPREADS["close"]
    vocabulary = tables.vocabulary()
    points = WeightedPoints.of(posting_vectors(tables.postings(), vocabulary, spread))
    summary = cluster_summary(points, tables.start_centres("close"), vocabulary, spread)
    return format_report_lines(
        clustering.publish_summary(summary, output_folder(spark, output))
    )


def report_configured_runs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    share: ShareMode = "truncated",
) -> DataFrame:
    """Run the pipeline for each configured run and report its final status and clusters.

    The dominant language's share is ``whole_pct``, or ``dominant_pct`` if ``share`` is exact.
    """
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    runs = {run.name: run for run in tables.runs() + tables.runs_with_centres()}
    clusters = report_runs(
        tables.postings(), [*runs.values()], output, tables.vocabulary(), share
    )
    pct = "dominant_pct" if share == "exact" else "int(dominant_pct) AS whole_pct"
    columns = ("run_name", "cluster_id", "status", "rounds", "last_shift")
    return clusters.selectExpr(
        *columns, "dominant_label", pct, "size", "median_score", "max_score"
    )
