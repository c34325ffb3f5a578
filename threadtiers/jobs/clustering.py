"""Main job: cluster questions by language and highest answer score, and write a report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering.kmeans import Fit
from threadtiers.clustering.model import Model, ModelStore
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.seeding import draw_seeds, validate_seeding_settings
from threadtiers.clustering.summary import cluster_summary
from threadtiers.jobs.loading import load_dump
from threadtiers.jobs.models import train
from threadtiers.operators.features import posting_vectors, require_row_count
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import Centres, Settings, validate_spread
from threadtiers.sources.report import write_report
from threadtiers.sources.table import Table
from threadtiers.vocabulary import Vocabulary


@dataclass(frozen=True)
class ClusteringResult:
    """The initial centres, fitted model and cluster summary of a job run."""

    seeds: Centres
    model: Model
    summary: DataFrame

    def summary_by_seed(self) -> DataFrame:
        """Return one summary row per centre, with its initial seed. Empty clusters have size 0."""
        rows = ((cluster_id, *coords) for cluster_id, coords in self.seeds.items())
        schema = "cluster_id bigint, seed_x bigint, seed_y bigint"
        seeds_df = create_local_dataframe(self.summary.sparkSession, rows, schema)
        return seeds_df.join(
            self.summary.drop("position"), "cluster_id", "left"
        ).fillna(0, ["size"])


def cluster_dump(
    spark: SparkSession,
    dump_path: str,
    output: str,
    vocabulary: Vocabulary = Vocabulary.of(),
    settings: Settings = Settings(),
    centres: Centres | None = None,
    strict: bool = False,
    numbered: bool = False,
) -> ClusteringResult:
    """Load the text files at ``dump_path`` and run :func:`cluster_postings` on them.

    Malformed lines are quarantined under ``<output>/loaded``, or fail the job if ``strict``.
    If ``numbered``, quarantined records include their line numbers.
    """
    validate_settings(vocabulary, settings, centres)
    postings = load_dump(spark, dump_path, output, strict, numbered).postings()
    return cluster_postings(postings, output, vocabulary, settings, centres)


def cluster_postings(
    postings: DataFrame,
    output: str,
    vocabulary: Vocabulary = Vocabulary.of(),
    settings: Settings = Settings(),
    centres: Centres | None = None,
) -> ClusteringResult:
    """Cluster the answered questions, starting from ``centres`` or from random seeds.

    The postings are read for one join and one aggregation. Seeding, fitting and summarising all
    use the resulting distinct points. The centres and their shifts are logged at every iteration.
    Writes ``model``, ``summary`` and ``report`` under ``output``.
    """
    validate_settings(vocabulary, settings, centres)
    points = WeightedPoints.of(posting_vectors(postings, vocabulary, settings.spread))
    initial_model = initialise_model(points, vocabulary, settings, centres)
    model = train(
        points, initial_model, ModelStore(postings.sparkSession, f"{output}/model")
    )
    fitted_centres = model.fit.centres
    summary_df = cluster_summary(
        points, fitted_centres, vocabulary, settings.spread, settings.share
    )
    return ClusteringResult(
        initial_model.fit.centres, model, publish_summary(summary_df, output)
    )


def publish_summary(summary_df: DataFrame, output: str) -> DataFrame:
    """Write the summary table to ``<output>/summary`` and a text report to ``<output>/report``."""
    stored_df = (
        Table(summary_df.sparkSession, f"{output}/summary").replace(summary_df).read()
    )
    write_report(stored_df, f"{output}/report")
    return stored_df


def validate_settings(
    vocabulary: Vocabulary, settings: Settings, centres: Centres | None
) -> None:
    """Validate settings before any data is read. ``k`` is ignored when ``centres`` is provided."""
    if centres is None:
        validate_seeding_settings(settings, vocabulary)
    else:
        validate_spread(settings.spread)


def initialise_model(
    points: WeightedPoints,
    vocabulary: Vocabulary,
    settings: Settings,
    centres: Centres | None,
) -> Model:
    """Validate the row count, then initialise a model from ``centres`` or from random seeds."""
    require_row_count(points.rows, settings.expected_rows)
    seeds = draw_seeds(points, vocabulary, settings) if centres is None else centres
    return Model(Fit(seeds, settings.stop), vocabulary, settings.spread)
