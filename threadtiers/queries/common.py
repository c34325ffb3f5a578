"""Shared query inputs and defaults."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering.kmeans import Fit
from threadtiers.clustering.model import Model
from threadtiers.clustering.points import WeightedPoints
from threadtiers.operators.features import with_coordinates
from threadtiers.plans.lineage import create_scratch_folder
from threadtiers.settings import DEFAULT_SPREAD, Centres
from threadtiers.sources.catalog import Catalog
from threadtiers.sources.dump import write_lines

# Maps each standard run to the spread that its initial centres assume.
SPREADS = {"wide": DEFAULT_SPREAD, "near": 500, "close": 20, "mixed": 1}


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, or a new temporary folder kept until the application exits."""
    return output or create_scratch_folder(spark, "output")


def text_dump(tables: Catalog) -> str:
    """Write the raw lines in ``posting_lines`` to headerless text files and return their path."""
    path = f"{create_scratch_folder(tables.spark, 'dump')}/lines"
    write_lines(tables.posting_lines(), path)
    return path


def score_vectors(tables: Catalog, run: str) -> DataFrame:
    """Return ``score_points`` with coordinates computed using a standard run's spread."""
    return with_coordinates(tables.score_points(), SPREADS[run])


def weighted_scores(tables: Catalog, run: str) -> WeightedPoints:
    return WeightedPoints.of(score_vectors(tables, run))


def points_and_centres(tables: Catalog, run: str) -> tuple[WeightedPoints, Centres]:
    return weighted_scores(tables, run), tables.start_centres(run)


def initial_model(tables: Catalog, run: str) -> Model:
    """Build an unfitted model from a standard run's initial centres."""
    return Model(Fit(tables.start_centres(run)), tables.vocabulary(), SPREADS[run])
