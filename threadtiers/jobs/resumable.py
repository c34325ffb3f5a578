"""A checkpointed k-means fit that another application can resume after any interruption."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering.kmeans import Fit, resume_kmeans
from threadtiers.clustering.model import ModelStore
from threadtiers.clustering.points import WeightedPoints
from threadtiers.jobs.clustering import validate_settings, initialise_model
from threadtiers.operators.features import posting_vectors, weigh_points
from threadtiers.settings import Centres, Settings
from threadtiers.sources.table import Table
from threadtiers.vocabulary import Vocabulary


class ResumableFit:
    """Persists a fit's points to ``<path>/points`` and its checkpoints to ``<path>/model``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = path
        self._points = Table(
            spark, f"{path}/points", "x bigint, y bigint, weight bigint"
        )
        self._models = ModelStore(spark, f"{path}/model")
        self._held: WeightedPoints | None = None

    def has_begun(self) -> bool:
        return self._models.exists()

    def begin(
        self,
        postings: DataFrame,
        vocabulary: Vocabulary = Vocabulary.of(),
        settings: Settings = Settings(),
        centres: Centres | None = None,
    ) -> None:
        """Save the weighted points and the initial model. ``postings`` is not needed afterwards."""
        if self.has_begun():
            raise FileExistsError(f"a fit has already begun in {self._folder}")
        validate_settings(vocabulary, settings, centres)
        self._points.replace(
            weigh_points(posting_vectors(postings, vocabulary, settings.spread))
        )
        self._held = None
        self._models.save(
            initialise_model(self.points(), vocabulary, settings, centres)
        )

    def points(self) -> WeightedPoints:
        """Return the saved points, caching them on first use."""
        self._held = self._held or WeightedPoints.hold(self._points.read())
        return self._held

    def saved_after(self, iterations: int) -> Fit:
        """Load the checkpoint at the given iteration count, or the latest if fewer have run."""
        completed_iterations = self._models.load().fit.iterations
        return self._models.load(
            version=1 + min(max(iterations, 0), completed_iterations)
        ).fit

    def run(self, pause_after: int | None = None) -> Fit:
        """Resume from the latest checkpoint, saving a new one after each iteration.

        Iterations are cumulative across runs, for both ``pause_after`` and the iteration limit.
        Running a finished fit is a no-op.
        """
        model = self._models.load()
        if model.fit.is_finished:
            return model.fit
        return resume_kmeans(
            self.points(),
            model.fit,
            pause_after,
            on_step=lambda fit: self._models.save(replace(model, fit=fit)),
        )
