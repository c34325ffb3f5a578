"""The fitted clustering model and its versioned storage."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from threadtiers.clustering.kmeans import Fit
from threadtiers.settings import StopRule
from threadtiers.sources.journal import Journal
from threadtiers.vocabulary import Vocabulary


@dataclass(frozen=True)
class Model:
    """Fitted centres with the vocabulary and spread that define their feature space."""

    fit: Fit
    vocabulary: Vocabulary
    spread: int


class ModelStore:
    """Stores model versions as small JSON files. The latest version is the current model."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def save(self, model: Model) -> None:
        self._journal.add(
            {
                "spread": model.spread,
                "vocabulary": dict(model.vocabulary.indexes),
                "stop": asdict(model.fit.stop),
                "iterations": model.fit.iterations,
                "converged": model.fit.converged,
                "centres": dict(model.fit.centres),
            }
        )

    def load(self, version: int | None = None) -> Model:
        """Load the given model ``version`` (1-based), or the latest by default."""
        entry = (
            self._journal.latest() if version is None else self._journal.entry(version)
        )
        if entry is None:
            raise FileNotFoundError(
                f"no model has been saved at {self._journal.folder.path}"
            )
        centres = {
            int(cluster_id): tuple(centre)
            for cluster_id, centre in entry["centres"].items()
        }
        fit = Fit(
            centres, StopRule(**entry["stop"]), entry["iterations"], entry["converged"]
        )
        return Model(fit, Vocabulary(entry["vocabulary"]), entry["spread"])
