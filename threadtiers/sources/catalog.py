"""Catalog of input tables, stored in a single directory as ``<name>.parquet``."""

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtiers import schemas
from threadtiers.plans.bounded import collect_bounded
from threadtiers.settings import (
    MAX_CENTRES,
    Centres,
    RunConfig,
    StopRule,
    collect_centres,
)
from threadtiers.vocabulary import Vocabulary

# Run configurations are collected to the driver, so their number is limited.
MAX_RUNS = 1_000


@dataclass(frozen=True)
class Catalog:
    """Reads large tables lazily and collects small parameter tables, enforcing row limits."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        return self._read("postings", schemas.POSTINGS)

    def posting_lines(self) -> DataFrame:
        return self._read("posting_lines", schemas.POSTING_LINES)

    def posting_updates(self) -> DataFrame:
        return self._read("posting_updates", schemas.POSTING_UPDATES)

    def thread_archive(self) -> DataFrame:
        return self._read("thread_archive", schemas.THREADS)

    def score_points(self) -> DataFrame:
        return self._read("score_points", schemas.SCORE_POINTS)

    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_frame(self._read("vocabulary", schemas.VOCABULARY))

    def start_centres(self, run_name: str) -> Centres:
        """Return a run's initial centres, or an empty mapping if it has none."""
        centres_df = self._read("start_centres", schemas.START_CENTRES)
        return collect_centres(centres_df.filter(col("run_name") == run_name))

    def runs(self, study: str | None = None) -> list[RunConfig]:
        """Return run configurations sorted by name, optionally filtered by study."""
        runs_df = self._read("cluster_runs", schemas.CLUSTER_RUNS)
        if study is not None:
            runs_df = runs_df.filter(col("study") == study)
        return [
            RunConfig(row.run_name, row.spread, row.k, StopRule(row.tol, row.max_iter))
            for row in sorted(collect_bounded(runs_df, MAX_RUNS, "runs"))
        ]

    def runs_with_centres(self, study: str | None = None) -> list[RunConfig]:
        """Return the :meth:`runs` that have initial centres, with ``centres`` populated."""
        centres_df = self._read("start_centres", schemas.START_CENTRES)
        centres_by_run = defaultdict(dict)
        for row in sorted(collect_bounded(centres_df, MAX_CENTRES, "start centres")):
            centres_by_run[row.run_name][row.cluster_id] = (row.x, row.y)
        runs = (run for run in self.runs(study) if run.name in centres_by_run)
        return [replace(run, centres=centres_by_run[run.name]) for run in runs]

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
