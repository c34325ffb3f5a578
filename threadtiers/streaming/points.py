"""Streaming jobs that summarise, sample and cluster score points."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit

from threadtiers.clustering.points import SufficientStats, WeightedPoints
from threadtiers.clustering.summary import cluster_summary
from threadtiers.functions.randomness import DEFAULT_SEED
from threadtiers.operators.features import weigh_points, with_coordinates
from threadtiers.operators.sampling import sample_up_to
from threadtiers.plans.bounded import collect_bounded
from threadtiers.plans.ordering import top_per_group
from threadtiers.settings import DEFAULT_SPREAD, Centres
from threadtiers.sources.journal import Journal
from threadtiers.sources.table import Table
from threadtiers.streaming.job import PublishingJob
from threadtiers.vocabulary import Vocabulary

_MAX_DELIVERIES_PER_BATCH = 100_000


class StreamingSummary(PublishingJob):
    """Publishes the cluster summary for fixed centres after each batch.

    The state is a count per distinct point, which is enough to compute an exact median.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centres: Centres,
        vocabulary: Vocabulary,
        spread: int,
    ):
        super().__init__(spark, output)
        self._centres = centres
        self._vocabulary = vocabulary
        self._spread = spread
        self._summary = Table(
            spark,
            f"{output}/summary",
            "cluster_id bigint, dominant_label string, dominant_pct double, size bigint, "
            "median_score bigint, max_score bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return weigh_points(with_coordinates(stream_df, self._spread))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        points = WeightedPoints.hold(batch_df)
        summary_df = cluster_summary(
            points, self._centres, self._vocabulary, self._spread
        )
        self._summary.replace(summary_df, batch_id)

    def result(self) -> DataFrame:
        return self._summary.read()


class SeedSampler(PublishingJob):
    """Publishes a uniform reservoir sample of each language's rows after each batch.

    The sample is the first ``n`` rows in a seeded random order, so each update needs only the
    previous sample and the new batch, and matches what a batch job would draw from the same rows.
    """

    def __init__(
        self, spark: SparkSession, output: str, n: int = 3, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, output)
        self._n = n
        self._seed = seed
        self._sample = Table(
            spark,
            f"{output}/sample",
            "label_index bigint, draw_no int, n_seen bigint, point_id bigint, score bigint, "
            "delivered_on date",
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        reservoir_df = self._sample.read()
        counts_df = batch_df.select("label_index", lit(1).alias("n_seen")).unionByName(
            reservoir_df.filter(col("draw_no") == 0).select("label_index", "n_seen")
        )
        totals_df = counts_df.groupBy("label_index").agg(
            F.sum("n_seen").alias("n_seen")
        )
        candidates_df = batch_df.unionByName(reservoir_df.select(batch_df.columns))
        sample_df = sample_up_to(
            candidates_df, "label_index", self._n, "point_id", self._seed
        )
        self._sample.replace(sample_df.join(totals_df, "label_index"), batch_id)

    def result(self) -> DataFrame:
        return self._sample.read()


@dataclass(frozen=True)
class _KMeansState:
    """Streaming k-means state after processing some or all of the points delivered on ``day``.

    ``before`` holds the centres prior to that delivery, ``new`` counts its points per cluster, and
    ``totals`` holds cumulative statistics for all points assigned so far.
    """

    before: Centres
    batch: int = -1
    day: date = date.min
    totals: dict[int, SufficientStats] = field(default_factory=dict)
    new: dict[int, int] = field(default_factory=dict)

    @property
    def centres(self) -> Centres:
        return {
            **self.before,
            **{i: stats.truncated_mean() for i, stats in self.totals.items()},
        }

    def after(self, points: WeightedPoints, batch_id: int, day: date) -> _KMeansState:
        previous_centres, new_counts = (
            (self.before, dict(self.new)) if day == self.day else (self.centres, {})
        )
        totals = dict(self.totals)
        for i, stats in points.totals(previous_centres).items():
            totals[i] = totals[i] + stats if i in totals else stats
            new_counts[i] = new_counts.get(i, 0) + stats.size
        return _KMeansState(previous_centres, batch_id, day, totals, new_counts)

    def to_entry(self) -> dict:
        centres = [
            {
                "cluster_id": i,
                "x": x,
                "y": y,
                "n_new": self.new.get(i, 0),
                "n_total": self.totals[i].size if i in self.totals else 0,
                "sums": self.totals[i].sums if i in self.totals else None,
                "before": self.before[i],
            }
            for i, (x, y) in self.centres.items()
        ]
        return {
            "batch": self.batch,
            "delivered_on": self.day.isoformat(),
            "centres": centres,
        }

    @classmethod
    def from_entry(cls, entry: dict) -> _KMeansState:
        centres = {centre["cluster_id"]: centre for centre in entry["centres"]}
        return cls(
            {i: tuple(c["before"]) for i, c in centres.items()},
            entry["batch"],
            date.fromisoformat(entry["delivered_on"]),
            {
                i: SufficientStats(c["n_total"], tuple(c["sums"]))
                for i, c in centres.items()
                if c["n_total"]
            },
            {i: c["n_new"] for i, c in centres.items()},
        )


class StreamingKMeans(PublishingJob):
    """Updates the centres with each delivery of points, without reprocessing earlier deliveries.

    Points are assigned using the centres from before their delivery. Each centre is then updated
    to the truncated mean of all points assigned to it so far, and saved. A batch may contain
    several deliveries or part of one, but they must arrive in ascending ``delivered_on`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centres: Centres,
        spread: int = DEFAULT_SPREAD,
    ):
        super().__init__(spark, output)
        self._start = centres
        self._spread = spread
        self._journal = Journal(spark, f"{output}/centres")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_coordinates(stream_df, self._spread).select(
            "delivered_on", "x", "y"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        points = WeightedPoints.of(batch_df, by=["delivered_on"])
        days_df = points.frame.select("delivered_on").distinct()
        entry = self._journal.latest()
        state = _KMeansState.from_entry(entry) if entry else _KMeansState(self._start)
        for (day,) in sorted(
            collect_bounded(days_df, _MAX_DELIVERIES_PER_BATCH, "deliveries")
        ):
            if (batch_id, day) <= (state.batch, state.day):
                continue
            if day < state.day:
                raise ValueError(
                    f"points of {day} came after the delivery of {state.day}"
                )
            state = state.after(
                points.subset(col("delivered_on") == day), batch_id, day
            )
            self._journal.add(state.to_entry())

    def result(self) -> DataFrame:
        """Return the centres after each delivery, with their new and cumulative point counts."""
        entries_df = self._journal.frame(
            "batch bigint, delivered_on date, centres array<struct<"
            "cluster_id: bigint, x: bigint, y: bigint, n_new: bigint, n_total: bigint>>"
        )
        latest_df = top_per_group(
            entries_df, ["delivered_on"], [desc("batch")], 1, "age"
        )
        return latest_df.select("delivered_on", inline("centres"))
