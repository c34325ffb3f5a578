"""Studies that fit several k-means runs together on the same scores and compare the results.

The scores are read once. Each run gets its own copy of the distinct points at its own spread, and
every pass updates all unfinished runs. Ranking uses exact arithmetic, so rounding cannot cause ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping_id,
    posexplode,
    struct,
)

from threadtiers.clustering.kmeans import Fit, fit_many
from threadtiers.clustering.points import SufficientStats, WeightedPoints
from threadtiers.clustering.seeding import draw_seeds
from threadtiers.clustering.summary import describe_clusters
from threadtiers.functions.literals import typed_literal
from threadtiers.functions.nearest import Coordinates
from threadtiers.functions.scalars import percent
from threadtiers.operators.features import weigh_points, with_coordinates
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import RunConfig, Seeding, Settings, ShareMode
from threadtiers.vocabulary import Vocabulary

_SCORE_COLUMNS = ("label_index", "score")


@dataclass(frozen=True)
class Study:
    """Completed fits for a set of runs. A point's ``run`` column is an index into ``runs``."""

    runs: Sequence[RunConfig]
    fits: Sequence[Fit]
    points: WeightedPoints

    @classmethod
    def fit(cls, score_points: DataFrame, runs: Iterable[RunConfig]) -> Study:
        """Fit each run that has initial centres on rows of ``label_index`` and ``score``."""
        return cls._fit_weighted(weigh_points(score_points, _SCORE_COLUMNS), runs)

    @classmethod
    def of_seedings(
        cls,
        score_points: DataFrame,
        vocabulary: Vocabulary,
        settings: Settings = Settings(),
    ) -> Study:
        """Fit the vocabulary's languages once per seeding method, naming each run after its method."""
        known_df = score_points.filter(vocabulary.has_index("label_index"))
        points = WeightedPoints.of(
            with_coordinates(known_df, settings.spread), by=_SCORE_COLUMNS
        )

        def build_run_config(method: Seeding) -> RunConfig:
            seeds = draw_seeds(points, vocabulary, replace(settings, seeding=method))
            return RunConfig(
                method.value, settings.spread, settings.k, settings.stop, seeds
            )

        methods = (method for method in Seeding if method is not Seeding.AUTO)
        return cls._fit_weighted(points.frame, map(build_run_config, methods))

    @classmethod
    def _fit_weighted(cls, scores: DataFrame, runs: Iterable[RunConfig]) -> Study:
        runs = sorted((run for run in runs if run.centres), key=lambda run: run.name)
        spreads = typed_literal([run.spread for run in runs], "array<bigint>")
        replicated_df = scores.select("*", posexplode(spreads).alias("run", "spread"))
        points = WeightedPoints.hold(with_coordinates(replicated_df, col("spread")))
        initial_fits = [Fit(run.centres, run.stop) for run in runs]
        return cls(
            runs,
            fit_many(points, "run", initial_fits, [run.name for run in runs]),
            points,
        )

    def clusters(self, vocabulary: Vocabulary, share: ShareMode = "exact") -> DataFrame:
        """Return summary statistics for each ``run``'s non-empty clusters."""
        return describe_clusters(
            self._assigned(), ["run"], vocabulary, share, self.points.distinct
        )

    def outcomes(self) -> DataFrame:
        """Return each run's ``rounds``, non-empty cluster count and ``cost`` around its centres."""
        rows = (
            (
                run.name,
                fit.iterations,
                fit.converged,
                len(run_stats),
                float(
                    sum(
                        _sum_squared_distances(stats, fit.centres[i])
                        for i, stats in run_stats.items()
                    )
                ),
            )
            for run, fit, run_stats in zip(self.runs, self.fits, self._totals())
        )
        schema = "run_name string, rounds int, converged boolean, n_clusters int, cost double"
        return self._frame(rows, schema)

    def language_mixing(self) -> DataFrame:
        """Return each run's cluster count, mixed-language cluster count and purity percentage."""
        clusters = (
            self._assigned()
            .groupBy("run", "cluster_id", "label_index")
            .agg(F.sum("weight").alias("n"))
            .groupBy("run", "cluster_id")
            .agg(F.max("n").alias("dominant"), F.sum("n").alias("size"))
        )
        purity_df = clusters.groupBy("run").agg(
            count("*").cast("int").alias("n_clusters"),
            count_if(col("dominant") < col("size")).cast("int").alias("n_mixed"),
            percent(F.sum("dominant"), F.sum("size")).alias("purity_pct"),
        )
        run_rows = (
            (run_index, run.name, run.spread, fit.iterations, fit.converged)
            for run_index, (run, fit) in enumerate(zip(self.runs, self.fits))
        )
        schema = (
            "run int, run_name string, spread bigint, rounds int, converged boolean"
        )
        joined_df = self._frame(run_rows, schema).join(purity_df, "run", "left")
        return joined_df.fillna(0, ["n_clusters", "n_mixed"]).drop("run")

    def separation(self) -> DataFrame:
        """Return each run's cost and Calinski-Harabasz ratio. ``is_best`` marks the highest ratio."""
        stats_by_run = [list(run_stats.values()) for run_stats in self._totals()]
        ratios = [_variance_ratio(run_stats) for run_stats in stats_by_run]
        valid_indexes = [
            run_index for run_index, ratio in enumerate(ratios) if ratio is not None
        ]
        best_index = max(valid_indexes, key=ratios.__getitem__, default=None)
        rows = (
            (
                run.name,
                len(run.centres),
                len(run_stats),
                float(sum(stats.scatter() for stats in run_stats)),
                None if ratio is None else float(ratio),
                run_index == best_index,
            )
            for run_index, (run, run_stats, ratio) in enumerate(
                zip(self.runs, stats_by_run, ratios)
            )
        )
        return self._frame(
            rows,
            "run_name string, n_centres int, n_clusters int, cost double, "
            "variance_ratio double, is_best boolean",
        )

    def cheapest_fit(self) -> DataFrame:
        """Return the centres of the run with the lowest total cost, with ``size`` and ``cost``."""
        candidates = []
        for run, fit, run_stats in zip(self.runs, self.fits, self._totals()):
            costs = {
                i: _sum_squared_distances(stats, fit.centres[i])
                for i, stats in run_stats.items()
            }
            rows = [
                (
                    i,
                    run.name,
                    *centre,
                    run_stats[i].size if i in run_stats else 0,
                    float(costs.get(i, 0)),
                )
                for i, centre in fit.centres.items()
            ]
            candidates.append((sum(costs.values()), run.name, rows))
        return self._frame(
            min(candidates)[-1] if candidates else [],
            "cluster_id bigint, run_name string, x bigint, y bigint, size bigint, cost double",
        )

    def agreement(self) -> DataFrame:
        """Return the contingency table cell count and adjusted Rand index for each pair of runs."""
        run_pairs = list(combinations(range(len(self.runs)), 2))
        # Aggregate points with identical assignments in every run before exploding by run pair.
        assignments = (
            self._assigned()
            .groupBy(*_SCORE_COLUMNS, "weight")
            .agg(array_sort(collect_list(struct("run", "cluster_id"))).alias("by_run"))
            .groupBy(col("by_run.cluster_id").alias("clusters"))
            .agg(F.sum("weight").alias("weight"))
        )
        # The grouping sets give the cells (level 0), both marginals (1 and 2) and the total (3).
        n = col("n").cast("decimal(19, 0)")
        level_rows = (
            assignments.withColumn(
                "runs", explode(typed_literal(run_pairs, "array<array<int>>"))
            )
            .selectExpr(
                "runs", "clusters[runs[0]] AS a", "clusters[runs[1]] AS b", "weight"
            )
            .groupingSets(
                [["runs", "a", "b"], ["runs", "a"], ["runs", "b"], ["runs"]],
                "runs",
                "a",
                "b",
            )
            .agg(grouping_id().alias("level"), F.sum("weight").alias("n"))
            .groupBy("runs", "level")
            .agg(count("*").alias("groups"), F.sum(n * (n - 1)).alias("together"))
            .collect()
        )
        cell_counts = {
            tuple(row.runs): row.groups for row in level_rows if row.level == 0
        }
        pair_counts = {(*row.runs, row.level): int(row.together) for row in level_rows}
        rows = (
            (
                self.runs[a].name,
                self.runs[b].name,
                cell_counts.get((a, b), 0),
                _adjusted_rand_index(
                    *(pair_counts.get((a, b, level), 0) for level in range(4))
                ),
            )
            for a, b in run_pairs
        )
        return self._frame(
            rows, "run_a string, run_b string, n_cells bigint, adjusted_rand double"
        )

    def _assigned(self) -> DataFrame:
        if not self.fits:
            return self.points.assign({})
        return self.points.assign_by("run", [fit.centres for fit in self.fits])

    def _totals(self) -> list[Mapping[int, SufficientStats]]:
        return self.points.totals_by(
            "run", [fit.centres for fit in self.fits], squares=True
        )

    def _frame(self, rows: Iterable[Sequence], schema: str) -> DataFrame:
        return create_local_dataframe(self.points.frame.sparkSession, rows, schema)


def _sum_squared_distances(stats: SufficientStats, centre: Coordinates) -> int:
    """Return the sum of squared distances from a cluster's rows to an arbitrary ``centre``."""
    by_axis = zip(centre, stats.sums)
    return stats.squares + sum(
        coord * (stats.size * coord - 2 * total) for coord, total in by_axis
    )


def _variance_ratio(clusters: Sequence[SufficientStats]) -> Fraction | None:
    within_ss = sum(cluster.scatter() for cluster in clusters)
    if len(clusters) < 2 or within_ss == 0:
        return None
    overall_stats = reduce(add, clusters)
    between_ss = overall_stats.scatter() - within_ss
    return (between_ss / (len(clusters) - 1)) / (
        within_ss / (overall_stats.size - len(clusters))
    )


def _adjusted_rand_index(
    pairs_both: int, pairs_a: int, pairs_b: int, total_pairs: int
) -> float:
    """Compute the adjusted Rand index from counts of row pairs that share a cluster."""
    expected_term = 2 * pairs_a * pairs_b
    denominator = (pairs_a + pairs_b) * total_pairs - expected_term
    return (
        (2 * pairs_both * total_pairs - expected_term) / denominator
        if denominator
        else 1.0
    )
