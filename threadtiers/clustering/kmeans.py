"""Lloyd's k-means with caller-supplied initial centres.

Each iteration is one Spark aggregation that returns a row per centre. For integer points and
centres, the updated means are truncated toward zero, so a fit is exactly reproducible. An empty
cluster keeps its centre and may be assigned points later. MLlib's k-means is not a substitute
because it does not accept initial centres and applies its tolerance to each centre separately.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, get, posexplode_outer, when

from threadtiers.clustering.assignment import (
    coordinate_type,
    get_centre_coordinates,
    with_centre,
)
from threadtiers.clustering.points import SufficientStats, WeightedPoints
from threadtiers.clustering.tiling import TiledPoints
from threadtiers.functions.nearest import is_whole, squared_distance
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import DEFAULT_MAX_ITER, Centres, StopRule

logger = logging.getLogger(__name__)

_MAX_ITER_WARNING = "%sthe fit reached its limit of %d iterations before it converged"

# After the first pass, tile the points if a pass needs at least this many distance comparisons.
_TILING_THRESHOLD = 200_000

# Schema of a centre update, parameterised by the SQL type of the coordinates.
_CENTRE_UPDATE_SCHEMA = (
    "cluster_id bigint, old_x {0}, old_y {0}, size bigint, x {0}, y {0}, shift {0}"
)


@dataclass(frozen=True)
class Step:
    """One iteration: the centres ``before`` and ``after`` the update, and the cluster sizes."""

    iteration: int
    before: Centres
    after: Centres
    sizes: Mapping[int, int]

    def shift(self, cluster_id: int) -> int | float:
        """Return the squared distance that a centre moved."""
        return sum(
            (a - b) ** 2
            for a, b in zip(self.after[cluster_id], self.before[cluster_id])
        )

    @property
    def total_shift(self) -> int | float:
        return sum(map(self.shift, self.before))

    def moves(self) -> Iterator[tuple]:
        """Yield each centre's id, old coordinates, cluster size, new coordinates and shift."""
        for i, old in self.before.items():
            yield i, *old, self.sizes[i], *self.after[i], self.shift(i)

    def described(self, tol: float) -> str:
        """Format the total shift and tolerance, followed by one line per centre."""
        centre_lines = (
            f"  centre {i}: {old} -> {self.after[i]}, shift {self.shift(i)}, size {self.sizes[i]}"
            for i, old in sorted(self.before.items())
        )
        header = (
            f"iteration {self.iteration}: total shift {self.total_shift}, tol {tol:g}"
        )
        return "\n".join([header, *centre_lines])


@dataclass(frozen=True)
class Fit:
    """State of a k-means fit. ``steps`` holds the iterations since it was started or resumed."""

    centres: Centres
    stop: StopRule = StopRule()
    iterations: int = 0
    converged: bool = False
    steps: tuple[Step, ...] = ()

    @property
    def is_finished(self) -> bool:
        return self.converged or self.iterations >= max(self.stop.max_iter, 1)

    def log(self, run_name: str = "") -> None:
        """Log the last iteration, and warn if the fit reached ``max_iter`` without converging."""
        prefix = run_name and f"run {run_name}, "
        if self.steps and logger.isEnabledFor(logging.INFO):
            logger.info("%s%s", prefix, self.steps[-1].described(self.stop.tol))
        if self.is_finished and not self.converged:
            logger.warning(_MAX_ITER_WARNING, prefix, self.iterations)

    def advanced(
        self, cluster_stats: Mapping[int, SufficientStats], has_integer_points: bool
    ) -> Fit:
        """Return a new fit with each centre updated to its mean from ``cluster_stats``."""
        truncate = has_integer_points and is_whole(get_centre_coordinates(self.centres))
        means = {
            i: s.truncated_mean() if truncate else s.mean()
            for i, s in cluster_stats.items()
        }
        sizes = {
            i: cluster_stats[i].size if i in cluster_stats else 0 for i in self.centres
        }
        step = Step(self.iterations + 1, self.centres, {**self.centres, **means}, sizes)
        converged = step.total_shift < self.stop.tol
        return Fit(
            step.after, self.stop, step.iteration, converged, (*self.steps, step)
        )

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centres of a fit on ``x`` and ``y``, with ``rounds`` and ``converged``."""
        rows = (
            (i, *centre, self.iterations, self.converged)
            for i, centre in self.centres.items()
        )
        schema = "cluster_id bigint, x {0}, y {0}, rounds int, converged boolean"
        return create_local_dataframe(
            spark, rows, schema.format(coordinate_type(self.centres))
        )

    def history_frame(self, spark: SparkSession) -> DataFrame:
        """Return the update history of a fit on ``x`` and ``y``, one row per step and centre."""
        rows = []
        for step in self.steps:
            convergence = step.total_shift, step.total_shift < self.stop.tol
            rows += ((step.iteration, *update, *convergence) for update in step.moves())
        sql_type = coordinate_type(self.centres)
        schema = f"iteration int, {_CENTRE_UPDATE_SCHEMA.format(sql_type)}, total_shift {sql_type}, converged boolean"
        return create_local_dataframe(spark, rows, schema)


def fit_kmeans(
    points: WeightedPoints, centres: Centres, stop_rule: StopRule = StopRule()
) -> Fit:
    """Run k-means from ``centres`` for at least one iteration, until ``stop_rule`` is met.

    Reaching the iteration limit logs a warning instead of raising.
    """
    return resume_kmeans(points, Fit(centres, stop_rule))


def resume_kmeans(
    points: WeightedPoints,
    fit: Fit,
    pause_after: int | None = None,
    on_step: Callable[[Fit], None] | None = None,
) -> Fit:
    """Resume a fit until it finishes or reaches ``pause_after`` total iterations."""
    remaining_iterations = (
        None if pause_after is None else max(pause_after - fit.iterations, 0)
    )
    current_fit = fit
    for (current_fit,) in islice(
        _run_iterations(points, "0", [fit]), remaining_iterations
    ):
        current_fit.log()
        if on_step:
            on_step(current_fit)
    return current_fit


def fit_many(
    points: WeightedPoints,
    fit_index_sql: str,
    fits: Sequence[Fit],
    run_names: Sequence[str] = (),
) -> list[Fit]:
    """Run independent fits to completion together, in as many passes as the longest one needs.

    ``fit_index_sql`` is the column or expression giving the index of each point's fit. Fits with
    an entry in ``run_names`` are logged under that name.
    """
    current_fits = list(fits)
    for updated_fits in _run_iterations(points, fit_index_sql, fits):
        for run_name, before, after in zip(run_names, current_fits, updated_fits):
            if after is not before:
                after.log(run_name)
        current_fits = updated_fits
    return current_fits


def update_centres(points: WeightedPoints, centres: Centres) -> DataFrame:
    """Run one iteration; return each centre's old and new coordinates, ``size`` and ``shift``."""
    (step,) = Fit(centres).advanced(points.totals(centres), points.is_whole).steps
    schema = _CENTRE_UPDATE_SCHEMA.format(coordinate_type(step.after))
    return create_local_dataframe(points.frame.sparkSession, step.moves(), schema)


def trace_until_stable(
    points: WeightedPoints, centres: Centres, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    """Iterate until no point changes cluster and return metrics for each ``iteration``.

    The metrics are the number of reassigned points, the cluster count and the cost. Assignments
    are stable at most one iteration after the centres stop moving, so the fit runs until the
    shift is zero and one extra pass recomputes every point's assignment at each iteration.
    """
    spark = points.frame.sparkSession
    schema = "iteration int, n_moved bigint, n_clusters int, cost double"
    if not (points.distinct and centres):
        return create_local_dataframe(spark, [(1, 0, 0, 0.0)], schema)
    fit = fit_kmeans(points, centres, StopRule(math.ulp(0), max_iter))
    centre_sets = [*(step.before for step in fit.steps), fit.centres][
        : max(max_iter, 1)
    ]
    history_sql = f"transform(sequence(0, {len(centre_sets) - 1}), _step -> {points.nearest('_step', centre_sets)})"
    # With a non-outer explode, the optimizer would re-evaluate each path to check if it is empty.
    assignments_df = points.frame.withColumn("path", expr(history_sql)).select(
        "*", posexplode_outer("path").alias("step", "position")
    )
    is_reassigned = ~col("position").eqNullSafe(get("path", col("step") - 1))
    cost = expr(squared_distance(points.features, "centre", "double")) * col("weight")
    metrics = sorted(
        with_centre(assignments_df, centre_sets, "step", "position")
        .groupBy((col("step") + 1).alias("iteration"))
        .agg(
            F.sum(when(is_reassigned, col("weight")).otherwise(0)).alias("n_moved"),
            count_distinct("position").cast("int").alias("n_clusters"),
            F.sum(cost).alias("cost"),
        )
        .collect()
    )
    stable_iteration = next(
        (row.iteration for row in metrics if row.n_moved == 0), len(metrics)
    )
    return create_local_dataframe(spark, metrics[:stable_iteration], schema)


def _run_iterations(
    points: WeightedPoints, fit_index_sql: str, fits: Sequence[Fit]
) -> Iterator[list[Fit]]:
    """Yield the fits after each pass, which advances every unfinished fit by one iteration."""
    tiled_points = None
    while active_fits := [fit for fit in fits if not fit.is_finished]:
        n_comparisons = points.distinct * max(len(fit.centres) for fit in active_fits)
        if (
            tiled_points is None
            and active_fits[0].steps
            and n_comparisons >= _TILING_THRESHOLD
        ):
            tiled_points = TiledPoints.of(points, fit_index_sql, len(fits))
        centre_sets = [{} if fit.is_finished else fit.centres for fit in fits]
        stats_by_fit = (
            tiled_points.totals(centre_sets)
            if tiled_points
            else points.totals_by(fit_index_sql, centre_sets)
        )
        fits = [
            fit if fit.is_finished else fit.advanced(cluster_stats, points.is_whole)
            for fit, cluster_stats in zip(fits, stats_by_fit)
        ]
        yield fits
