"""Build a coreset: a small set of weighted points that approximates the full clustering cost.

Each language's scores are bucketed into grid cells that widen toward the long tail. Each cell is
replaced by two points, one standard deviation either side of its mean. This preserves its count,
mean and variance, and therefore its exact cost for any single centre. Only cells that span the
boundary between two clusters introduce error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

from threadtiers.functions.literals import typed_literal
from threadtiers.functions.nearest import squared_distance
from threadtiers.functions.scalars import weighted_moments
from threadtiers.operators.features import weigh_points, with_coordinates
from threadtiers.plans.lineage import checkpoint_reliably, shuffle_partitions
from threadtiers.settings import RunConfig

# Cells are evenly spaced over the signed square root of the score. The coarsest grid puts all
# 32-bit scores in one cell and the finest gives each score its own cell.
_TRANSFORMED_SCORE_RANGE = 2.0**17
_GRIDS_PER_HALVING = 2
_HALVINGS = 34


def build_coreset(
    scores_df: DataFrame, runs: Sequence[RunConfig], size: int = 1_000
) -> DataFrame:
    """Summarise the input in at most ``size`` rows of ``label_index``, ``score`` and ``weight``.

    ``worst_error`` is the maximum relative error in the cost of any run's initial centres.
    """
    histogram_df = checkpoint_reliably(
        weigh_points(scores_df, ["label_index", "score"])
    )
    coreset_df = checkpoint_reliably(
        _summarise_cells(histogram_df, _find_finest_grid(histogram_df, size))
    )
    return coreset_df.withColumn(
        "worst_error", lit(_max_relative_error(histogram_df, coreset_df, runs))
    )


def _grid_cell(grid_level: Column) -> Column:
    signed_sqrt = signum("score") * sqrt(F.abs("score"))
    return floor(
        (signed_sqrt / _TRANSFORMED_SCORE_RANGE + 0.5)
        * F.pow(2.0, grid_level / _GRIDS_PER_HALVING)
    ).alias("cell")


def _find_finest_grid(histogram_df: DataFrame, size: int) -> int:
    grid_levels = sequence(lit(0), lit(_HALVINGS * _GRIDS_PER_HALVING))
    point_counts = (
        histogram_df.withColumn("grid", explode(grid_levels))
        .groupBy("grid", "label_index", _grid_cell(col("grid")))
        .agg(least(count("*"), lit(2)).alias("points"))
        .groupBy("grid")
        .agg(F.sum("points").alias("points"))
        .collect()
    )
    eligible_levels = [row.grid for row in point_counts if row.points <= size]
    if point_counts and not eligible_levels:
        raise ValueError(f"there are too many languages for a coreset of {size} points")
    return max(eligible_levels, default=0)


def _summarise_cells(histogram_df: DataFrame, grid_level: int) -> DataFrame:
    mean, sum_squared_deviations = weighted_moments("score")
    stddev = sqrt(sum_squared_deviations / F.sum("weight"))
    return (
        histogram_df.groupBy("label_index", _grid_cell(lit(grid_level)))
        .agg(
            (F.sum("weight") / 2).alias("half"),
            array(mean - stddev, mean + stddev).alias("scores"),
        )
        .select("label_index", "half", explode("scores").alias("score"))
        .groupBy("label_index", "score")
        .agg(F.sum("half").alias("weight"))
    )


def _max_relative_error(
    histogram_df: DataFrame, coreset_df: DataFrame, runs: Sequence[RunConfig]
) -> float:
    candidates = [
        {"run": run_index, "spread": run.spread, "centres": list(run.centres.values())}
        for run_index, run in enumerate(runs)
        if run.centres
    ]
    candidate_type = (
        "array<struct<run: int, spread: bigint, centres: array<array<double>>>>"
    )
    combined_df = histogram_df.withColumn("is_original", lit(True)).unionByName(
        coreset_df.withColumn("is_original", lit(False))
    )
    distance_sql = squared_distance(["x", "y"], "c", "double")
    cost = expr(f"weight * array_min(transform(centres, c -> {distance_sql}))")
    original_cost = F.sum(when(col("is_original"), cost))
    coreset_cost = F.sum(when(~col("is_original"), cost))
    errors_df = (
        combined_df.repartition(shuffle_partitions(combined_df.sparkSession))
        .select("*", inline(typed_literal(candidates, candidate_type)))
        .transform(with_coordinates, col("spread"))
        .groupBy("run")
        .agg(
            try_divide(F.abs(coreset_cost - original_cost), original_cost).alias(
                "error"
            )
        )
    )
    return errors_df.agg(F.max("error")).first()[0] or 0.0
