"""Exact optimal segmentation of each language's scores into three tiers.

A language's distinct scores are indexed from 1. Tiers are defined by two cut points,
``first < second``, each the last position of a tier. Prefix sums give the cost of any pair in
constant time, but an exhaustive search would be quadratic. The optimal first cut is non-decreasing
in the second, so solving a few evenly spaced second cuts bounds the search ranges between them.
Each refinement level takes a linear amount of join and aggregation work.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
)

from threadtiers.functions.scalars import weighted_moments
from threadtiers.operators.features import weigh_points
from threadtiers.plans.lineage import checkpoint_reliably, repartition_for_iteration
from threadtiers.plans.ordering import running_totals
from threadtiers.plans.skew import bounded_join

LABEL_COLUMN = "label_index"

# Number of second cuts evaluated per search range at each level.
FAN_OUT = 32

# Block size, in positions, for the range join of first cuts to search ranges.
_BLOCK_SIZE = 64

# Cuts within this relative tolerance of the best gain are compared again in exact arithmetic.
_TIE_TOLERANCE = 1e-12


def optimal_score_tiers(
    score_points_df: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return the three score ranges per ``label_index`` that minimise total squared deviation.

    Ties are broken by the lowest first cut, then the lowest second cut. With fewer than three
    distinct scores, each score is its own tier.
    """
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, not {fan_out}")
    scores_df = checkpoint_reliably(_compute_prefix_sums(score_points_df))
    num_rows, num_languages, search_width = scores_df.selectExpr(
        "count(*)", "count_if(position = 1)", "coalesce(max(position), 0)"
    ).first()
    scores_df = repartition_for_iteration(scores_df, num_rows)

    bounds_df = scores_df.filter("position = n_scores AND n_scores >= 3").selectExpr(
        LABEL_COLUMN,
        "1L AS first_from",
        "n_scores - 2 AS first_to",
        "2L AS second_from",
        "n_scores - 1 AS second_to",
    )
    while search_width > fan_out:
        bounds_df = checkpoint_reliably(
            _compute_search_bounds(_candidates(bounds_df, scores_df, fan_out))
        )
        search_width = math.ceil(search_width / fan_out)
    cuts_df = _select_best_cuts(
        _candidates(bounds_df, scores_df, fan_out), num_languages
    )

    position = col("position")
    num_cuts_below = (position > col("first")).cast("int") + (
        position > col("second")
    ).cast("int")
    tier = coalesce(num_cuts_below + 1, position).cast("int")
    mean, sum_squared_deviations = weighted_moments("score")
    return (
        bounded_join(scores_df, cuts_df, LABEL_COLUMN, num_languages, "left")
        .groupBy(LABEL_COLUMN, tier.alias("tier"))
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.sum("weight").alias("size"),
            mean.alias("mean_score"),
            sum_squared_deviations.alias("cost"),
        )
    )


def _compute_prefix_sums(score_points_df: DataFrame) -> DataFrame:
    """Return each distinct score with its ``position`` and cumulative ``count`` and ``sum``."""
    histogram_df = checkpoint_reliably(
        weigh_points(score_points_df, [LABEL_COLUMN, "score"])
    )
    increments_df = histogram_df.selectExpr("*", "1L AS one", "weight * score AS mass")
    return running_totals(
        increments_df, [LABEL_COLUMN], "score", ["one", "weight", "mass"]
    ).selectExpr(
        LABEL_COLUMN,
        "score",
        "weight",
        "one_so_far AS position",
        "one_in_all AS n_scores",
        "weight_so_far AS count",
        "mass_so_far AS sum",
        "weight_in_all AS last_count",
        "mass_in_all AS last_sum",
    )


def _candidates(bounds_df: DataFrame, scores_df: DataFrame, fan_out: int) -> DataFrame:
    """Pair evenly spaced second cuts, endpoints included, with every first cut in their range.

    ``gain`` is the cost reduction from both cuts; ``first_gain`` is the first cut's contribution.
    """
    stride = f"greatest(ceil((second_to - second_from) / {fan_out}), 1)"
    second_cuts = (
        f"array_union(sequence(second_from, second_to, {stride}), array(second_to))"
    )
    blocks = f"sequence(first_from DIV {_BLOCK_SIZE}, least(first_to, second) DIV {_BLOCK_SIZE})"
    second_cut_df = scores_df.selectExpr(
        LABEL_COLUMN,
        "position AS second",
        "count AS second_count",
        "sum AS second_sum",
        "last_count",
        "last_sum",
    )
    first_cut_df = scores_df.selectExpr(
        LABEL_COLUMN,
        f"position DIV {_BLOCK_SIZE} AS block",
        "position AS first",
        "count",
        "sum",
    )
    return (
        bounds_df.selectExpr("*", f"explode({second_cuts}) AS second")
        .join(second_cut_df, [LABEL_COLUMN, "second"])
        .selectExpr("*", f"explode({blocks}) AS block")
        .join(first_cut_df, [LABEL_COLUMN, "block"])
        .filter("first BETWEEN first_from AND first_to AND first < second")
        .withColumn(
            "first_gain", _split_gain("count", "sum", "second_count", "second_sum")
        )
        .withColumn(
            "second_gain",
            _split_gain("second_count", "second_sum", "last_count", "last_sum"),
        )
        .withColumn("gain", col("first_gain") + col("second_gain"))
    )


def _split_gain(
    left_count: str, left_sum: str, total_count: str, total_sum: str
) -> Column:
    """Return the cost reduction from splitting a range in two. The subtraction is exact."""
    left_decimal, total_decimal = (
        col(name).cast("decimal(19, 0)") for name in (left_sum, total_sum)
    )
    imbalance = left_decimal * col(total_count) - total_decimal * col(left_count)
    denominator = expr(
        f"CAST({total_count} AS double) * {left_count} * ({total_count} - {left_count})"
    )
    return try_divide(F.pow(imbalance, 2), denominator)


def _compute_search_bounds(candidates_df: DataFrame) -> DataFrame:
    """Return the search ranges bounded by adjacent second cuts and their best first cuts."""
    range_cols = [LABEL_COLUMN, "second_from", "second_to"]
    best_first = max_by("first", "first_gain").alias("first")
    best_first_df = candidates_df.groupBy(*range_cols, "second").agg(best_first)
    window = Window.partitionBy(*range_cols).orderBy("second")
    return (
        best_first_df.withColumns(
            {f"next_{cut}": lead(cut).over(window) for cut in ("first", "second")}
        )
        .filter("next_second IS NOT NULL OR second_from = second_to")
        .selectExpr(
            LABEL_COLUMN,
            "least(first, next_first) AS first_from",
            "greatest(first, next_first) AS first_to",
            "second AS second_from",
            "greatest(second, next_second) AS second_to",
        )
    )


def _select_best_cuts(candidates_df: DataFrame, num_languages: int) -> DataFrame:
    """Return the optimal cut points for each language.

    Up to a constant, the gain is the total of ``sum^2 / count`` over the tiers. It is split into
    an exact integer part and a small fraction so that rounding cannot hide a tie.
    """
    best_gain_df = candidates_df.groupBy(LABEL_COLUMN).agg(
        F.max("gain").alias("best_gain")
    )
    near_optimal_df = bounded_join(
        candidates_df, best_gain_df, LABEL_COLUMN, num_languages
    ).filter(col("gain") >= col("best_gain") * (1 - _TIE_TOLERANCE))
    integer_part, fraction = lit(0), lit(0.0)
    counts = map(expr, ["count", "second_count - count", "last_count - second_count"])
    totals = map(expr, ["sum", "second_sum - sum", "last_sum - second_sum"])
    for count, total in zip(counts, totals):
        square = total.cast("decimal(19, 0)") * total
        integer_part += ((square - square % count) / count).cast("decimal(37, 0)")
        fraction += (square % count).cast("double") / count
    fraction = F.round(fraction, 12)
    sort_key = struct(
        -integer_part - floor(fraction), floor(fraction) - fraction, "first", "second"
    )
    best_cuts_df = near_optimal_df.groupBy(LABEL_COLUMN).agg(
        F.min(sort_key).alias("cuts")
    )
    return best_cuts_df.select(LABEL_COLUMN, "cuts.first", "cuts.second")
