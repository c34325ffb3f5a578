"""Ranks, running totals and medians per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile,
    shiftright,
    spark_partition_id,
    when,
)

# Ordered values are bucketed into ranges of 2^16. For 32-bit values this caps both the rows per
# range and the ranges per group at 65,536.
_RANGE_BITS = 16

# Maximum total row count for which an aggregate may hold a group's distinct values in memory.
MAX_VALUES_IN_MEMORY = 500_000


def with_row_number(
    small_df: DataFrame, order: Sequence[Column | str], place: str
) -> DataFrame:
    """Sort a DataFrame of bounded size, such as one row per cluster, and number its rows from 1."""
    sorted_df = small_df.coalesce(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(place, (monotonically_increasing_id() + 1).cast("int"))


def top_per_group(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the column ``place``.

    Each task keeps at most ``n`` rows per group before the shuffle. Spark does this automatically
    up to a threshold; above it, the limit is first applied explicitly per input partition.
    """

    def limit_per_group(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return rows.withColumn(place, row_number).filter(col(place) <= n)

    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = frame.withColumn("_slice", spark_partition_id())
        frame = limit_per_group(with_partition_id, [*by, "_slice"]).drop(
            "_slice", place
        )
    return limit_per_group(frame, by)


def running_totals(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str] = ("weight",),
) -> DataFrame:
    """Compute cumulative sums per group, in ascending order of the integer ``value_col``.

    ``histogram`` must have one row per group and value, and no nulls in ``by``. For each of
    ``sum_cols``, adds the inclusive running total ``<name>_so_far`` and the group total
    ``<name>_in_all``. Totals are computed across value ranges and then within each range, so the
    histogram is read twice.
    """
    bucketed = histogram.withColumn("_range", shiftright(value_col, _RANGE_BITS))
    group_window = Window.partitionBy(*by)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            "_range",
            *(
                F.sum(name).over(preceding_ranges).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in sum_cols
            ),
        )
    )
    within_range = (
        Window.partitionBy(*by, "_range")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{name}_so_far": coalesce(f"{name}_so_far", lit(0))
        + F.sum(name).over(within_range)
        for name in sum_cols
    }
    return bucketed.join(offsets, [*by, "_range"]).withColumns(totals).drop("_range")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over :func:`running_totals` for a group's ``rank``-th lowest value."""
    return F.min(when(col("weight_so_far") >= rank, col(value_col)))


def weighted_medians(
    frame: DataFrame, by: Sequence[str], value_col: str, row_bound: int | None = None
) -> DataFrame:
    """Compute each group's exact weighted ``median`` and its ``lowest`` and ``highest`` values.

    Each row counts ``weight`` times. An even count gives the mean of the middle two, truncated
    toward zero. If ``row_bound`` shows the input is small, a single built-in aggregate is used.
    """
    if row_bound is not None and row_bound <= MAX_VALUES_IN_MEMORY:
        median = percentile(value_col, 0.5, col("weight"))
    else:
        histogram = frame.groupBy(*by, value_col).agg(F.sum("weight").alias("weight"))
        frame = running_totals(histogram, by, value_col)
        lower = value_at_rank(value_col, expr("(weight_in_all + 1) DIV 2"))
        upper = value_at_rank(value_col, expr("weight_in_all DIV 2 + 1"))
        median = (lower + upper) / 2
    return frame.groupBy(*by).agg(
        F.min(value_col).alias("lowest"),
        median.cast("bigint").alias("median"),
        F.max(value_col).alias("highest"),
    )
