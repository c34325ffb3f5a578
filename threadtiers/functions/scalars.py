"""Helper column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    assert_true,
    date_from_unix_date,
    expr,
    floor,
    try_divide,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def clip_lower(score: Column, lower_bound: int | None = 0) -> Column:
    """Clip a score to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return (
        score
        if lower_bound is None
        else when(score < lower_bound, lower_bound).otherwise(score)
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null when ``total`` is 0."""
    return try_divide(part * 100.0, total)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def power_of_two_floor(count_col: str) -> Column:
    """Round a count down to a power of two (0 stays 0), without floating-point error."""
    return expr(f"if({count_col} > 0, shiftleft(1L, length(bin({count_col})) - 1), 0L)")


def assertion_filter(condition: Column, message: Column) -> Column:
    """Return a predicate that keeps every row but fails the job if ``condition`` is not true.

    Using a filter prevents column pruning from removing the check.
    """
    return assert_true(condition, message).isNull()


def weighted_moments(value_col: str) -> tuple[Column, Column]:
    """Return aggregates for the mean and sum of squared deviations of an integer column.

    Rows are weighted by ``weight``. With the sum written as ``q * total_weight + r``, the large
    terms cancel exactly and only ``r^2 / total_weight`` is rounded.
    """
    weighted_value = f"CAST(weight AS decimal(19, 0)) * {value_col}"
    total_weight = "sum(weight)"
    total = f"sum({weighted_value})"
    sum_squares = f"sum({weighted_value} * {value_col})"
    q = f"({total} DIV {total_weight})"
    r = f"({total} % {total_weight})"
    sum_squared_deviations = f"CAST({sum_squares} - {q} * ({total} + {r}) AS double) - pow({r}, 2) / {total_weight}"
    return expr(f"CAST({total} AS double) / {total_weight}"), expr(
        sum_squared_deviations
    )
