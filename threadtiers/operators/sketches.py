"""Estimates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from threadtiers.functions.scalars import utc_date
from threadtiers.operators.threads import answers, thread_rows

# 2^14 registers give a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of its row count, and may
# omit items with counts up to twice that. These sizes, per potential heavy hitter, keep both
# bounds below a quarter of the threshold.
_COUNTERS_PER_HEAVY_THREAD = 28
_LISTED_PER_HEAVY_THREAD = 8

# Number of input partitions per merge task, so that no single task has to merge every sketch.
_MERGE_FAN_IN = 1_000


def approx_distinct_threads(updates: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct threads updated per ``change_day`` and over the trailing ``days``."""

    def estimate_cardinality(sketch: str) -> Column:
        # Merging a sketch with itself drops its running estimate, which depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    daily_sketches = (
        thread_rows(updates)
        .groupBy(utc_date(col("changed_at")).alias("day"))
        .agg(hll_sketch_agg("question_id", _REGISTER_BITS).alias("sketch"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("change_day"))
        .agg(
            first(when(is_same_day, col("sketch")), ignorenulls=True).alias("own"),
            hll_union_agg("sketch").alias("trailing"),
        )
        .filter(col("own").isNotNull())
        .select(
            "change_day",
            estimate_cardinality("own").alias("day_threads"),
            estimate_cardinality("trailing").alias("week_threads"),
        )
    )


def heavy_threads(postings: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find heavy hitters: threads with at least ``1 / one_in`` of all answer rows.

    There are no false negatives, and no thread below half the threshold is returned. The error in
    ``estimate`` is at most a quarter of the threshold; ``total`` is exact.
    """
    top_k = _LISTED_PER_HEAVY_THREAD * one_in
    n_counters = _COUNTERS_PER_HEAVY_THREAD * one_in
    top_k_expr = f"approx_top_k(parent_id, {top_k}, {n_counters})"
    # Store the total under a null thread id so that it is aggregated with the estimates.
    total_expr = "array(named_struct('item', bigint(NULL), 'count', count(*)))"
    candidates = (
        answers(postings)
        .select("parent_id", floor(spark_partition_id() / _MERGE_FAN_IN).alias("slice"))
        .groupBy("slice")
        .agg(expr(f"concat({top_k_expr}, {total_expr}) AS counts"))
        .select(inline("counts"))
        .groupBy(col("item").alias("parent_id"))
        .agg(F.sum("count").alias("estimate"))
        .orderBy(desc("estimate"))
        .limit(2 * one_in + 1)
    )
    is_total = col("parent_id").isNull()
    return (
        candidates.agg(
            collect_list(when(~is_total, struct("parent_id", "estimate"))).alias(
                "threads"
            ),
            F.max(when(is_total, col("estimate"))).alias("total"),
        )
        .select(inline("threads"), "total")
        .filter(col("estimate") * one_in >= col("total") * 0.75)
    )
