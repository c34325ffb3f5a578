"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. Narrow rows take tens of times more space in a hash table or
sort buffer, so steps that hold all of a task's rows in memory are sized by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtiers.plans.lineage import shuffle_partitions, spooled
from threadtiers.plans.skew import SALT, hot_keys, add_salt

_ROWS_PER_TASK = 1_000_000
# A group counts as large once it reaches this fraction of a task's rows.
_LARGE_SHARE = 0.1
# Expected number of sampled rows for a group at the large-group threshold.
_TARGET_SAMPLE_COUNT = 100


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that bounds the rows per task and keeps the cores busy."""
    min_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(math.ceil(rows / _ROWS_PER_TASK), min_tasks)


def large_groups(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` values with too many rows for one task; at most about ten per task.

    Sizes are estimated from a sample, so use them only to distribute work. The keys are
    materialized so that every join reading them sees the same set.
    """
    min_rows = _LARGE_SHARE * _ROWS_PER_TASK
    fraction = min(_TARGET_SAMPLE_COUNT / min_rows, 1.0)
    sample_counts = frame.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return spooled(
        sample_counts.filter(col("count") >= fraction * min_rows).select(*key),
        "large-groups",
    )


def aggregate_by_key(
    frame: DataFrame,
    key: Sequence[str],
    tasks: int,
    *aggregates: Column,
    even: bool = False,
) -> DataFrame:
    """Aggregate by a high-cardinality ``key``, using ``tasks`` partitions.

    Rows are shuffled first: a partial aggregate would hold a whole input split and save little.
    Hot keys are salted and aggregated twice, so ``aggregates`` must be valid on their own output.
    With no aggregates, returns the distinct keys. Set ``even`` for input known to have no skew to
    skip hot key detection and save a scan.
    """

    def repartition_and_aggregate(rows: DataFrame, *group_cols: str) -> DataFrame:
        repartitioned = rows.repartition(tasks, *group_cols)
        if not aggregates:
            return repartitioned.select(*group_cols).distinct()
        return repartitioned.groupBy(*group_cols).agg(*aggregates)

    if not even and (hot_key_salts := hot_keys(frame, key)):
        frame = repartition_and_aggregate(
            add_salt(frame, key, dealt=hot_key_salts, copied={}), *key, SALT
        )
    return repartition_and_aggregate(frame, *key)
