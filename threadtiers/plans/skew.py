"""Salted joins that spread hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle. Most joins here have an aggregate as the lookup side, which AQE cannot split, so hot keys
are salted explicitly: their rows on one side are distributed across the salts, and matching rows
are replicated to every salt. The choice of hot keys affects only task balance, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threadtiers.plans.lineage import shuffle_partitions

SALT = "_salt"

# Maps each hot key's hash to its salt count.
HotKeys = Mapping[int, int]

_SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 20
# A key is hot when it alone would fill this fraction of an average shuffle partition.
_HOT_SHARE = 0.5
# Each salt fills at most this fraction of a partition, evening out hash partitioning collisions.
_SALT_SHARE = 0.125

_MAX_BROADCAST_ROWS = 500_000


def hot_keys(frame: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect hot ``key`` values, including null, and return salt counts proportional to their load.

    Counts a sample of the key columns. Each hot key holds at least half a partition's rows, so
    there are at most twice as many hot keys as shuffle partitions.
    """
    sample = frame.select(xxhash64(*key).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    return compute_hot_key_salts(
        sample.groupBy("key").agg(F.count("*").alias("work")), _MIN_SAMPLE_COUNT
    )


def compute_hot_key_salts(loads: DataFrame, min_work: int) -> dict:
    """Return salt counts for keys whose ``work`` reaches ``min_work`` and would overload a task."""
    per_partition = loads.agg(
        F.sum("work") / shuffle_partitions(loads.sparkSession)
    ).scalar()
    hot_df = (
        loads.filter(col("work") >= min_work)
        .select("key", (col("work") / per_partition).alias("load"))
        .filter(col("load") >= _HOT_SHARE)
    )
    return {
        row.key: 2 ** math.ceil(math.log2(row.load / _SALT_SHARE))
        for row in hot_df.collect()
    }


@dataclass(frozen=True)
class HotKeyDetector:
    """Lazily detect a DataFrame's hot keys and cache them for reuse across joins."""

    frame: DataFrame
    key: str | Sequence[str]

    @cached_property
    def hot(self) -> HotKeys:
        return hot_keys(self.frame, _as_column_names(self.key))


def add_salt(
    frame: DataFrame, key: Sequence[str], dealt: HotKeys, copied: HotKeys
) -> DataFrame:
    """Add the salt column, distributing or replicating the rows of hot keys.

    Rows of ``dealt`` keys get one salt each, rows of ``copied`` keys are replicated to every salt,
    and all other rows get 0. The salt is a hash of the row and its input partition, so it spreads
    even exact duplicates and is deterministic across task retries.
    """
    salt = lit(0)
    if dealt:
        salt = pmod(
            F.hash(spark_partition_id(), *frame.columns), salt_count(key, dealt)
        )
    if copied:
        salt = explode(sequence(salt, salt + salt_count(key, copied) - 1))
    return frame.withColumn(SALT, salt)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: HotKeyDetector | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass a ``probe`` to reuse hot
    keys across joins, or to detect them on a DataFrame that is cheaper to scan than ``rows``.
    """
    join_keys = _resolve_join_keys(rows, lookup, on)
    hot_key_salts = (
        {} if will_broadcast(lookup) else (probe or HotKeyDetector(rows, join_keys)).hot
    )
    if not hot_key_salts:
        return rows.join(lookup, join_keys, how)
    replicated = add_salt(lookup, join_keys, dealt={}, copied=hot_key_salts)
    return (
        add_salt(rows, join_keys, dealt=hot_key_salts, copied={})
        .join(replicated, [*join_keys, SALT], how)
        .drop(SALT)
    )


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: HotKeyDetector | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join` but never broadcast, using ``tasks`` partitions if given.

    Ids compress so well that millions of them would fit under Spark's broadcast threshold.
    """
    join_keys = _resolve_join_keys(rows, lookup, on)
    if hot_key_salts := (probe or HotKeyDetector(rows, join_keys)).hot:
        rows, lookup = add_salt(rows, join_keys, hot_key_salts, copied={}), add_salt(
            lookup, join_keys, {}, copied=hot_key_salts
        )
        join_keys = [*join_keys, SALT]
    if tasks:
        rows, lookup = (side.repartition(tasks, *join_keys) for side in (rows, lookup))
    return rows.join(lookup.hint("merge"), join_keys, how).drop(SALT)


def bounded_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    max_rows: int,
    how: str = "inner",
    probe: HotKeyDetector | None = None,
) -> DataFrame:
    """Broadcast a narrow ``lookup`` if its ``max_rows`` bound allows, else use :func:`lookup_join`.

    Spark cannot tell that a ranked or aggregated input is small until it has shuffled both sides.
    """
    if max_rows <= _MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), _as_column_names(on), how)
    return lookup_join(rows, lookup, on, how, probe)


def will_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def salt_count(key: Sequence[str], hot_key_salts: HotKeys) -> Column:
    """Return a row's salt count. Counts are powers of two, so few ``isin`` checks are needed."""
    salts = lit(1)
    for count in set(hot_key_salts.values()):
        hashes = [
            key_hash for key_hash in hot_key_salts if hot_key_salts[key_hash] == count
        ]
        salts = when(xxhash64(*key).isin(hashes), count).otherwise(salts)
    return salts


def _resolve_join_keys(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> list[str]:
    join_keys = _as_column_names(on)
    if any(
        rows.schema[name].dataType != lookup.schema[name].dataType for name in join_keys
    ):
        raise TypeError(
            f"both sides must have the same types in {join_keys}, to hash alike"
        )
    return join_keys


def _as_column_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
