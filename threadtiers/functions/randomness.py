"""Deterministic pseudo-random expressions.

Every value is a hash of a seed and the row's key columns, so it is stable across row order,
partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, shiftright, xxhash64

DEFAULT_SEED = 42


def random_rank(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash that sorts the keys in uniformly random order."""
    return xxhash64(lit(seed).cast("bigint"), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1), ordered like :func:`random_rank`."""
    return (shiftright(random_rank(seed, *key_cols), 12) + (2**51 + 0.5)) / float(2**52)


def exponential(seed: int, *key_cols: Column | str) -> Column:
    """Return a sample from the exponential distribution with mean 1."""
    return -log(uniform(seed, *key_cols))
