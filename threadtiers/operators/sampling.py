"""Deterministic, exact-size sampling.

A sample takes the first rows in a seeded random ordering of a unique key. ``DataFrame.sample``
gives only an approximate count, and its result depends on the file layout. With duplicate keys
the size is still exact, but rows that share a key are sampled together.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from threadtiers.functions.randomness import DEFAULT_SEED, random_rank, uniform
from threadtiers.operators.threads import question_ids, thread_rows
from threadtiers.plans.lineage import checkpoint_reliably
from threadtiers.plans.ordering import with_row_number, top_per_group
from threadtiers.plans.skew import lookup_join


def sample_exact(
    rows: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or all if fewer, and add ``draw_no``."""
    sort_keys = [random_rank(seed, key), key]
    sampled = with_row_number(rows.orderBy(*sort_keys).limit(n), sort_keys, "draw_no")
    return sampled.withColumn("draw_no", col("draw_no") - 1)


def sample_up_to(
    rows: DataFrame, by: str, n: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows per group, or all if fewer; ``draw_no`` starts at 0 in each group.

    Samples are mergeable: resampling the union of two equals sampling the union of their inputs.
    """
    sampled = top_per_group(rows, [by], [random_rank(seed, key), key], n, "draw_no")
    return sampled.withColumn("draw_no", col("draw_no") - 1)


def sample_per_group(
    rows: DataFrame, by: str, n: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows per group and add ``group_size``; raise if a group is too small.

    Rows with a null in ``by`` are excluded.
    """
    rows = rows.filter(col(by).isNotNull())
    sizes = checkpoint_reliably(rows.groupBy(by).agg(count("*").alias("group_size")))
    group, min_size = sizes.orderBy("group_size", by).first() or (None, n)
    if min_size < n:
        raise ValueError(
            f"cannot draw {n} rows where {by} is {group!r}: it has only {min_size}"
        )
    return sample_up_to(rows, by, n, key, seed).join(sizes, by)


def sample_threads(
    postings: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all question and answer rows for a fraction of threads, keyed by ``question_id``.

    The sampling predicate depends only on a row's thread id, so only sampled rows are
    shuffled for the semi join that checks that their question exists.
    """
    is_sampled = uniform(seed, "question_id") < fraction
    rows = thread_rows(postings).filter(is_sampled)
    ids = question_ids(postings).filter(is_sampled)
    return lookup_join(rows, ids, "question_id", "left_semi")
