"""Apply a change feed, which may contain late or duplicate updates, to a postings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, when

from threadtiers.operators.scoring import thread_high_scores
from threadtiers.plans.lineage import spooled
from threadtiers.plans.ordering import top_per_group
from threadtiers.plans.sieve import KeyFilter
from threadtiers.plans.sizing import estimate_task_count
from threadtiers.plans.skew import HotKeyDetector
from threadtiers.schemas import POSTING_COLUMNS

# These columns order the updates to an id; greater values mean a newer version.
VERSION_COLUMNS = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per ``id`` by ``changed_at``, breaking ties by ``update_id``.

    Tombstones are kept, so the same function can merge the result with further updates.
    """
    return top_per_group(
        updates, ["id"], [*map(desc, VERSION_COLUMNS)], 1, "_age"
    ).drop("_age")


def build_changed_id_filter(changes: DataFrame) -> KeyFilter:
    """Build an id filter from materialized ``changes`` to find their rows in a far larger table."""
    return KeyFilter(changes.select("id"), "id")


def newer_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the :func:`latest_updates` that are newer than all known ``versions`` of their id."""
    if versions.isEmpty():
        return changes
    changes = spooled(changes, "changes")
    existing = build_changed_id_filter(changes).join(versions, "left_semi")
    existing = existing.select(
        col("id").alias("rival_id"), struct(*VERSION_COLUMNS).alias("rival")
    )
    is_stale = (col("id") == col("rival_id")) & (
        struct(*VERSION_COLUMNS) <= col("rival")
    )
    return changes.join(existing, is_stale, "left_anti")


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes``, the output of :func:`latest_updates`, to the postings.

    Each change either upserts its record, replacing all rows with that id, or deletes the id.
    """
    return unchanged_postings(postings.select(*POSTING_COLUMNS), changes).unionByName(
        upserted_records(changes)
    )


def unchanged_postings(
    postings: DataFrame, changes: DataFrame, probe: HotKeyDetector | None = None
) -> DataFrame:
    """Return the postings whose id does not appear in ``changes``."""
    return build_changed_id_filter(spooled(changes.select("id"), "ids")).join(
        postings, "left_anti", probe
    )


def upserted_records(changes: DataFrame) -> DataFrame:
    """Return the posting records of all changes except deletes."""
    return changes.filter(~col("is_deleted")).select(*POSTING_COLUMNS)


def with_origins(
    changes: DataFrame, replaced: DataFrame, prior_changes: DataFrame
) -> DataFrame:
    """Add ``origin``: ``updated`` if the id existed before any changes, otherwise ``inserted``.

    The value is derived from the ``origin`` columns of the ``replaced`` postings and
    ``prior_changes``, which may also contain ``kept``.
    """
    origins = replaced.select("id", "origin").union(
        prior_changes.select("id", "origin")
    )
    updated = (
        origins.filter("origin <> 'inserted'")
        .selectExpr("id", "'updated' AS origin")
        .distinct()
    )
    tasks = estimate_task_count(changes.sparkSession, changes.count())
    changes, updated = (side.repartition(tasks, "id") for side in (changes, updated))
    return changes.join(updated.hint("merge"), "id", "left").fillna(
        "inserted", ["origin"]
    )


def high_score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return questions whose high score differs between two snapshots, with the ``change_kind``."""
    old = col("old_high_score")
    new = col("new_high_score")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    old_scores = thread_high_scores(before).toDF("question_id", "old_high_score")
    new_scores = thread_high_scores(after).toDF("question_id", "new_high_score")
    return (
        old_scores.join(new_scores, "question_id", "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("change_kind", change_kind)
    )
