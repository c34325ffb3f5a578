"""Incrementally maintain the postings and score tables from a change data capture (CDC) feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from threadtiers import schemas
from threadtiers.operators.scoring import thread_high_scores
from threadtiers.operators.threads import is_question, thread_rows
from threadtiers.operators.updates import (
    VERSION_COLUMNS,
    apply_changes,
    build_changed_id_filter,
    high_score_changes,
    latest_updates,
    newer_changes,
    upserted_records,
    with_origins,
)
from threadtiers.plans.lineage import spooled, spool_partitioned
from threadtiers.plans.sieve import KeyFilter
from threadtiers.plans.skew import HotKeyDetector, shuffled_join
from threadtiers.session import DEFAULT_SPARK_CONF, preferring
from threadtiers.sources.table import (
    SECTION,
    LatestRowTable,
    MergeOnReadTable,
    MergeRule,
    PartitionedTable,
    Table,
)

_VERSIONED_SCHEMA = f"{schemas.POSTINGS}, update_id bigint, changed_at timestamp"
_QUESTIONS = "questions"
_POSTINGS = "postings"
_VERSIONS = "versions"
_CANDIDATES = "candidates"


def change_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return a table of the latest record per id, with its ``update_id`` and ``changed_at``.

    Deletes are retained as tombstones, so a late-arriving older update cannot undo them.
    """
    schema = f"{_VERSIONED_SCHEMA}, is_deleted boolean"
    order_by = ", ".join(VERSION_COLUMNS)
    merge_rule = MergeRule.latest(
        schema, "id", order_by, shown="NOT is_deleted", hidden=["is_deleted"]
    )
    return MergeOnReadTable(spark, path, schema, merge_rule)


@dataclass(frozen=True)
class Revision:
    """A batch's effective ``changes``, with the affected threads ``before`` and ``after`` them.

    Some unaffected threads may be included. They are complete and identical in both snapshots.
    """

    changes: DataFrame
    before: DataFrame
    after: DataFrame


class PostingStore:
    """A merge-on-read postings table with idempotent, order-independent merges.

    A merge writes only its batch: changes are stored separately and applied to the base on read.
    Once they exceed ``fold_share`` of the base row count, they are compacted into it. Only the
    version of a compacted change is tracked afterwards, to reject late-arriving older updates.
    """

    def __init__(self, spark: SparkSession, path: str, fold_share: float = 0.2):
        schema = f"{_VERSIONED_SCHEMA}, origin string"
        self._base = PartitionedTable(
            spark, f"{path}/base", schema, [_QUESTIONS, _POSTINGS]
        )
        self._base_size: int | None = None
        self._pending = change_table(spark, f"{path}/changes")
        self._fold_share = fold_share

    def load(self, postings: DataFrame) -> DataFrame:
        """Overwrite the store with a full load of ``postings``, and return the stored rows."""
        initial_metadata = dict.fromkeys(VERSION_COLUMNS) | {
            "origin": "kept",
            SECTION: _posting_section(),
        }
        self._pending.clear()
        self._replace_base(
            postings.withColumns({k: lit(v) for k, v in initial_metadata.items()})
        )
        return self._base_postings().drop("origin")

    def merge(self, updates: DataFrame) -> None:
        """Merge one batch atomically. An interrupted merge leaves the table unchanged."""
        self._add(newer_changes(latest_updates(updates), self._folded_versions()))

    def catch_up(self, updates: DataFrame, num_batches: int) -> None:
        """Merge a backlog sequentially, in ``num_batches`` equal intervals of ``received_at``."""
        received_micros = unix_micros("received_at")
        min_micros, max_micros = updates.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_micros is None:
            return
        interval = (max_micros - min_micros) // num_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            bounds = (
                timestamp_micros(lit(micros))
                for micros in (start, start + interval - 1)
            )
            self.merge(updates.filter(col("received_at").between(*bounds)))

    def revision(self, updates: DataFrame) -> Revision:
        """Preview a batch's effect, so derived tables can be updated before calling :meth:`apply`.

        Scans the base twice: to find the threads of the changed ids, then to read their rows.
        Only rows that may have a change are shuffled, and both snapshots are materialised.
        """
        pending = spooled(self._pending.read_with_markers(), "pending")
        versions = pending.select("id", *VERSION_COLUMNS).union(
            self._folded_versions().drop("origin")
        )
        changes = spooled(newer_changes(latest_updates(updates), versions), "changes")
        base = self._base_postings().drop("origin").withColumn("in_base", lit(True))
        stored_rows = thread_rows(
            base.union(upserted_records(pending).withColumn("in_base", lit(False)))
        )

        changed_id_filter = build_changed_id_filter(changes)
        pending_id_filter = build_changed_id_filter(pending)
        upserts = upserted_records(changes)
        threads = _find_affected_threads(
            stored_rows, changed_id_filter, upserts
        ).candidates(stored_rows)
        threads = changed_id_filter.marked(
            pending_id_filter.marked(threads, "maybe_overlaid"), "maybe_changed"
        )
        before = _get_current_rows(threads, pending, changes)
        after = (
            before.filter(~col("is_changed"))
            .select(*schemas.POSTING_COLUMNS)
            .union(upserts)
        )
        return Revision(changes, before.select(*schemas.POSTING_COLUMNS), after)

    def apply(self, revision: Revision) -> None:
        self._add(revision.changes)

    def fold(self) -> None:
        """Compact pending changes into the base. An interruption leaves the postings unchanged."""
        postings, versions = self._folded()
        partition_dfs = (
            postings.withColumn(SECTION, _posting_section()),
            versions.withColumn(SECTION, lit(_VERSIONS)),
        )
        self._replace_base(
            DataFrame.unionByName(*partition_dfs, allowMissingColumns=True)
        )
        self._pending.clear()

    def read(self) -> DataFrame:
        """Return the current postings."""
        return apply_changes(self._base_postings(), self._pending.read_with_markers())

    def read_with_origin(self) -> DataFrame:
        """Return the current postings, labelled kept, updated or inserted since the full load."""
        return self._folded()[0]

    def _add(self, changes: DataFrame) -> None:
        self._pending.upsert(changes)
        if self._base_size is None:
            self._base_size = self._base_postings().count()
        if self._pending.count_written() > self._fold_share * self._base_size:
            self.fold()

    def _replace_base(self, df: DataFrame) -> None:
        self._base_size = None
        with preferring(df.sparkSession, DEFAULT_SPARK_CONF):
            self._base.replace(df)

    def _folded(self) -> tuple[DataFrame, DataFrame]:
        """Return the postings and versions that the base would hold after compaction."""
        base = self._base_postings()
        versions = self._folded_versions()
        pending = spooled(self._pending.read_with_markers(), "pending")
        pending_id_filter = build_changed_id_filter(pending)
        hot_key_detector = HotKeyDetector(base, "id")
        changes = with_origins(
            pending,
            pending_id_filter.join(base, "left_semi", hot_key_detector),
            versions,
        )
        upserts = changes.filter(~col("is_deleted")).select(base.columns)
        return (
            pending_id_filter.join(base, "left_anti", hot_key_detector).unionByName(
                upserts
            ),
            versions.join(pending, "id", "left_anti").unionByName(
                changes.select(versions.columns)
            ),
        )

    def _base_postings(self) -> DataFrame:
        return self._base.read().select(*schemas.POSTING_COLUMNS, "origin")

    def _folded_versions(self) -> DataFrame:
        return (
            self._base.section(_VERSIONS)
            .read()
            .select("id", *VERSION_COLUMNS, "origin")
        )


class HighScoreStore:
    """A table of each answered question's high score, updated incrementally with the postings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "question_id bigint, high_score bigint"
        is_scored = "high_score IS NOT NULL"
        self.postings = PostingStore(spark, f"{path}/postings")
        self._scores = LatestRowTable(
            spark, f"{path}/scores", schema, "question_id", is_scored
        )
        self._last_changes = Table(spark, f"{path}/last_changes")

    def load(self, postings: DataFrame) -> None:
        """Overwrite the store with a full load of ``postings``, and recompute all scores."""
        self.postings.load(postings)
        self._scores.replace(thread_high_scores(postings))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Merge one batch, rescore only the affected threads, and return the changed scores.

        An interrupted refresh must be retried. Rerunning a completed one leaves the data unchanged.
        """
        revision = self.postings.revision(updates)
        score_changes = high_score_changes(revision.before, revision.after)
        stored_changes = self._last_changes.replace(score_changes).read()
        self._scores.upsert(
            stored_changes.selectExpr("question_id", "new_high_score AS high_score")
        )
        self.postings.apply(revision)
        return stored_changes

    def read(self) -> DataFrame:
        """Return the current ``high_score`` for each ``question_id``."""
        return self._scores.read()


def _posting_section() -> Column:
    """Return a posting's partition. Separating questions allows partition pruning by type."""
    return when(is_question(), _QUESTIONS).otherwise(_POSTINGS)


def _find_affected_threads(
    stored_rows: DataFrame, changed_id_filter: KeyFilter, upserts: DataFrame
) -> KeyFilter:
    """Find threads with an upserted row or a stored row of a changed id, even a superseded one."""
    candidate_keys = spooled(
        changed_id_filter.candidates(stored_rows.select("id", "question_id")), "places"
    )
    old_thread_ids = changed_id_filter.join(candidate_keys, "left_semi").select(
        "question_id"
    )
    new_thread_ids = thread_rows(upserts).select("question_id")
    return KeyFilter(
        spooled(old_thread_ids.union(new_thread_ids).distinct(), "touched-threads"),
        "question_id",
    )


def _get_current_rows(
    flagged_rows: DataFrame, pending: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``flagged_rows`` not superseded by ``pending``, with an ``is_changed`` column.

    A single pass partitions out the rows that may have a pending or new change. Only those are joined.
    """
    is_candidate = col("maybe_overlaid") | col("maybe_changed")
    partition_col = when(is_candidate, _CANDIDATES).otherwise(_posting_section())
    rows = flagged_rows.select(
        *schemas.POSTING_COLUMNS, "in_base", partition_col.alias(SECTION)
    )
    rows = spool_partitioned(rows, "threads", SECTION)

    candidates = rows.filter(col(SECTION) == _CANDIDATES)
    hot_key_detector = HotKeyDetector(candidates, "id")
    for flag_name, updates in (("is_overlaid", pending), ("is_changed", changes)):
        updated_ids = updates.select("id", lit(True).alias(flag_name))
        candidates = shuffled_join(
            candidates, updated_ids, "id", "left", hot_key_detector
        )
    current_candidates = candidates.filter("NOT in_base OR is_overlaid IS NULL").select(
        *schemas.POSTING_COLUMNS,
        col("is_changed").isNotNull().alias("is_changed"),
        _posting_section().alias(SECTION),
    )
    unchanged_rows = rows.filter(col(SECTION) != _CANDIDATES).withColumn(
        "is_changed", lit(False)
    )
    return spool_partitioned(current_candidates, "candidates", SECTION).unionByName(
        unchanged_rows.drop("in_base")
    )
