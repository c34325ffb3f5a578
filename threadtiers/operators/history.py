"""Daily history of each question's high score as SCD Type 2 validity intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from threadtiers.functions.scalars import utc_date
from threadtiers.operators.threads import is_answer, is_question, thread_rows
from threadtiers.operators.updates import VERSION_COLUMNS
from threadtiers.plans.lineage import spooled
from threadtiers.plans.ordering import top_per_group
from threadtiers.plans.sieve import KeyFilter
from threadtiers.plans.sizing import estimate_task_count

# Sentinel epoch days for intervals that start before all updates or are open-ended.
_BEGINNING, _NEVER = -(2**31) + 1, 2**31 - 1

_TRACKED_COLUMNS = ("id", "posting_type", "parent_id", "score")

# A thread's high score on each day on which one of its `spans` begins or ends.
_STATES = f"""transform(
    sort_array(array_union(array_append(spans.since, {_NEVER}), spans.until)),
    day -> aggregate(
        filter(spans, span -> span.since <= day AND day < span.until),
        struct(false AS is_asked, bigint(NULL) AS top),
        (s, t) -> struct(s.is_asked OR t.is_asked AS is_asked, greatest(s.top, t.top) AS top),
        s -> struct(day, if(s.is_asked AND s.top IS NOT NULL, greatest(s.top, 0), NULL) AS score)
    )
)"""
_CHANGE_POINTS = (
    "filter(states, (state, n) -> NOT state.score <=> get(states, n - 1).score)"
)
_VALIDITY_INTERVALS = """filter(
    transform(turns, (turn, n) -> struct(turn.score, turn.day, get(turns, n + 1).day AS until)),
    run -> run.score IS NOT NULL
)"""


def high_score_history(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per ``question_id`` and interval of UTC days with a constant ``high_score``.

    ``version`` numbers a question's intervals from 1. ``valid_from`` is null for an interval that
    predates all updates. ``valid_to`` is exclusive, and null for the current interval.

    Each posting version is valid for a date range. A thread's postings are aggregated by range
    before ``collect_list``, so row size is bounded by the number of ranges, not by thread length.
    """
    n_tasks = estimate_task_count(
        postings.sparkSession, postings.count() + updates.count()
    )
    spans = (
        thread_rows(_record_versions(postings, updates))
        .groupBy("question_id", "since", "until")
        .agg(
            bool_or(is_question()).alias("is_asked"),
            F.max(when(is_answer(), col("score"))).alias("top"),
        )
        .repartition(n_tasks, "question_id")
        .groupBy("question_id")
        .agg(collect_list(struct("since", "until", "is_asked", "top")).alias("spans"))
    )
    return (
        spans.selectExpr("question_id", f"{_STATES} AS states")
        .selectExpr("question_id", f"{_CHANGE_POINTS} AS turns")
        .selectExpr("question_id", f"posexplode({_VALIDITY_INTERVALS}) AS (n, run)")
        .selectExpr(
            "question_id",
            "n + 1 AS version",
            "run.score AS high_score",
            f"date_from_unix_date(nullif(run.day, {_BEGINNING})) AS valid_from",
            f"date_from_unix_date(nullif(run.until, {_NEVER})) AS valid_to",
        )
    )


def _record_versions(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every end-of-day record version with its validity interval ``[since, until)``."""
    dated = updates.withColumn("since", unix_date(utc_date(col("changed_at"))))
    daily = top_per_group(
        dated, ["id", "since"], [*map(desc, VERSION_COLUMNS)], 1, "age"
    )
    until = lead("since", default=_NEVER).over(
        Window.partitionBy("id").orderBy("since")
    )
    daily = spooled(
        daily.select(*_TRACKED_COLUMNS, "is_deleted", "since", until.alias("until")),
        "daily",
    )

    first_changes = spooled(
        daily.groupBy("id").agg(F.min("since").alias("until")), "first-changes"
    )
    snapshot = KeyFilter(first_changes, "id").join(
        postings.select(*_TRACKED_COLUMNS), "left"
    )
    snapshot = snapshot.fillna(_NEVER, ["until"]).withColumn("since", lit(_BEGINNING))
    return snapshot.unionByName(daily.filter(~col("is_deleted")).drop("is_deleted"))
