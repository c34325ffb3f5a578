"""Streaming jobs over the change feed. None uses a watermark, so late updates are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.summary import cluster_summary
from threadtiers.functions.scalars import utc_date
from threadtiers.jobs.clustering import publish_summary
from threadtiers.jobs.maintenance import PostingStore, change_table
from threadtiers.operators.features import posting_vectors
from threadtiers.operators.languages import question_languages
from threadtiers.operators.threads import answers
from threadtiers.operators.updates import latest_updates
from threadtiers.settings import DEFAULT_SPREAD, FEATURES, Centres
from threadtiers.sources.table import MergeOnReadTable, MergeRule, Table
from threadtiers.streaming.job import PublishingJob, rebuild_state
from threadtiers.vocabulary import Vocabulary

_DAILY_AGGREGATES = {
    "n_updates": "sum(n_updates)",
    "top_score": "max(top_score)",
    "n_late": "sum(n_late)",
}
_DAILY_THREAD_MERGE_RULE = MergeRule(["change_day", "question_id"], _DAILY_AGGREGATES)
_DAILY_LANGUAGE_MERGE_RULE = MergeRule(["change_day", "label"], _DAILY_AGGREGATES)
_POINT_WEIGHTS_MERGE_RULE = MergeRule(
    FEATURES, {"weight": "sum(weight)"}, shown="weight > 0"
)


class LatestPostings(PublishingJob):
    """Maintains the latest record of each changed posting, with per-batch upserts and deletes."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._changes = change_table(spark, f"{output}/changes")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.upsert(latest_updates(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._changes.read()


class DailyLanguageScores(PublishingJob):
    """Aggregates answer updates by UTC day and language: total count, top score and late count.

    Each question's language is derived from ``postings`` once and stored with the results.
    The streaming state holds only the update IDs needed for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        postings: DataFrame,
        vocabulary: Vocabulary,
    ):
        super().__init__(spark, output)
        self._postings = postings
        self._vocabulary = vocabulary
        self._languages = Table(spark, f"{output}/question_languages")
        self._days = MergeOnReadTable(
            spark,
            f"{output}/days",
            "change_day date, label string, n_updates bigint, top_score bigint, n_late bigint",
            _DAILY_LANGUAGE_MERGE_RULE,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates_df = answers(stream_df.filter(~col("is_deleted"))).select(
            "update_id",
            "question_id",
            "score",
            utc_date(col("changed_at")).alias("change_day"),
            expr("received_at > changed_at + INTERVAL 1 HOUR").alias("is_late"),
        )
        return updates_df.dropDuplicates(["update_id"])

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.has_batch(batch_id):
            rebuild_state(batch_df)
            return
        if not self._languages.exists():
            self._languages.replace(
                question_languages(self._postings, self._vocabulary)
            )
        metrics_df = batch_df.selectExpr(
            "*",
            "1L AS n_updates",
            "score AS top_score",
            "CAST(is_late AS bigint) AS n_late",
        )
        # Pre-aggregate to one row per thread and day so that hot threads do not skew the join.
        labelled_df = (
            _DAILY_THREAD_MERGE_RULE.merged(metrics_df)
            .join(self._languages.read(), "question_id")
            .withColumn("label", self._vocabulary.label_of(col("label_index")))
        )
        self._days.upsert(_DAILY_LANGUAGE_MERGE_RULE.merged(labelled_df), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


class StreamingReport(PublishingJob):
    """Maintains the cluster summary and report for fixed centres as ``postings`` change.

    Each batch retracts the affected threads' old points from a stored histogram and adds their new
    ones. The histogram is committed before the postings, so the changes in a batch that fails
    between the two commits can still be computed from the stored postings on retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        postings: DataFrame,
        centres: Centres,
        vocabulary: Vocabulary,
        spread: int = DEFAULT_SPREAD,
    ):
        super().__init__(spark, output)
        self._first_postings = postings
        self._centres = centres
        self._vocabulary = vocabulary
        self._spread = spread
        self._postings = PostingStore(spark, f"{output}/postings")
        schema = "x bigint, y bigint, weight bigint"
        self._points = MergeOnReadTable(
            spark, f"{output}/points", schema, _POINT_WEIGHTS_MERGE_RULE
        )
        self._summary = Table(spark, f"{output}/summary")

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        if not self._summary.exists():
            postings_df = self._postings.load(self._first_postings)
            self._points.replace(
                _POINT_WEIGHTS_MERGE_RULE.merged(self._vectors(postings_df, 1))
            )
            self._report()
        return super().start(stream_df, **trigger)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        revision = self._postings.revision(batch_df)
        deltas_df = self._vectors(revision.before, -1).union(
            self._vectors(revision.after, 1)
        )
        self._points.upsert(
            _POINT_WEIGHTS_MERGE_RULE.merged(deltas_df).filter("weight <> 0"), batch_id
        )
        self._postings.apply(revision)
        self._report()

    def result(self) -> DataFrame:
        return self._summary.read().drop("position")

    def _vectors(self, postings: DataFrame, weight: int) -> DataFrame:
        vectors_df = posting_vectors(postings, self._vocabulary, self._spread)
        return vectors_df.withColumn("weight", lit(weight))

    def _report(self) -> None:
        points = WeightedPoints.hold(self._points.read())
        summary_df = cluster_summary(
            points, self._centres, self._vocabulary, self._spread
        )
        publish_summary(summary_df, self.output)
