"""Streaming jobs over raw dump lines and postings.

Postings have no event time, and an answer may arrive at any time before or after its question, so
thread state can never expire. These jobs therefore keep that state in Parquet tables rather than
in state stores, which would have to hold every thread on the executors.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from threadtiers.functions.scalars import clip_lower
from threadtiers.jobs import loading
from threadtiers.operators.threads import (
    answers,
    is_answer,
    is_question,
    question_ids,
    thread_rows,
)
from threadtiers.plans.lineage import spooled, spool_partitioned
from threadtiers.plans.skew import HotKeyDetector, lookup_join
from threadtiers.schemas import POSTING_COLUMNS
from threadtiers.sources.table import (
    SECTION,
    IdRangePartitioner,
    MergeOnReadTable,
    MergeRule,
    RangePartitionedTable,
)
from threadtiers.streaming.job import PublishingJob, StreamJob
from threadtiers.vocabulary import Vocabulary

_ANSWERS_SCHEMA = "question_id bigint, answer_id bigint, answer_score bigint"
# When an answer's question arrived, relative to the current batch.
_EARLIER, _NOW, _NOT_YET = range(3)

_THREAD_SCORES_MERGE_RULE = MergeRule(
    ["question_id"],
    {
        "label_index": "min(label_index)",
        "high_score": "max(high_score)",
        "n_answer_rows": "sum(n_answer_rows)",
        "is_asked": "bool_or(is_asked)",
    },
    shown="is_asked AND n_answer_rows > 0",
    hidden=["is_asked"],
)


class DumpIngest(StreamJob):
    """Parses incoming lines, appending valid postings and quarantining malformed lines.

    Both outputs are partitions of one file sink, so each batch is committed to both atomically.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = (
            loading.parse_into_sections(stream_df)
            .writeStream.format("parquet")
            .partitionBy(SECTION)
        )
        return sink.option("path", f"{self.output}/ingested")

    def result(self) -> DataFrame:
        """Return the parsed postings, with their source ``line_id`` if the input had one."""
        return self._section(loading.POSTINGS).select("line_id", *POSTING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The malformed lines, unchanged, with where they came from and the ``reason``."""
        return self._section(loading.QUARANTINE).select(*loading.QUARANTINE_COLUMNS)

    def _section(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(f"{loading.LOADED_SCHEMA}, {SECTION} string")
        return reader.parquet(f"{self.output}/ingested").filter(col(SECTION) == name)


class PairMatcher(PublishingJob):
    """Joins answers to questions, appending each distinct (question, answer, score) row once.

    Unmatched answers are buffered in ``waiting`` and move to ``pairs`` when their question arrives.
    The tables are partitioned by question ID range, and a batch reads only affected partitions.
    Batch joins are used because they can split a hot key, whereas a stream-stream join would keep
    the whole thread in one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        partitioner: IdRangePartitioner = IdRangePartitioner("question_id"),
    ):
        super().__init__(spark, output)
        self._ranges = partitioner
        self._pairs = RangePartitionedTable(
            spark, f"{output}/pairs", _ANSWERS_SCHEMA, partitioner
        )
        self._waiting = RangePartitionedTable(
            spark, f"{output}/waiting", _ANSWERS_SCHEMA, partitioner
        )
        self._questions = RangePartitionedTable(
            spark, f"{output}/questions", "question_id bigint", partitioner
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("id", "posting_type", "parent_id", "score")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # `waiting` is committed last, so an interrupted batch loses no buffered answers.
        if self._waiting.has_batch(batch_id):
            return
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            partition_ids = self._ranges.touched_by(thread_rows(batch_df))
            classified_df = self._place_answers(
                batch_df,
                partition_ids,
                self._add_questions(batch_df, partition_ids, batch_id),
            )
        finally:
            batch_df.unpersist()

        initial_pairs_df, additional_pairs_df, unmatched_df = (
            classified_df.filter(col("asked") == status).drop("asked")
            for status in (_NOW, _EARLIER, _NOT_YET)
        )
        # Only questions from earlier batches can have existing pairs to deduplicate against.
        additional_pairs_df = additional_pairs_df.join(
            self._pairs.read_ranges(partition_ids),
            additional_pairs_df.columns,
            "left_anti",
        )
        self._pairs.append(initial_pairs_df.union(additional_pairs_df), batch_id)
        self._waiting.replace_ranges(partition_ids, unmatched_df, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _add_questions(
        self, batch_df: DataFrame, partition_ids: set[str], batch_id: int
    ) -> DataFrame:
        """Append new questions and return all questions in the partitions, with arrival status."""
        existing_df = self._questions.read_ranges(partition_ids)
        new_df = spooled(
            question_ids(batch_df).join(existing_df, "question_id", "left_anti"),
            "questions",
        )
        self._questions.append(new_df, batch_id)
        earlier_df = existing_df.withColumn("asked", lit(_EARLIER))
        return earlier_df.union(new_df.withColumn("asked", lit(_NOW)))

    def _place_answers(
        self, batch_df: DataFrame, partition_ids: set[str], questions_df: DataFrame
    ) -> DataFrame:
        """Materialise distinct new and buffered answers, partitioned by question arrival status."""
        buffered_df = self._waiting.read_ranges(partition_ids)
        answers_df = buffered_df.union(
            answers(batch_df).select("question_id", "id", "score")
        )
        detector = HotKeyDetector(answers_df, "question_id")
        joined_df = lookup_join(
            answers_df.distinct(), questions_df, "question_id", "left", detector
        )
        return spool_partitioned(
            joined_df.fillna(_NOT_YET, ["asked"]), "answers", "asked"
        )


class HighScoreTracker(PublishingJob):
    """Maintains a table of each answered question's high score, language and answer row count.

    Questions and answers are both aggregated into their thread's row, so arrival order does not
    matter. The cost of a batch is proportional to the number of threads it affects.
    """

    def __init__(self, spark: SparkSession, output: str, vocabulary: Vocabulary):
        super().__init__(spark, output)
        self._vocabulary = vocabulary
        self._scores = MergeOnReadTable(
            spark,
            f"{output}/scores",
            "question_id bigint, label_index bigint, high_score bigint, n_answer_rows bigint, "
            "is_asked boolean",
            _THREAD_SCORES_MERGE_RULE,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return thread_rows(stream_df).select(
            "question_id",
            when(is_question(), self._vocabulary.index_of("tag")).alias("label_index"),
            when(is_answer(), clip_lower(col("score"))).alias("high_score"),
            is_answer().cast("bigint").alias("n_answer_rows"),
            is_question().alias("is_asked"),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.upsert(_THREAD_SCORES_MERGE_RULE.merged(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()
