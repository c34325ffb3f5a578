"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadtiers.plans.lineage import short_lived_results
from threadtiers.session import preferring

# State in these jobs never expires, so keep it off-heap in RocksDB unless the caller overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results in one ``output`` folder.

    The checkpoint and results must stay in sync: to start from scratch, use a new folder.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink, without setting a checkpoint or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        with preferring(stream_df.sparkSession, _STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class PublishingJob(StreamJob):
    """A job that updates its stored results through ``foreachBatch``.

    On restart, Spark retries an unfinished batch with the same batch ID. These jobs commit under
    that ID and skip writes that are already committed, so no row is lost or counted twice.
    """

    output_mode = "append"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_results(self.spark):
                self.publish(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with Spark managing state."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of the prepared stream."""


def rebuild_state(batch_df: DataFrame) -> None:
    """Run an already committed batch into a no-op sink so that Spark still updates its state."""
    batch_df.write.format("noop").mode("append").save()
