"""Read incoming files as a stream, and backfill a streaming job from a stored table."""

import math
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from threadtiers.filesystem import Folder
from threadtiers.sources.journal import Journal
from threadtiers.streaming.job import StreamJob

DEFAULT_BATCHES = 3

_DELIVERY = "delivery"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream.

    ``options`` are passed to the file source; use ``maxBytesPerTrigger`` to limit the batch size.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def replay(
    df: DataFrame,
    job: StreamJob,
    delivery: Column | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay ``df`` unchanged through ``job`` in several batches and return the job's result.

    Rows arrive in lexicographic order of ``delivery``. By default they are distributed by a hash of
    their position, so duplicates can land in different batches. The job stops after each batch and
    restarts from its checkpoint, like a scheduled job. An interrupted replay resumes where it left
    off.
    """
    spark = df.sparkSession
    if delivery is None:
        delivery = pmod(xxhash64(monotonically_increasing_id()), lit(num_batches))
    staging_folder = _stage_deliveries(df.withColumn(_DELIVERY, delivery), job.output)
    deliveries = [
        name for name in staging_folder.names() if name.startswith(f"{_DELIVERY}=")
    ]
    deliveries_per_batch = math.ceil(len(deliveries) / num_batches)

    input_folder = Folder(spark, job.output).make_child("inbox")
    stream_df = read_parquet_stream(spark, input_folder.path, df.schema)
    for batch_deliveries in (
        batched(deliveries, deliveries_per_batch) if deliveries else [()]
    ):
        for name in batch_deliveries:
            staging_folder.move(name, input_folder, name.replace("=", "-"))
        job.catch_up(stream_df)
    return job.result()


def _stage_deliveries(df: DataFrame, output: str) -> Folder:
    """Stage ``df`` unless it is already staged, and return the folder of pending deliveries."""
    journal = Journal(df.sparkSession, f"{output}/replay")
    if not journal.last_number():
        name = f"pending-{uuid4().hex}"
        df.write.partitionBy(_DELIVERY).parquet(f"{journal.folder.path}/{name}")
        journal.add({"pending": name})
    return Folder(
        df.sparkSession, f"{journal.folder.path}/{journal.latest()['pending']}"
    )
