"""Truncate lineage by materializing to shared storage, which survives executor loss."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from threadtiers.filesystem import Folder
from threadtiers.session import DEFAULT_SPARK_CONF, preferring

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Target rows per task for iterative jobs; each row is compared with every centroid per iteration.
ROWS_PER_TASK = 8_000

_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_root = Folder(spark, Path(tempfile.gettempdir()).as_uri())
        checkpoint_dir = temp_root.make_temporary_child("threadtiers").path
    if not current_dir or not urlparse(current_dir).path.startswith(
        urlparse(checkpoint_dir).path
    ):
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the current thread checkpointed or spooled inside the block."""
    with Folder(spark, get_checkpoint_dir(spark)).short_lived_child(
        "short-lived"
    ) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder in shared storage that lasts until its scope or application ends."""
    if parent := _scoped_scratch_folder.get():
        return parent.make_child(f"{purpose}-{uuid4().hex}").path
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary_child(purpose).path


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage and return the result."""
    if _scoped_scratch_folder.get():
        return spooled(frame, "checkpoint")
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def spooled(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Unlike a checkpoint, this gives later scans column pruning and later joins accurate size
    statistics. Upstream shuffle files are never read again, so Spark can delete them immediately.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def spool_partitioned(frame: DataFrame, purpose: str, by: str) -> DataFrame:
    """Materialize like :func:`spooled`, partitioned on ``by``, a column with two or three values.

    This enables partition pruning in later scans. ``by`` becomes the last column.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    with preferring(spark, _SHUFFLE_CLEANUP_CONF | DEFAULT_SPARK_CONF):
        frame.write.partitionBy(by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_iteration(checkpoint: DataFrame, row_count: int) -> DataFrame:
    """Repartition a checkpoint for iterative processing, based on its ``row_count``."""
    n_partitions = min(
        math.ceil(row_count / ROWS_PER_TASK),
        shuffle_partitions(checkpoint.sparkSession),
    )
    return (
        checkpoint.coalesce(1)
        if n_partitions <= 1
        else checkpoint_reliably(checkpoint.repartition(n_partitions))
    )
