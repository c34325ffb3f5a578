"""Apply NumPy and Arrow functions to a DataFrame in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtiers.filesystem import Folder
from threadtiers.plans.lineage import get_checkpoint_dir

Columns = Mapping[str, Any]

# Target bytes of text per batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield name-to-column mappings."""
    _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to one record batch at a time, using :func:`map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def count_cells(
    df: DataFrame,
    get_bin_indices: Callable[[pa.RecordBatch], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    """Compute a histogram of the indices that ``get_bin_indices`` returns across all of ``df``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            counts += np.bincount(get_bin_indices(batch), minlength=num_bins)
        nonzero_bins = np.flatnonzero(counts)
        yield {"cell": nonzero_bins, "n": counts[nonzero_bins]}

    partial_counts = map_partitions(df, count_partition, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_bytes) // batch_bytes, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once. If it runs from an archive, they already have it."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            entry_name = source.relative_to(_PACKAGE.parent).as_posix()
            archive.writestr(entry_name, source.read_bytes())
    staging_dir = Folder(spark, get_checkpoint_dir(spark)).make_temporary_child("code")
    file_name = f"{_PACKAGE.name}-{uuid4().hex}.zip"
    staging_dir.write_bytes(file_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir.path}/{file_name}")
    _contexts_with_package.add(spark.sparkContext)
