"""Readers and writers for text dumps of postings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from threadtiers.operators.parsing import OnError, parse_postings
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import bounded_join

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the text files at ``path`` as rows of ``line_id``, ``file_name`` and raw ``line``.

    ``line_id`` is the 1-based line number within the file if ``numbered``, otherwise null. Files
    are read in parallel splits, so numbering needs an extra pass to count the lines per split.
    """
    text_df = spark.read.text(path)
    return _to_numbered_lines(text_df) if numbered else _to_lines(text_df)


def read_lines_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Streaming version of :func:`read_lines`; ``options`` are passed to the file source."""
    return _to_lines(spark.readStream.options(**options).text(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as headerless text files that round-trip unchanged."""
    line = col("line")
    # Readers strip a file's leading byte order mark, so add another if the first line has one.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    bom_escaped = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    lines.select(bom_escaped.otherwise(line)).write.option("maxRecordsPerFile", 0).text(
        path
    )


def read_postings(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read headerless text files and parse them into typed postings."""
    return parse_postings(read_lines(spark, path), on_error)


def _to_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_path AS file_name", "value AS line"
    )


def _to_numbered_lines(text_df: DataFrame) -> DataFrame:
    split_keys = ["file_name", "split_start"]
    lines = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line",
    )
    window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(window) - col("last_row_id")).alias("shift")
        )
    )
    offsets = spooled(offsets, "splits")
    return bounded_join(lines, offsets, split_keys, offsets.count(), "left").selectExpr(
        "row_id + shift AS line_id", "file_name", "line"
    )
