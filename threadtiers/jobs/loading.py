"""Load raw dump lines into a postings table, and write the tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from threadtiers import schemas
from threadtiers.operators.audits import validate_files
from threadtiers.operators.features import posting_vectors, require_row_count
from threadtiers.operators.parsing import (
    inspect_lines,
    parse_postings,
    require_well_formed,
)
from threadtiers.operators.threads import answers, group_threads, questions
from threadtiers.plans.skew import lookup_join
from threadtiers.settings import DEFAULT_SPREAD
from threadtiers.sources.dump import read_lines
from threadtiers.sources.table import SECTION, PartitionedTable, Table
from threadtiers.vocabulary import Vocabulary

# A loaded dump has two partitions. Each populates only its own columns of the shared schema.
POSTINGS = "postings"
QUARANTINE = "quarantine"
LOADED_SCHEMA = f"{schemas.POSTING_LINES}, reason string, {schemas.POSTINGS}"
QUARANTINE_COLUMNS = ("line_id", "file_name", "line", "reason")


class LoadedDump:
    """A table of parsed postings and quarantined malformed lines.

    Each line is parsed once and routed to exactly one partition. Both are committed together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, LOADED_SCHEMA, [POSTINGS, QUARANTINE]
        )

    def replace(self, lines: DataFrame, strict: bool = False) -> LoadedDump:
        """Overwrite any previous load with ``lines``. If ``strict``, fail on a malformed line."""
        self._table.replace(
            parse_into_sections(require_well_formed(lines) if strict else lines)
        )
        return self

    def postings(self) -> DataFrame:
        return self._table.section(POSTINGS).read().select(*schemas.POSTING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The malformed lines, unchanged, with where they came from and the ``reason``."""
        return self._table.section(QUARANTINE).read().select(*QUARANTINE_COLUMNS)


def parse_into_sections(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` and give each its section. Only a malformed line keeps its text."""
    is_malformed = col("reason").isNotNull()
    return inspect_lines(lines).withColumns(
        {
            "file_name": when(is_malformed, col("file_name")),
            "line": when(is_malformed, col("line")),
            SECTION: when(is_malformed, QUARANTINE).otherwise(POSTINGS),
        }
    )


def load_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    strict: bool = False,
    numbered: bool = False,
) -> LoadedDump:
    """Load the headerless text files at ``dump_path``, overwriting ``<output_dir>/loaded``.

    If ``numbered``, quarantined rows include line numbers, which costs an extra scan of the files.
    """
    return LoadedDump(spark, f"{output_dir}/loaded").replace(
        read_lines(spark, dump_path, numbered), strict
    )


def load_valid_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load only the files in which every line parses, and return per-file validation results.

    Writes ``<output_dir>/verdicts`` and ``<output_dir>/postings``.
    """
    spark = lines.sparkSession
    validation_results = (
        Table(spark, f"{output_dir}/verdicts").replace(validate_files(lines)).read()
    )
    valid_files = validation_results.filter("ok").select("file_name")
    valid_lines = lookup_join(lines, valid_files, "file_name", "left_semi")
    Table(spark, f"{output_dir}/postings", schemas.POSTINGS).replace(
        parse_postings(valid_lines, "drop")
    )
    return validation_results


def split_postings(postings: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``<output_dir>/questions`` and ``<output_dir>/answers``, keyed by ``question_id``."""
    spark = postings.sparkSession
    schema = f"question_id bigint, {schemas.POSTINGS}"
    return (
        Table(spark, f"{output_dir}/questions", schema)
        .replace(questions(postings))
        .read(),
        Table(spark, f"{output_dir}/answers", schema).replace(answers(postings)).read(),
    )


def store_threads(postings: DataFrame, output_dir: str) -> DataFrame:
    """Write the nested threads to ``<output_dir>/threads`` and read them back.

    Whole threads and chunks of split threads are separate partitions, so each can be read alone.
    """
    is_whole_by_partition = {"whole": True, "pieces": False}
    table = PartitionedTable(
        postings.sparkSession,
        f"{output_dir}/threads",
        schemas.THREADS,
        [*is_whole_by_partition],
    )
    partition_col = when(col("is_whole"), "whole").otherwise("pieces")
    table.replace(group_threads(postings).withColumn(SECTION, partition_col))
    whole_threads, thread_chunks = (
        table.section(name).read().withColumn("is_whole", lit(is_whole))
        for name, is_whole in is_whole_by_partition.items()
    )
    return whole_threads.union(thread_chunks)


def store_vectors(
    postings: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    spread: int = DEFAULT_SPREAD,
    expected_rows: int | None = None,
) -> DataFrame:
    """Write feature vectors to ``<output_dir>/vectors``, aborting on an unexpected row count."""

    def validate_row_count(staged_df: DataFrame) -> None:
        if expected_rows is not None:
            require_row_count(staged_df.count(), expected_rows)

    table = Table(postings.sparkSession, f"{output_dir}/vectors", schemas.VECTORS)
    return table.replace(
        posting_vectors(postings, vocabulary, spread), gate=validate_row_count
    ).read()
