"""Queries over the text dump in ``posting_lines``."""

from pyspark.sql import DataFrame, SparkSession

from threadtiers.jobs import exchange, loading
from threadtiers.operators import audits, parsing
from threadtiers.queries.common import output_folder, text_dump
from threadtiers.sources.catalog import Catalog


def parse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed lines into typed postings without writing any output."""
    return parsing.parse_postings(
        Catalog(spark, folder).posting_lines(), on_error="drop"
    )


def read_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the dump from text files into a postings table, setting malformed lines aside."""
    dump_path = text_dump(Catalog(spark, folder))
    return loading.load_dump(spark, dump_path, output_folder(spark, output)).postings()


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List every malformed line with its place and the reason that it cannot be parsed."""
    return parsing.malformed_lines(Catalog(spark, folder).posting_lines())


def validate_dump_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load only the files with no malformed lines, and return each file's validation result."""
    lines_df = Catalog(spark, folder).posting_lines()
    return loading.load_valid_files(lines_df, output_folder(spark, output))


def feature_vectors(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    strict: bool = False,
    expected_rows: int | None = None,
) -> DataFrame:
    """Build and store a table of (language, best answer score) feature vectors from the dump."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    loaded_dump = loading.LoadedDump(spark, f"{output}/loaded").replace(
        tables.posting_lines(), strict
    )
    return loading.store_vectors(
        loaded_dump.postings(), output, tables.vocabulary(), expected_rows=expected_rows
    )


def vector_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows retained and dropped at each stage from raw lines to feature vectors."""
    tables = Catalog(spark, folder)
    return audits.vector_funnel(tables.posting_lines(), tables.vocabulary())


def consolidate_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Combine the typed table, text dump and nested archive into one deduplicated table."""
    tables = Catalog(spark, folder)
    output = output_folder(spark, output)
    sources = tables.postings(), tables.posting_lines(), tables.thread_archive()
    return exchange.consolidate_postings(*sources, output)


def export_dump(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the postings as a text dump, quarantining rows that would not round-trip."""
    postings_df = Catalog(spark, folder).postings()
    dump, quarantine = exchange.export_dump(postings_df, output_folder(spark, output))
    written_df = dump.read().selectExpr(
        "bigint(split_part(line, ',', 2)) AS id", "'written'", "line"
    )
    return (
        quarantine.read()
        .selectExpr("id", "status", "string(NULL) AS line")
        .union(written_df)
    )
