"""From raw documents to packed training sequences: clean, deduplicate, decontaminate, pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last returns the ``documents`` schema, recomputing ``n_chars`` if the text changed
and dropping any extra columns. ``lang`` and ``source`` pass through unchanged, including nulls.
Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from threadtiers.llm.corpus import WORD_PATTERN, read_table
from threadtiers.llm.decontamination import drop_contaminated
from threadtiers.llm.line_dedup import dedup_lines
from threadtiers.llm.packing import pack_documents
from threadtiers.llm.quality_rules import apply_quality_rules
from threadtiers.llm.simhash import drop_near_duplicates
from threadtiers.plans.lineage import create_scratch_folder, short_lived_results
from threadtiers.session import get_session
from threadtiers.sources.table import Table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality lines and documents, including documents with null or empty text."""
    return _with_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left."""
    return _with_text(dedup_lines(docs, min_words=8), "text").filter(
        col("text").rlike(WORD_PATTERN)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence piece with its token ``ids``."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Results are stored in ``<output>/<stage>``. If ``output`` is omitted, they are kept only for the
    lifetime of the application. A rerun with the same ``output`` resumes from the first missing
    stage and recomputes all downstream stages.
    """
    output = output or create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    is_reusable = True
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        is_reusable = is_reusable and table.exists()
        if not is_reusable:
            with short_lived_results(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables; a rerun resumes there"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.tables, args.output)
    print("documents", read_table(spark, args.tables, "documents").count())
    for name, _ in STAGES:
        print(name, Table(spark, f"{args.output}/{name}").read().count())


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    updated_columns = {"text": col(text), "n_chars": length(text).cast("bigint")}
    return docs.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
