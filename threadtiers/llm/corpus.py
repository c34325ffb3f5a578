"""Corpus table schemas and the row conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_BUCKETS = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_digest() -> Column:
    return xxhash64(text_or_empty()).alias("text_digest")


def document_key() -> Column:
    """Build the ``doc`` join key, which distinguishes documents even with null or duplicate ids."""
    return struct(document_id(), text_digest()).alias("doc")


def sample_texts(docs: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to about ``size`` distinct texts by hash, independently of partitioning."""
    cutoff = _SAMPLE_HASH_BUCKETS * size // max(docs.count(), size)
    is_sampled = pmod(xxhash64(lit(seed), "text"), lit(_SAMPLE_HASH_BUCKETS)) < cutoff
    return docs.select(text_or_empty()).filter(is_sampled).distinct()


def with_passthrough_columns(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Append working columns, renaming all input columns to avoid name collisions."""
    combined = docs.select("*", *working_columns)
    return combined.toDF(
        *_passthrough_names(docs), *combined.columns[len(docs.columns) :]
    )


def passthrough_text_name(docs: DataFrame) -> str:
    """Return the name that :func:`with_passthrough_columns` gives the ``text`` column.

    Reusing that column avoids shuffling a second copy of the text.
    """
    return _passthrough_names(docs)[
        [name.lower() for name in docs.columns].index("text")
    ]


def restore_columns(frame: DataFrame, docs: DataFrame, **outputs: Column) -> DataFrame:
    """Select the passthrough columns of ``frame`` under their original names, plus ``outputs``.

    Reverses :func:`with_passthrough_columns`. Outputs replace columns of ``docs`` with the same
    name, ignoring case.
    """
    outputs_by_name = {name.lower(): (name, column) for name, column in outputs.items()}
    columns = {
        name.lower() if name.lower() in outputs_by_name else alias: (name, col(alias))
        for name, alias in zip(docs.columns, _passthrough_names(docs))
    }
    names, values = zip(*(columns | outputs_by_name).values())
    # Rename last, or an output's reference to a working column could resolve to an input column
    # with the same name.
    return frame.select(*(value.alias(f"_{i}") for i, value in enumerate(values))).toDF(
        *names
    )


def evaluate_once(value: Column) -> Column:
    """Force a projected expression to be evaluated once per row.

    The optimiser otherwise inlines the expression into the filters and lambdas that use it, where
    it is re-evaluated for every array element. A generator acts as an optimisation barrier.
    """
    return explode(array(value))


def _passthrough_names(docs: DataFrame) -> list[str]:
    return [f"carried_{i}" for i in range(len(docs.columns))]
