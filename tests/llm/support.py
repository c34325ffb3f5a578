"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtiers.llm.corpus import SCHEMAS
from threadtiers.plans.bounded import create_local_dataframe

PYTHON_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu an el in or us é ñ".split()
_FUNCTION_WORDS = "the of and a to in is it".split()
# Names that the transformations use for intermediate columns.
_CONFLICTING_COLUMNS = (
    "carried_0",
    "doc",
    "key",
    "line",
    "lines",
    "words",
    "length",
    "node",
    "_0",
    "a.b",
)


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a single line of synthetic text in sentences of up to ten words."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, records, "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*_CONFLICTING_COLUMNS, *extra_cols)),
    )


def query_corpus(folder: str, query: str) -> list[tuple]:
    """Run a SQL query against the corpus tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


# Covers nulls, empty and blank text, duplicate rows and IDs, unusual Unicode and very long text.
EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \n\t\r\n"),
    (None, generate_text(60, 1004)),
    (None, None),
    *[(1005, generate_text(70, 1005))] * 2,
    (1006, generate_text(60, 1006)),
    (1006, generate_text(60, 1007)),
    (
        -(2**63),
        "İSTANBUL ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}漢字\0 😀\x0bend\x1c.",
    ),
    (2**63 - 1, generate_text(30_000, 1008)),
    (1009, "x" * 100_000),
]
