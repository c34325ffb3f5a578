"""Parse a ``line`` column of dump text into typed postings, in batch or streaming queries."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from threadtiers.functions.dump_format import (
    is_well_formed,
    parse_error_reason,
    posting_columns,
    split_fields,
)
from threadtiers.functions.scalars import assertion_filter
from threadtiers.schemas import POSTING_COLUMNS

OnError = Literal["fail", "drop"]


def require_well_formed(lines: DataFrame) -> DataFrame:
    """Return ``lines`` with a lazy assertion that fails on a malformed line and quotes it."""
    line = col("line")
    message = format_string("malformed line (%s): '%s'", parse_error_reason(line), line)
    return lines.filter(assertion_filter(is_well_formed(line), message))


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed posting columns to valid lines and an error ``reason`` to malformed ones."""
    line = col("line")
    return (
        lines.withColumn("_fields", when(is_well_formed(line), split_fields(line)))
        .withColumn("reason", when(col("_fields").isNull(), parse_error_reason(line)))
        .withColumns(posting_columns(col("_fields")))
        .select(*lines.columns, "reason", *POSTING_COLUMNS)
    )


def parse_postings(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """One typed posting per ``line``. A malformed line fails the job or is dropped."""
    if on_error == "fail":
        lines = require_well_formed(lines)
    elif on_error == "drop":
        lines = lines.filter(is_well_formed(col("line")))
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    fields = lines.select(split_fields(col("line")).alias("_fields"))
    return fields.withColumns(posting_columns(col("_fields"))).select(*POSTING_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cannot be parsed, each with its error ``reason``."""
    line = col("line")
    return lines.filter(~is_well_formed(line)).withColumn(
        "reason", parse_error_reason(line)
    )
