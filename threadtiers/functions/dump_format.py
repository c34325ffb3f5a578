"""Parsing, validation and serialisation of postings dump lines.

A line is ``posting_type,id,accepted_answer_id,parent_id,score[,tag]``. It is split at every
comma, with no quoting or trimming; trailing empty fields are dropped and fields after the tag are
ignored. Spark's CSV reader cannot express this: it skips blank lines, strips quotes and rejects
five-field lines. Casts cannot validate it either, as they accept padding. Instead, a single regex
validates each line, including numeric ranges, and only valid lines are split and cast.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    split,
    when,
)


def _bounded_number_pattern(limit: int) -> str:
    """Build a regex matching unsigned integers up to and including ``limit``.

    Ignoring leading zeros, a match has fewer digits, is lower at the first differing digit, or
    equals the limit.
    """
    digits = str(limit)
    lower_patterns = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{'|'.join(lower_patterns)}|{digits})"


class _NumberField(NamedTuple):
    name: str
    bits: int
    optional: bool = False

    @property
    def pattern(self) -> str:
        """Regex matching a valid field and the comma or end of line that follows it."""
        signed_limit = 2 ** (self.bits - 1)
        number_pattern = rf"\+?{_bounded_number_pattern(signed_limit - 1)}|-{_bounded_number_pattern(signed_limit)}"
        return rf"(?>(?:{'|' if self.optional else ''}{number_pattern})(?:,|\z))"


# The leading integer fields of a line, in order. The tag follows them.
_NUMBER_FIELDS = (
    _NumberField("posting_type", 32),
    _NumberField("id", 64),
    _NumberField("accepted_answer_id", 64, optional=True),
    _NumberField("parent_id", 64, optional=True),
    _NumberField("score", 32),
)
_TAG_INDEX = len(_NUMBER_FIELDS)

_MIN_FIELDS_PATTERN = rf"\A(?:[^,]*+,){{{len(_NUMBER_FIELDS) - 1}}},*+[^,]"


def is_well_formed(line: Column) -> Column:
    return line.isNotNull() & _starts_with_valid_fields(line, len(_NUMBER_FIELDS))


def parse_error_reason(line: Column) -> Column:
    """Why a malformed line is so: ``too_few_fields``, or ``bad_`` and its first invalid field."""
    reason = when(line.isNull() | ~line.rlike(_MIN_FIELDS_PATTERN), "too_few_fields")
    for num_fields, field in enumerate(_NUMBER_FIELDS, start=1):
        reason = reason.when(
            ~_starts_with_valid_fields(line, num_fields), f"bad_{field.name}"
        )
    return reason


def split_fields(line: Column) -> Column:
    """Split a line into its numeric fields, the tag and the unsplit remainder."""
    return split(line, ",", _TAG_INDEX + 2)


def posting_columns(fields: Column) -> dict[str, Column]:
    """Return typed posting columns from the :func:`split_fields` output of a well-formed line."""
    numeric_cols = {
        field.name: nullif(get(fields, index), lit("")).try_cast("bigint")
        for index, field in enumerate(_NUMBER_FIELDS)
    }
    tag = get(fields, _TAG_INDEX)
    remainder = get(fields, _TAG_INDEX + 1)
    return numeric_cols | {
        "posting_type": numeric_cols["posting_type"].try_cast("int"),
        "tag": when((tag != "") | (btrim(remainder, lit(",")) != ""), tag),
    }


def format_dump_line() -> Column:
    """Serialise the posting columns to a dump line, writing nulls as empty fields."""
    fields = (
        col(name).cast("string") for name in (*(f.name for f in _NUMBER_FIELDS), "tag")
    )
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def export_error_reason() -> Column:
    """Return why a row would not round-trip via :func:`format_dump_line`, or null if it would."""
    tag = col("tag")
    return when(tag == "", "empty_tag").when(tag.rlike(r"[,\n\r]"), "separator_in_tag")


def _starts_with_valid_fields(line: Column, num_fields: int) -> Column:
    return line.rlike(
        r"\A" + "".join(field.pattern for field in _NUMBER_FIELDS[:num_fields])
    )
