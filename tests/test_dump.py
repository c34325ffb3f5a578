"""Tests for parsing and loading text dumps. All lines are synthetic, some deliberately invalid."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.odd_rows import LINES
from tests.support import sort_records, rows
from threadtiers import schemas
from threadtiers.jobs.loading import LoadedDump, load_dump, load_valid_files
from threadtiers.operators.parsing import inspect_lines, parse_postings
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.sources.dump import read_lines, read_postings, write_lines
from threadtiers.sources.table import Table

EXPECTED = {
    "1,1,,,5,Java": (1, 1, None, None, 5, "Java"),
    "1,2,21,,-3,C#": (2, 1, 21, None, -3, "C#"),
    "2,21,,2,7,": (21, 2, None, 2, 7, None),
    "2,22,,2,4": (22, 2, None, 2, 4, None),
    "1,4,,,0,Java,PHP": (4, 1, None, None, 0, "Java"),
    '1,5,,,0,"C#"': (5, 1, None, None, 0, '"C#"'),
    "1,6,,,0,,x": (6, 1, None, None, 0, ""),
    "3,7,,,0,Java": (7, 3, None, None, 0, "Java"),
    "1,2147483648,,,0,PHP": (2147483648, 1, None, None, 0, "PHP"),
    "": "too_few_fields",
    "1,10,,,": "too_few_fields",
    "type,id,accepted,parent,score,tag": "bad_posting_type",
    "1,x,,,0,PHP": "bad_id",
    "1, 9,,,0,PHP": "bad_id",
    "1,9,1.0,,0": "bad_accepted_answer_id",
    "2,11,,x,0": "bad_parent_id",
    "1,8,,,,PHP": "bad_score",
}
VALID_RECORDS = [result for result in EXPECTED.values() if isinstance(result, tuple)]
INVALID_LINES = [
    (line, result) for line, result in EXPECTED.items() if isinstance(result, str)
]


def make_lines_df(spark, lines, file_name="a.csv"):
    records = ((line_id, file_name, line) for line_id, line in enumerate(lines))
    return create_local_dataframe(spark, records, schemas.POSTING_LINES)


def outcomes(spark, lines):
    parsed_rows = rows(
        inspect_lines(make_lines_df(spark, lines)),
        "line_id",
        "reason",
        *schemas.POSTING_COLUMNS,
    )
    return [reason or tuple(record) for _, reason, *record in parsed_rows]


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump.csv").write_text("".join(f"{line}\r\n" for line in EXPECTED))
    return str(tmp_path / "dump.csv")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_example_lines_parse_as_expected(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert outcomes(spark, EXPECTED) == list(EXPECTED.values())


def test_integer_bounds_are_checked_at_every_digit(spark):
    boundary_values = [
        2**bits + step * 10**exponent
        for bits in (31, 63)
        for exponent in range(20)
        for step in (-1, 0, 1)
    ]
    numbers = [
        f"{prefix}{abs(n)}"
        for n in boundary_values
        for prefix in ("", "+", "-", "00", "+00", "-00")
    ]
    lines = [
        template.format(n)
        for n in numbers
        for template in ("1,{},,,0", "2,1,,{},0", "1,1,,,{}")
    ]
    assert outcomes(spark, lines) == [brute_force.parse_line(line) for line in lines]


FIELDS = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.integers(0, 9).map(str),
    st.text('0+-1 .e"x\N{LINE SEPARATOR}', max_size=3),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FIELDS, min_size=3, max_size=9).map(",".join), min_size=40, max_size=80
    )
)
def test_arbitrary_lines_match_python_reference_parser(spark, lines):
    assert outcomes(spark, lines) == [brute_force.parse_line(line) for line in lines]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    lines = ["\N{BYTE ORDER MARK}opens the file", *LINES]
    write_lines(make_lines_df(spark, lines).coalesce(1), str(tmp_path / "text"))
    assert rows(read_lines(spark, str(tmp_path / "text")), "line") == sort_records(
        zip(lines)
    )


def test_read_postings_drops_or_fails_on_malformed_lines(spark, dump):
    assert rows(read_postings(spark, dump, on_error="drop")) == sort_records(
        VALID_RECORDS
    )
    with pytest.raises(Exception, match=r"malformed line \(too_few_fields\): ''"):
        read_postings(spark, dump).filter("posting_type = 2").count()
    with pytest.raises(ValueError, match="on_error"):
        parse_postings(make_lines_df(spark, []), on_error="skip")


def test_reload_overwrites_and_failed_strict_load_preserves_output(
    spark, dump, tmp_path
):
    output_path = str(tmp_path / "out")
    load_dump(spark, dump, output_path)
    load_dump(spark, dump, output_path)
    with pytest.raises(Exception, match="malformed line"):
        load_dump(spark, dump, output_path, strict=True)

    loaded = LoadedDump(spark, f"{output_path}/loaded")
    assert rows(loaded.postings()) == sort_records(VALID_RECORDS)
    assert rows(loaded.quarantine(), "line", "reason") == sort_records(INVALID_LINES)
    assert all(
        name.endswith("/dump.csv") for (name,) in rows(loaded.quarantine(), "file_name")
    )


def test_postings_from_rejected_file_are_not_written(spark, tmp_path):
    valid_df = make_lines_df(spark, ["1,1,,,5,Java"], "good")
    invalid_df = make_lines_df(spark, ["2,2,,1,3", "?"], "bad")
    validation_df = load_valid_files(valid_df.union(invalid_df), str(tmp_path))
    assert rows(validation_df) == [
        ("bad", 2, 0, 1, 0, 1, 1, False),
        ("good", 1, 1, 0, 0, 0, None, True),
    ]
    assert rows(Table(spark, f"{tmp_path}/postings").read()) == [
        (1, 1, None, None, 5, "Java")
    ]
