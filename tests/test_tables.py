"""Tests for output tables: atomic, idempotent writes that never delete files."""

import pytest
from pyspark.sql.functions import expr

from tests.support import rows
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.sources.journal import Journal
from threadtiers.sources.table import (
    IdRangePartitioner,
    LatestRowTable,
    MergeOnReadTable,
    MergeRule,
    RangePartitionedTable,
    PartitionedTable,
    Table,
)

SCHEMA = "key bigint, n bigint"
SUM_MERGE_RULE = MergeRule(["key"], {"n": "sum(n)"}, shown="n > 0")


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_dataframe(spark, records, SCHEMA)


def test_unwritten_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path), SCHEMA).read().dtypes == [
        ("key", "bigint"),
        ("n", "bigint"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_preserves_current_and_previous_snapshots(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    first_snapshot = table.replace(frame((1, 1))).read()
    table.replace(frame((2, 2)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), 1) AS n")
        )

    assert rows(Table(spark, str(tmp_path)).read()) == [(2, 2)]
    assert rows(spark.read.parquet(*table.folders())) == [(2, 2)]
    assert rows(first_snapshot) == [(1, 1)]


def test_unused_folders_excludes_unrelated_folders(spark, frame, tmp_path):
    (tmp_path / "notes").mkdir()
    table = Table(spark, str(tmp_path))
    replaced_folders = table.replace(frame((1, 1))).folders()
    assert table.replace(frame()).unused_folders() == replaced_folders
    assert rows(table.read()) == []


def test_write_fails_on_concurrent_commit(spark, frame, tmp_path):
    def commit_concurrent_write(staged_df):
        Table(spark, str(tmp_path)).append(frame((2, 2)))

    with pytest.raises(OSError):
        Table(spark, str(tmp_path)).replace(frame((1, 1)), gate=commit_concurrent_write)
    assert rows(Table(spark, str(tmp_path)).read()) == [(2, 2)]


def test_append_is_idempotent_per_batch_id(spark, frame, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path), SCHEMA).append(frame((batch_id, 1)), batch_id)
    assert rows(Table(spark, str(tmp_path)).read()) == [(0, 1), (1, 1)]


def test_partitions_can_be_read_separately_even_when_empty(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["odd", "even", "none"])
    table.append(
        frame((1, 1), (2, 2)).withColumn("section", expr("if(n = 1, 'odd', 'even')"))
    )
    assert [rows(table.section(name).read()) for name in ("odd", "none")] == [
        [(1, 1)],
        [],
    ]
    assert rows(table.read()) == [(1, 1), (2, 2)]


def test_compaction_preserves_rows_and_batch_id(spark, frame, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, SUM_MERGE_RULE, max_writes=2)
    for batch_id in (0, 1, 1, 2, 3):
        table.upsert(frame((1, 1), (10 + batch_id, 1)), batch_id)
    assert rows(table.read()) == [(1, 4), (10, 1), (11, 1), (12, 1), (13, 1)]
    assert (
        len({file.split("/v")[-1].split("/")[0] for file in table.read().inputFiles()})
        == 2
    )


def test_generic_reader_merges_on_read_and_exposes_files_after_compaction(
    spark, frame, tmp_path
):
    writer = MergeOnReadTable(spark, str(tmp_path), SCHEMA, SUM_MERGE_RULE)
    reader = Table(spark, str(tmp_path))
    writer.upsert(frame((1, 1), (2, 1))).upsert(frame((1, 2), (2, -3)))
    assert rows(reader.read()) == [(1, 3)]
    with pytest.raises(ValueError, match="compact it first"):
        reader.folders()
    assert rows(spark.read.parquet(*reader.compact().folders())) == [(1, 3)]
    writer.upsert(frame((2, 3)))
    assert rows(reader.read()) == [(1, 3), (2, 1)]


def test_range_partitions_are_read_and_replaced_independently(spark, frame, tmp_path):
    partitioner = IdRangePartitioner("key", bits=4)
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, partitioner)
    table.append(frame((1, 1), (15, 1), (16, 1), (-1, 1)))
    affected_ranges = partitioner.touched_by(frame((3, 0)))
    assert rows(table.read_ranges(affected_ranges)) == [(1, 1), (15, 1)]
    table.replace_ranges(affected_ranges, frame((2, 2)))
    assert rows(Table(spark, str(tmp_path)).read()) == [(-1, 1), (2, 2), (16, 1)]
    assert rows(spark.read.parquet(*table.unused_folders())) == [(1, 1), (15, 1)]


def test_upsert_keeps_latest_row_even_with_null_value(spark, frame, tmp_path):
    table = LatestRowTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace(frame((1, 1), (2, 2), (3, 3)))
    table.upsert(frame((1, 0), (2, None)))
    assert rows(table.read()) == [(1, 0), (2, None), (3, 3)]


def test_journal_reads_new_entries_and_ignores_uncommitted_files(spark, tmp_path):
    (tmp_path / "_draft-1").write_text("{")
    reader = Journal(spark, str(tmp_path))
    writer = Journal(spark, str(tmp_path))
    assert reader.latest() is None
    writer.add({"n": 1})
    writer.add({"n": 2})
    assert reader.latest() == {"n": 2}
    assert rows(reader.frame("n int")) == [(1,), (2,)]
