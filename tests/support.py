"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadtiers import schemas
from threadtiers.clustering.points import WeightedPoints
from threadtiers.plans.bounded import create_local_dataframe

TABLES = (
    "postings",
    "posting_lines",
    "posting_updates",
    "thread_archive",
    "score_points",
    "vocabulary",
    "cluster_runs",
    "start_centres",
)


def question(posting_id, tag="Java", score=0, accepted=None, parent=None) -> tuple:
    return (posting_id, 1, accepted, parent, score, tag)


def answer(posting_id, parent, score, tag=None) -> tuple:
    return (posting_id, 2, None, parent, score, tag)


def make_postings_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, records, schemas.POSTINGS)


def make_scores_df(spark: SparkSession, points: Iterable[tuple[int, int]]) -> DataFrame:
    """Build a DataFrame from ``(label_index, score)`` pairs, adding a sequential ``point_id``."""
    records = ((point_id, *point) for point_id, point in enumerate(points))
    return create_local_dataframe(
        spark, records, "point_id bigint, label_index bigint, score bigint"
    )


def make_weighted_points(
    spark: SparkSession, points: Iterable[tuple[int, int]]
) -> WeightedPoints:
    return WeightedPoints.of(
        create_local_dataframe(spark, points, "x bigint, y bigint")
    )


def sort_records(records: Iterable[Sequence]) -> list[tuple]:
    """Return the records as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, records), key=lambda r: [(value is None, value) for value in r]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_records((df.select(*columns) if columns else df).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parquet_round_trip(df: DataFrame, path: Path) -> DataFrame:
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input rows read by the session's tasks."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_counts_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, None
        )
        stages = (stage_list.apply(n) for n in range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    counts_before = get_input_counts_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_input_counts_by_stage().items()
        if stage_id not in counts_before
    )


def copy_tables(
    source: str, target: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Copy the input tables, applying ``transform(name, table)`` to each one."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(transform(name, table), target / f"{name}.parquet")
    return str(target)


def append_rows(table: pa.Table, records: Iterable[tuple]) -> pa.Table:
    new_rows = [
        dict(zip(table.schema.names, record, strict=True)) for record in records
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)])


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query against the input tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    return _to_sorted_records(run_sql(folder, query))


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that schema and rows match the query result, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for ours, theirs in zip(_to_sorted_records(actual), _to_sorted_records(expected)):
        assert all(map(_values_match, ours, theirs)), f"found {ours}, expected {theirs}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _to_sorted_records(table: pa.Table) -> list[tuple]:
    return sort_records(row.values() for row in table.to_pylist())


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
