"""Output tables with atomic writes.

Overwriting a folder leaves nothing readable if the job fails midway. Instead, each write goes to a
new subfolder and is committed by a journal entry listing the subfolders that make up the table.
Readers see the last committed state, and a write retried with the same batch ID is skipped.
Files are never deleted; :meth:`Table.unused_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when
from pyspark.sql.types import StructType

from threadtiers.filesystem import Folder
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.sources.journal import Journal

SECTION = "section"

_DATA_FOLDER = re.compile(r"v\d+-[0-9a-f]{12}")
_CURRENT, _MARKERS = "current", "markers"

Validator = Callable[[DataFrame], object]


@dataclass(frozen=True)
class MergeRule:
    """SQL expressions, stored with the table, that merge all rows for a ``key`` into one.

    ``aggregates`` maps each non-key column to its aggregate expression. Merged rows that fail the
    ``shown`` predicate (marker rows, such as tombstones) and the ``hidden`` columns are retained
    for later merges but are not exposed to readers.
    """

    key: Sequence[str]
    aggregates: Mapping[str, str]
    shown: str = "true"
    hidden: Sequence[str] = ()

    @classmethod
    def latest(cls, schema: str, key: str, order_by: str, **kwargs) -> MergeRule:
        """Build a rule that keeps the latest row per key, as ordered by ``order_by``."""
        value_columns = [
            name for name in StructType.fromDDL(schema).names if name != key
        ]
        latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({order_by}))"
        return cls(
            [key], {name: f"{latest_expr}.{name}" for name in value_columns}, **kwargs
        )

    def merged(self, df: DataFrame) -> DataFrame:
        columns = (
            expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        )
        return df.groupBy(*self.key).agg(*columns)


@dataclass(frozen=True)
class _TableState:
    """Snapshot metadata. Each entry in ``folders`` is a whole write or one of its partitions."""

    schema: str | None
    file_format: str
    folders: list[str] = field(default_factory=list)
    batch: int | None = None
    rule: MergeRule | None = None


class Table:
    """A file-backed table that supports one writer at a time.

    If a ``schema`` is declared, rows are cast to it on write, and a table that was never written
    reads as empty. An existing table of any type can be read from its path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._blank = _TableState(schema, file_format)
        self._journal = Journal(spark, f"{self.path}/_journal")

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        state = self._state()
        df = self._merged(state)
        return (
            df.filter(state.rule.shown).drop(*state.rule.hidden) if state.rule else df
        )

    def replace(
        self, df: DataFrame, batch: int | None = None, gate: Validator | None = None
    ) -> Table:
        """Overwrite the table with ``df``.

        ``gate`` validates the written rows before the commit, and may raise to abort it.
        """
        return self._commit(df, self._blank, batch, gate)

    def append(self, df: DataFrame, batch: int | None = None) -> Table:
        """Append ``df`` to the table."""
        return self._commit(
            df, replace(self._blank, folders=self._state().folders), batch
        )

    def clear(self) -> Table:
        """Truncate the table."""
        if (state := self._state()).folders:
            self._journal.add(asdict(replace(state, folders=[])))
        return self

    def compact(self) -> Table:
        """Rewrite a merge-on-read table as merged rows, with markers in a separate partition."""
        state = self._state()
        if not state.rule:
            return self
        section = when(expr(state.rule.shown), _CURRENT).otherwise(_MARKERS)
        return self._commit(
            self._merged(state), replace(state, folders=[]), section=section
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch ID, or a higher one, has been committed."""
        last_batch = self._state().batch
        return last_batch is not None and batch <= last_batch

    def folders(self) -> list[str]:
        """Return the current data paths, for tools that read the files directly."""
        state = self._state()
        if state.rule and not all(map(_parse_partition_value, state.folders)):
            raise ValueError(
                f"{self.path} has upserts that are not merged; compact it first"
            )
        return [
            f"{self.path}/{name}"
            for name in state.folders
            if _parse_partition_value(name) != _MARKERS
        ]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes. Do not call during a write."""
        used, unused = self._state().folders, []
        for write_folder in filter(
            _DATA_FOLDER.fullmatch, Folder(self.spark, self.path).names()
        ):
            if write_folder not in _get_write_folders(used):
                unused.append(write_folder)
            elif write_folder not in used:
                unused += (
                    name for name in self._sections_in(write_folder) if name not in used
                )
        return [f"{self.path}/{name}" for name in unused]

    def _state(self) -> _TableState:
        if not (entry := self._journal.latest()):
            return self._blank
        return _TableState(
            **entry | {"rule": entry.get("rule") and MergeRule(**entry["rule"])}
        )

    def _merged(self, state: _TableState) -> DataFrame:
        df = self._load(state, state.folders)
        if state.rule and len(_get_write_folders(state.folders)) > 1:
            return state.rule.merged(df).select(df.columns)
        return df

    def _load(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        if state.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not folders:
            return create_local_dataframe(self.spark, [], state.schema)
        reader = self.spark.read.format(state.file_format).schema(state.schema)
        return reader.load([f"{self.path}/{name}" for name in folders])

    def _commit(
        self,
        df: DataFrame,
        base_state: _TableState,
        batch: int | None = None,
        gate: Validator | None = None,
        section: Column | None = None,
    ) -> Table:
        """Commit ``df`` on top of ``base_state``, partitioned by ``section`` if given."""
        if batch is not None and self.has_batch(batch):
            return self
        version = self._journal.last_number() + 1
        last_batch = self._state().batch
        schema = base_state.schema or df.schema.toNullable().toDDL()
        state = replace(
            base_state, schema=schema, batch=last_batch if batch is None else batch
        )
        new_folders = self._write(df, state, f"v{version}-{uuid4().hex[:12]}", section)
        if gate:
            gate(self._load(state, new_folders))
        self._journal.add(
            asdict(replace(state, folders=base_state.folders + new_folders)), version
        )
        return self

    def _write(
        self, df: DataFrame, state: _TableState, folder: str, section: Column | None
    ) -> list[str]:
        """Write the data files for one commit and return the new folders."""
        columns = [
            col(f"`{f.name}`").cast(f.dataType)
            for f in StructType.fromDDL(state.schema)
        ]
        if section is None:
            df.select(columns).write.save(f"{self.path}/{folder}", state.file_format)
            return [folder]
        writer = df.select(*columns, section.alias(SECTION)).write.partitionBy(SECTION)
        writer.save(f"{self.path}/{folder}", state.file_format)
        return self._sections_in(folder)

    def _sections_in(self, folder: str) -> list[str]:
        names = (
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
        )
        return list(filter(_parse_partition_value, names))


class PartitionedTable(Table):
    """Several Parquet datasets written in a single pass and committed atomically.

    Rows are partitioned by their ``section`` column. Each partition has its own folder and can be
    read independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sections: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._sections = sections

    def section(self, name: str) -> PartitionedTable:
        """Return a view for reading a single partition."""
        return PartitionedTable(self.spark, self.path, self._blank.schema, [name])

    def _load(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        return super()._load(
            state, [f for f in folders if _parse_partition_value(f) in self._sections]
        )

    def _write(
        self, df: DataFrame, state: _TableState, folder: str, section: Column | None
    ) -> list[str]:
        return super()._write(df, state, folder, col(SECTION))


class MergeOnReadTable(Table):
    """A keyed table whose upserts write only the changed rows.

    Upserts are appended and then merged at read time using ``rule``. The table is compacted once
    it has accumulated ``max_writes`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        rule: MergeRule,
        max_writes: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._blank = replace(self._blank, rule=rule)
        self._max_writes = max_writes

    def read_with_markers(self) -> DataFrame:
        """Return the merged row for every key, including marker rows and hidden columns."""
        return self._merged(self._state())

    def count_written(self) -> int:
        """Count the stored rows without merging them, which avoids a shuffle."""
        state = self._state()
        return self._load(state, state.folders).count()

    def upsert(self, df: DataFrame, batch: int | None = None) -> Table:
        """Upsert ``df``, which must have at most one row per key."""
        if len(_get_write_folders(self._state().folders)) >= self._max_writes:
            self.compact()
        return self.append(df, batch)


class LatestRowTable(MergeOnReadTable):
    """A last-write-wins table. A key's latest row is visible only if it satisfies ``shown``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, shown: str = "true"
    ):
        schema = f"{schema}, version bigint"
        rule = MergeRule.latest(schema, key, "version", shown=shown, hidden=["version"])
        super().__init__(spark, path, schema, rule)

    def _write(
        self, df: DataFrame, state: _TableState, folder: str, section: Column | None
    ) -> list[str]:
        versioned_df = df.withColumn("version", lit(self._journal.last_number() + 1))
        return super()._write(versioned_df, state, folder, section)


@dataclass(frozen=True)
class IdRangePartitioner:
    """Partitions ``key`` into ranges of ``2 ** bits`` values, numbered modulo ``count``."""

    key: str
    bits: int = 24
    count: int = 1024

    def number(self) -> Column:
        return pmod(shiftright(self.key, self.bits), lit(self.count)).cast("string")

    def touched_by(self, df: DataFrame) -> set[str]:
        return {
            partition_id
            for (partition_id,) in df.select(self.number()).distinct().collect()
        }


class RangePartitionedTable(Table):
    """A table partitioned by ID range, so a batch reads and rewrites only affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioner: IdRangePartitioner,
        max_writes: int = 8,
    ):
        super().__init__(spark, path, schema)
        self._ranges = partitioner
        self._max_writes = max_writes

    def read_ranges(self, partition_ids: Collection[str]) -> DataFrame:
        state = self._state()
        return self._load(
            state,
            [
                name
                for name in state.folders
                if _parse_partition_value(name) in partition_ids
            ],
        )

    def replace_ranges(
        self, partition_ids: Collection[str], df: DataFrame, batch: int | None = None
    ) -> Table:
        """Drop the given partitions and append ``df`` in a single commit."""
        retained_folders = [
            name
            for name in self._state().folders
            if _parse_partition_value(name) not in partition_ids
        ]
        return self._commit(df, replace(self._blank, folders=retained_folders), batch)

    def append(self, df: DataFrame, batch: int | None = None) -> Table:
        """Append ``df`` and compact any partitions that have reached ``max_writes`` writes."""
        write_counts = Counter(map(_parse_partition_value, self._state().folders))
        to_compact = {
            partition_id
            for partition_id, count in write_counts.items()
            if count >= self._max_writes
        }
        return self.replace_ranges(
            to_compact, df.unionByName(self.read_ranges(to_compact)), batch
        )

    def _write(
        self, df: DataFrame, state: _TableState, folder: str, section: Column | None
    ) -> list[str]:
        return super()._write(df, state, folder, self._ranges.number())


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{SECTION}=")[2]


def _get_write_folders(folders: Sequence[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}
