"""A crash-safe, append-only log of small state snapshots."""

import json
import re

from pyspark.sql import DataFrame, SparkSession

from threadtiers.filesystem import Folder
from threadtiers.plans.bounded import create_local_dataframe


class Journal:
    """A single-writer log of small state snapshots, stored as sequentially numbered JSON files."""

    _ENTRY = re.compile(r"(\d{10})\.json")

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        matches = filter(None, map(self._ENTRY.fullmatch, self.folder.names()))
        self._last_seen = max((int(match[1]) for match in matches), default=0)

    def last_number(self) -> int:
        """Return the latest entry's 1-based sequence number, or 0 if the journal is empty."""
        while self.folder.has(self._name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def latest(self) -> dict | None:
        seq_num = self.last_number()
        return self.entry(seq_num) if seq_num else None

    def entry(self, seq_num: int) -> dict:
        return json.loads(self.folder.read_text(self._name(seq_num)))

    def add(self, state: dict, seq_num: int | None = None) -> None:
        """Append an entry. Fail if ``seq_num`` is given and another writer has already used it."""
        file_name = self._name(seq_num or self.last_number() + 1)
        self.folder.write_text(file_name, json.dumps(state) + "\n")

    def frame(self, schema: str) -> DataFrame:
        """Return a DataFrame with one row per entry."""
        spark = self.folder.spark
        if not self.last_number():
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).json(self.folder.path, mode="FAILFAST")

    @staticmethod
    def _name(seq_num: int) -> str:
        return f"{seq_num:010d}.json"
