"""The ordered list of languages that determines a question's x coordinate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from threadtiers.functions.literals import map_lookup
from threadtiers.functions.tags import fold_case, normalise_tag
from threadtiers.plans.bounded import collect_bounded

# The vocabulary is embedded in query plans as literals, so its size is capped.
MAX_LABELS = 10_000

# The default languages, in index order.
DEFAULT_LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps language labels to indexes. Lookups are literal expressions and need no join."""

    indexes: Mapping[str, int]

    @classmethod
    def of(cls, labels: Iterable[str] = DEFAULT_LANGUAGES) -> Vocabulary:
        """Index labels from 0. A duplicate label keeps its first index."""
        indexes: dict[str, int] = {}
        for index, label in enumerate(labels):
            indexes.setdefault(label, index)
        return cls(indexes)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Vocabulary:
        """Build a vocabulary from a DataFrame with ``label`` and ``label_index`` columns."""
        rows = collect_bounded(df.select("label_index", "label"), MAX_LABELS, "labels")
        return cls({label: index for index, label in sorted(rows)})

    def __len__(self) -> int:
        return len(self.indexes)

    def contains(self, tag_col: str) -> Column:
        """Return a predicate for an exact label match, which is pushed down to Parquet scans."""
        return col(tag_col).isin(list(self.indexes))

    def has_index(self, index_col: str) -> Column:
        """Return whether the index is in the vocabulary."""
        return col(index_col).isin(list(self.indexes.values()))

    def index_of(self, tag_col: str) -> Column:
        """Return the index of the label that exactly matches the tag, or null."""
        return map_lookup(self.indexes, col(tag_col), "string", "bigint")

    def label_of(self, index: Column) -> Column:
        """Return the label for an index, or null."""
        labels = {label_index: label for label, label_index in self.indexes.items()}
        return map_lookup(labels, index, "bigint", "string")

    def slot_of(self, index: Column) -> Column:
        """Return a label's zero-based position in ``indexes``. Unlike indexes, these are dense."""
        positions = {
            label_index: position
            for position, label_index in enumerate(self.indexes.values())
        }
        return map_lookup(positions, index, "bigint", "int")

    def loosely_named_by(self, tag_col: str) -> Column:
        """Return the indexes of labels matching the tag, ignoring padding, quotes and ASCII case."""
        indexes_by_normalised_label = defaultdict(list)
        for label, index in self.indexes.items():
            indexes_by_normalised_label[fold_case(label)].append(index)
        return map_lookup(
            indexes_by_normalised_label,
            normalise_tag(col(tag_col)),
            "string",
            "array<bigint>",
        )
