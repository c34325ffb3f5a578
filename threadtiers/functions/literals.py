"""Array and map literals.

Each literal is a single JSON string that the optimizer constant-folds. Building the same value
from ``array`` and ``struct`` calls costs a JVM call and a plan node per element, which slows down
loops that plan a query per iteration.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_entries, try_element_at


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a literal of the given DDL type."""
    return from_json(lit(json.dumps(value)), data_type)


def numeric_literal_sql(value: Any, data_type: str) -> str:
    """Return :func:`typed_literal` as SQL. Leaf values must be numeric, as nothing is escaped."""
    return f"from_json('{json.dumps(value, allow_nan=False)}', '{data_type}')"


def map_lookup(mapping: Mapping, key: Column, key_type: str, value_type: str) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    entries = [{"key": k, "value": v} for k, v in mapping.items()]
    entry_type = f"array<struct<key: {key_type}, value: {value_type}>>"
    return try_element_at(map_from_entries(typed_literal(entries, entry_type)), key)
