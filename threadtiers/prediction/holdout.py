"""Deterministic train/test split by question id."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HELD_OUT_ONE_IN = 5


def is_held_out(question_id_col: str) -> Column:
    """Flag questions that are excluded from training. They still receive predictions."""
    return (col(question_id_col) % HELD_OUT_ONE_IN == 0).alias("held_out")
