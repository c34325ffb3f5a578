"""Spark configuration for the LLM pipeline tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use three shuffle partitions, enough to expose partition-dependent results on tiny inputs."""
    configure("spark.sql.shuffle.partitions", "3")
