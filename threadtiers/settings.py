"""Clustering parameters and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum, auto
from typing import Literal

from pyspark.sql import DataFrame

from threadtiers.functions.nearest import Coordinates
from threadtiers.functions.randomness import DEFAULT_SEED
from threadtiers.plans.bounded import collect_bounded

# Centre coordinates, keyed by cluster id.
Centres = Mapping[int, Coordinates]

FEATURES = ("x", "y")

# "exact" is the actual percentage; "truncated" is 100 for a single-language cluster, else 0.
ShareMode = Literal["exact", "truncated"]

# Defaults: the distance between adjacent languages, the number of clusters, the convergence
# tolerance on the sum of squared centre shifts, and the maximum number of iterations.
DEFAULT_SPREAD = 50_000
DEFAULT_K = 45
DEFAULT_TOL = 20.0
DEFAULT_MAX_ITER = 120
# Default number of clusters per language in the end-to-end pipeline.
CLUSTERS_PER_LANGUAGE = 3
# At or above this spread, seed sampling is stratified by language.
MIN_STRATIFIED_SPREAD = 500

# Centres are embedded in query plans, so their number is limited.
MAX_CENTRES = 100_000


class Seeding(StrEnum):
    """Centre initialisation method. ``auto`` is uniform or stratified, depending on the spread."""

    AUTO = auto()
    UNIFORM = auto()
    STRATIFIED = auto()
    FARTHEST_POINT = auto()
    DISTANCE_WEIGHTED = auto()

    def at(self, spread: int) -> Seeding:
        """Resolve ``AUTO`` for the given spread; return any other method unchanged."""
        if self is not Seeding.AUTO:
            return self
        return (
            Seeding.STRATIFIED if spread >= MIN_STRATIFIED_SPREAD else Seeding.UNIFORM
        )


@dataclass(frozen=True)
class StopRule:
    """Stop when an iteration's squared centre shifts sum to under ``tol``, or at ``max_iter``."""

    tol: float = DEFAULT_TOL
    max_iter: int = DEFAULT_MAX_ITER


@dataclass(frozen=True)
class Settings:
    """Configuration for the clustering job."""

    spread: int = DEFAULT_SPREAD
    k: int = DEFAULT_K
    stop: StopRule = StopRule()
    seed: int = DEFAULT_SEED
    expected_rows: int | None = None
    seeding: Seeding = Seeding.AUTO
    share: ShareMode = "exact"


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a named run in a study, with optional initial centres."""

    name: str
    spread: int
    k: int
    stop: StopRule = StopRule()
    centres: Centres = field(default_factory=dict)


def validate_spread(spread: int) -> None:
    """Require ``spread >= 1`` so that the language can be decoded from the x coordinate."""
    if spread < 1:
        raise ValueError(f"spread must be at least 1, not {spread}")


def collect_centres(df: DataFrame) -> Centres:
    """Collect centres to the driver as a mapping from ``cluster_id`` to ``(x, y)``."""
    rows = set(
        collect_bounded(df.select("cluster_id", *FEATURES), MAX_CENTRES, "centres")
    )
    centres = {cluster_id: (x, y) for cluster_id, x, y in sorted(rows)}
    if len(centres) < len(rows):
        raise ValueError("a cluster id is given with two different places")
    return centres
