"""Weighted points, the input format for every fit.

Duplicate points are very common, so rows are deduplicated once into distinct points with counts.
Weighted sums over these points equal the sums over the original rows, so the cost of each pass
scales with the number of distinct points rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from threadtiers.clustering.assignment import (
    has_integer_features,
    get_centre_coordinates,
    with_centre,
    empty_assignment,
)
from threadtiers.functions.nearest import Coordinates, nearest_in_set
from threadtiers.operators.features import weigh_points
from threadtiers.plans.lineage import checkpoint_reliably, repartition_for_iteration
from threadtiers.settings import FEATURES, Centres


@dataclass(frozen=True)
class SufficientStats:
    """Row count, coordinate sums and sum of squared norms. Exact for integer features."""

    size: int
    sums: Coordinates
    squares: int | float = 0

    def __add__(self, other: SufficientStats) -> SufficientStats:
        sums = tuple(left + right for left, right in zip(self.sums, other.sums))
        return SufficientStats(
            self.size + other.size, sums, self.squares + other.squares
        )

    def mean(self) -> tuple[float, ...]:
        return tuple(total / self.size for total in self.sums)

    def truncated_mean(self) -> tuple[int, ...]:
        """Return the mean with each coordinate truncated toward zero."""
        return tuple(int(Fraction(total, self.size)) for total in self.sums)

    def scatter(self) -> Fraction:
        """Return the sum of squared distances from the rows to their unrounded mean."""
        return (
            Fraction(self.squares)
            - sum(Fraction(total) ** 2 for total in self.sums) / self.size
        )


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct points with a ``weight``, checkpointed for repeated passes.

    ``distinct`` is the number of points, ``rows`` is their total weight, and ``reach`` is the
    largest absolute coordinate. These bounds are used to choose numeric types that avoid overflow.
    """

    frame: DataFrame
    features: tuple[str, ...]
    distinct: int
    rows: int
    reach: int | float

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
    ) -> WeightedPoints:
        """Deduplicate rows into weighted points, grouping on ``features`` and any ``by`` columns."""
        return cls.hold(weigh_points(df, [*by, *features]), features)

    @classmethod
    def hold(
        cls, weighted_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> WeightedPoints:
        """Checkpoint points that already have an integer ``weight``."""
        is_integer = has_integer_features(weighted_df, features)
        casts = {
            name: col(name).cast("bigint" if is_integer else "double")
            for name in features
        }
        checkpointed_df = checkpoint_reliably(weighted_df.withColumns(casts))
        num_points, num_rows, null_count, *max_abs_values = checkpointed_df.selectExpr(
            "count(*)",
            "coalesce(sum(weight), 0)",
            f"count_if({' OR '.join(f'{name} IS NULL' for name in features)})",
            *(f"coalesce(max(abs({name})), 0)" for name in features),
        ).first()
        if null_count:
            raise ValueError(
                f"{null_count} points have a null among {', '.join(features)}"
            )
        return cls(
            repartition_for_iteration(checkpointed_df, num_points),
            tuple(features),
            num_points,
            num_rows,
            max(max_abs_values),
        )

    @property
    def is_whole(self) -> bool:
        return isinstance(self.reach, int)

    def subset(self, condition: Column) -> WeightedPoints:
        """Filter the points, keeping ``distinct``, ``rows`` and ``reach`` as upper bounds."""
        return replace(self, frame=self.frame.filter(condition))

    def assign(self, centres: Centres) -> DataFrame:
        """Add each point's nearest ``centre`` and its ``cluster_id``. Ties go to the lowest id."""
        return (
            self.assign_by("0", [centres]) if centres else empty_assignment(self.frame)
        )

    def assign_by(self, set_col: str, centre_sets: Sequence[Centres]) -> DataFrame:
        """Like :meth:`assign`, using the centre set whose index is in column ``set_col``."""
        return with_centre(
            self.frame, centre_sets, set_col, self.nearest(set_col, centre_sets)
        )

    def nearest(self, set_col: str, centre_sets: Sequence[Centres]) -> str:
        """Return SQL for the index of a point's nearest centre in its set, in cluster id order."""
        return nearest_in_set(
            self.features,
            [get_centre_coordinates(s) for s in centre_sets],
            set_col,
            self.reach,
        )

    def totals(
        self, centres: Centres, squares: bool = False
    ) -> dict[int, SufficientStats]:
        """Return statistics per non-empty cluster, with sums of squares only if ``squares`` is set."""
        return self.totals_by("0", [centres], squares)[0]

    def totals_by(
        self, set_col: str, centre_sets: Sequence[Centres], squares: bool = False
    ) -> list[dict[int, SufficientStats]]:
        """Compute :meth:`totals` for several centre sets in one pass, skipping empty sets.

        Each task shuffles at most one partial sum per centre, and one row per centre is collected.
        """
        stats_by_set: list[dict[int, SufficientStats]] = [{} for _ in centre_sets]
        active_indexes = [
            str(set_index) for set_index, centres in enumerate(centre_sets) if centres
        ]
        if not active_indexes:
            return stats_by_set
        df = self.frame
        if len(active_indexes) < len(centre_sets):
            df = df.filter(f"{set_col} IN ({', '.join(active_indexes)})")

        weight = f"CAST(weight AS {self._sum_type(squares)})"
        terms = [f"{weight} * {name}" for name in self.features]
        if squares:
            terms.append(
                " + ".join(f"{weight} * {name} * {name}" for name in self.features)
            )
        sums = expr(
            f"struct(sum(weight), {', '.join(f'sum({term})' for term in terms)}) AS sums"
        )
        group_keys = expr(f"{set_col} AS _set"), expr(
            f"{self.nearest(set_col, centre_sets)} AS _position"
        )

        cluster_ids = [sorted(centres) for centres in centre_sets]
        num_features = len(self.features)
        for set_index, position, (size, *values) in (
            df.groupBy(*group_keys).agg(sums).collect()
        ):
            values = [int(value) if self.is_whole else value for value in values]
            stats = SufficientStats(
                size, tuple(values[:num_features]), *values[num_features:]
            )
            stats_by_set[set_index][cluster_ids[set_index][position]] = stats
        return stats_by_set

    def _sum_type(self, squares: bool) -> str:
        if not self.is_whole:
            return "double"
        largest_term = len(self.features) * self.reach**2 if squares else self.reach
        return "bigint" if self.rows * largest_term < 2**63 else "decimal(38, 0)"
