"""Per-tile pruning of candidate centres to speed up repeated assignment passes.

Points are bucketed once into a small grid of tiles. Before each pass, a centre is pruned from a
tile's candidates if another centre is strictly nearer everywhere in the tile's bounding box (the
filtering test of Kanungo et al., 2002). Each point is then compared with a few centres instead of
all k, with exactly the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, percentile_approx

from threadtiers.clustering.assignment import get_centre_coordinates
from threadtiers.clustering.points import SufficientStats, WeightedPoints
from threadtiers.functions.literals import numeric_literal_sql
from threadtiers.plans.lineage import checkpoint_reliably, repartition_for_iteration
from threadtiers.settings import Centres

# Candidate lists are embedded in every query plan, so cap the tile count per set and overall.
_TILES_PER_SET = 64
_MAX_TOTAL_TILES = 200

# Approximate factor by which tiling reduces the work per pass.
_MIN_PRUNING_FACTOR = 6


@dataclass(frozen=True)
class TiledPoints:
    """Points with a ``tile`` column. ``boxes`` maps each tile to its min and max corners."""

    points: WeightedPoints
    tiles_per_set: int
    boxes: dict[int, list[list[float]]]

    @classmethod
    def of(
        cls, points: WeightedPoints, set_index_sql: str, num_sets: int
    ) -> TiledPoints:
        """Bucket points into tiles by feature quantiles within each ``set_index_sql`` set."""
        features = points.features
        num_bins = max(
            int(
                min(_TILES_PER_SET, _MAX_TOTAL_TILES / num_sets) ** (1 / len(features))
            ),
            1,
        )
        probabilities = [i / num_bins for i in range(num_bins)]
        splits = [[[] for _ in features] for _ in range(num_sets)]
        quantiles_agg = array(
            *(percentile_approx(name, probabilities, 1_000) for name in features)
        )
        for set_index, quantiles in (
            points.frame.groupBy(expr(f"{set_index_sql} AS _set"))
            .agg(quantiles_agg)
            .collect()
        ):
            splits[set_index] = [values[1:] for values in quantiles]

        tile_sql = set_index_sql
        for axis, name in enumerate(features):
            splits_sql = f"{numeric_literal_sql(splits, 'array<array<array<double>>>')}[{set_index_sql}][{axis}]"
            tile_sql = f"({tile_sql}) * {num_bins} + size(filter({splits_sql}, _cut -> {name} > _cut))"
        tiled_df = checkpoint_reliably(
            points.frame.selectExpr(*features, "weight", f"{tile_sql} AS tile")
        )
        tiled_df = repartition_for_iteration(
            tiled_df, points.distinct // _MIN_PRUNING_FACTOR
        )

        corners = array(
            *(array(*map(agg_func, features)) for agg_func in (F.min, F.max))
        )
        boxes = dict(tiled_df.groupBy("tile").agg(corners).collect())
        return cls(replace(points, frame=tiled_df), num_bins ** len(features), boxes)

    def totals(
        self, centre_sets: Sequence[Centres]
    ) -> list[dict[int, SufficientStats]]:
        """Compute the same statistics as :meth:`WeightedPoints.totals_by`, pruning per tile."""
        candidates_by_tile: list[Centres] = [{}] * (
            len(centre_sets) * self.tiles_per_set
        )
        for set_index, centres in enumerate(centre_sets):
            tiles = [
                tile for tile in self.boxes if tile // self.tiles_per_set == set_index
            ]
            if centres and tiles:
                boxes = np.array([self.boxes[tile] for tile in tiles], dtype=float)
                sorted_centres = sorted(centres.items())
                coords = np.array(get_centre_coordinates(centres), dtype=float)
                for tile, mask in zip(tiles, _candidate_centre_mask(boxes, coords)):
                    candidates_by_tile[tile] = dict(compress(sorted_centres, mask))

        stats_by_set: list[dict[int, SufficientStats]] = [{} for _ in centre_sets]
        for tile, tile_stats in enumerate(
            self.points.totals_by("tile", candidates_by_tile)
        ):
            totals = stats_by_set[tile // self.tiles_per_set]
            for cluster_id, stats in tile_stats.items():
                totals[cluster_id] = (
                    totals[cluster_id] + stats if cluster_id in totals else stats
                )
        return stats_by_set


def _candidate_centre_mask(boxes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a mask of the centres that could be nearest to some point in each bounding box.

    Each centre is compared with the one closest to the box's midpoint, at the corner most
    favourable to it. It is pruned only if it is farther from that corner beyond rounding tolerance.
    """
    low, high = boxes[:, :1], boxes[:, 1:]
    closest = centres[(((low + high) / 2 - centres) ** 2).sum(axis=2).argmin(axis=1)][
        :, None
    ]
    corner = np.where(centres > closest, high, low)
    distance, reference_distance = (
        ((corner - coords) ** 2).sum(axis=2) for coords in (centres, closest)
    )
    return distance <= reference_distance * (1 + 1e-9)
