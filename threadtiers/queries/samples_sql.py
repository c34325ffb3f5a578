"""DuckDB reference SQL for the non-random queries in :mod:`samples`."""

from threadtiers.queries.common_sql import SQUARED_EUCLIDEAN, score_points_sql

# Each recursive step computes every point's distance to its nearest seed and flags the next seed.
FARTHEST_POINT_SEEDS = f"""
WITH RECURSIVE steps AS (
    SELECT 0::BIGINT AS cluster_id, x, y, NULL::HUGEINT AS distance,
        row_number() OVER (ORDER BY count(*) DESC, x, y) = 1 AS is_seed
    FROM {score_points_sql(50_000)} GROUP BY x, y
    UNION ALL
    SELECT p.cluster_id + 1, p.x, p.y, least(p.distance, {SQUARED_EUCLIDEAN}) AS nearer,
        row_number() OVER (ORDER BY nearer DESC, p.x, p.y) = 1
    FROM steps p JOIN steps c USING (cluster_id)
    WHERE c.is_seed AND NOT p.is_seed AND cluster_id < 44
)
SELECT cluster_id, x, y, distance::BIGINT AS distance FROM steps WHERE is_seed
"""
