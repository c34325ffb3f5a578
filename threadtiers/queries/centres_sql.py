"""DuckDB reference SQL for the queries in :mod:`centres`."""

from threadtiers.queries.common_sql import (
    SQUARED_EUCLIDEAN,
    SUMMARY,
    initial_assignment_ctes,
    score_points_sql,
)

_MIXED = initial_assignment_ctes(score_points_sql(1), "mixed")
_CLOSE = initial_assignment_ctes(score_points_sql(20), "close")

ASSIGNMENTS = f"""
WITH {_MIXED} SELECT point_id, cluster_id, distance::DOUBLE AS distance FROM assigned
"""

CLUSTER_SUMMARY = f"WITH {_MIXED}, {SUMMARY} SELECT * FROM summary"
CLUSTER_SIZES = f"SELECT cluster_id, size FROM ({CLUSTER_SUMMARY})"
DOMINANT_LABELS = f"SELECT cluster_id, dominant_label FROM ({CLUSTER_SUMMARY})"
DOMINANT_SHARES = f"SELECT cluster_id, dominant_pct FROM ({CLUSTER_SUMMARY})"
MEDIAN_SCORES = f"SELECT cluster_id, median_score FROM ({CLUSTER_SUMMARY})"
MAX_SCORES = f"SELECT cluster_id, max_score FROM ({CLUSTER_SUMMARY})"

LANGUAGE_MIX = f"""
WITH {_CLOSE}
SELECT cluster_id, label_index, label, n,
    100::DOUBLE * n / sum(n) OVER (PARTITION BY cluster_id) AS cluster_pct,
    100::DOUBLE * n / sum(n) OVER (PARTITION BY label_index) AS language_pct,
    (100 * (n // sum(n) OVER (PARTITION BY cluster_id)))::INTEGER AS whole_pct,
    row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label_index) = 1 AS is_dominant
FROM (SELECT cluster_id, label_index, count(*) AS n FROM assigned GROUP BY ALL)
LEFT JOIN vocabulary USING (label_index)
"""

SILHOUETTES = f"""
WITH {_CLOSE},
weighted AS (SELECT run, cluster_id, x, y, distance, count(*) AS n FROM assigned GROUP BY ALL),
to_clusters AS (
    SELECT p.*, c.cluster_id AS other, sum(c.n * ({SQUARED_EUCLIDEAN})) AS total, sum(c.n) AS size
    FROM weighted p JOIN weighted c USING (run) GROUP BY ALL
),
measured AS (
    SELECT cluster_id, x, y, distance, n,
        min(total / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
        min(total / size) FILTER (other <> cluster_id) AS b
    FROM to_clusters GROUP BY ALL
)
SELECT cluster_id, sum(n)::BIGINT AS size, sum(n * distance)::DOUBLE AS cost,
    sum(n * coalesce((b - a) / greatest(a, b), 0)) / sum(n) AS silhouette
FROM measured GROUP BY cluster_id
"""

CLUSTER_QUANTILES = f"""
WITH {initial_assignment_ctes(score_points_sql(50_000), "wide")}
SELECT cluster_id, pct, len(scores) AS size, scores[(size * pct + 99) // 100] AS estimate
FROM (
    SELECT cluster_id, list(y ORDER BY y) AS scores, unnest([50, 90, 99]) AS pct
    FROM assigned GROUP BY cluster_id
)
"""
