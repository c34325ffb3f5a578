"""DuckDB reference SQL for the queries in :mod:`fits`."""

from threadtiers.queries.common_sql import (
    MANHATTAN,
    MEDIAN,
    default_fit_ctes,
    fit_ctes,
    initial_centres_sql,
    score_points_sql,
    nearest,
    scored_questions_sql,
)

_WIDE_FIT = default_fit_ctes(score_points_sql(50_000), "wide")

# Shifts are integers, so a tolerance of 1 is only met when no centre moves.
_WIDE_UNTIL_CONVERGED = f"""
points AS (SELECT '' AS run, * FROM {score_points_sql(50_000)}),
seeds AS (SELECT '' AS run, *, 1 AS tol, 120 AS max_iter FROM {initial_centres_sql("wide")})"""


def _study_ctes(study_name: str) -> str:
    return f"""
points AS (
    SELECT run_name AS run, point_id, label_index, label_index * spread AS x, score AS y
    FROM score_points JOIN cluster_runs ON study = '{study_name}'
),
seeds AS (
    SELECT run_name AS run, cluster_id, x, y, tol, max_iter
    FROM start_centres JOIN cluster_runs USING (run_name) WHERE study = '{study_name}'
),
{fit_ctes()}"""


CENTRE_MOVES = f"""
WITH RECURSIVE
points AS (SELECT '' AS run, * FROM {score_points_sql(1)}),
seeds AS (SELECT '' AS run, *, 20 AS tol, 1 AS max_iter FROM {initial_centres_sql("mixed")}),
{fit_ctes()}
SELECT cluster_id, old_x, old_y, size, x, y, shift::BIGINT AS shift FROM history WHERE iteration = 1
"""

FITTED_CENTRES = f"WITH RECURSIVE {_WIDE_FIT} SELECT * EXCLUDE (run) FROM centres"

FIT_HISTORY = f"""
WITH RECURSIVE {default_fit_ctes(score_points_sql(500), "near")}
SELECT iteration, cluster_id, old_x, old_y, x, y, shift::BIGINT AS shift,
    total_shift::BIGINT AS total_shift, total_shift < tol AS converged
FROM history WHERE iteration > 0
"""

MEMBERSHIP_HISTORY = f"""
WITH RECURSIVE {_WIDE_UNTIL_CONVERGED}, {fit_ctes()},
starts AS (SELECT iteration + 1 AS run, cluster_id, x, y FROM history WHERE iteration < 120),
visits AS (
    SELECT unnest((SELECT list(DISTINCT run) FROM starts)) AS run, point_id, x, y FROM points
),
iterations AS (
    SELECT run AS iteration, count(*) FILTER (moved) AS n_moved,
        count(DISTINCT cluster_id)::INTEGER AS n_clusters, sum(distance)::DOUBLE AS cost
    FROM (
        SELECT *, cluster_id IS DISTINCT FROM lag(cluster_id)
            OVER (PARTITION BY point_id ORDER BY run) AS moved
        FROM {nearest("starts", "visits")}
    )
    GROUP BY run
)
SELECT * FROM iterations
WHERE iteration <= (SELECT coalesce(min(iteration), 120) FROM iterations WHERE n_moved = 0)
UNION ALL SELECT 1, 0, 0, 0 WHERE NOT EXISTS (FROM iterations)
"""

CLUSTER_OUTLIERS = f"""
WITH RECURSIVE {_WIDE_FIT}
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, point_id)::INTEGER AS place,
    point_id, score, distance::BIGINT AS distance
FROM assigned QUALIFY place <= 10
"""

FITTED_MEDIANS = f"""
WITH RECURSIVE {_WIDE_UNTIL_CONVERGED}, {fit_ctes(MANHATTAN, MEDIAN)}
SELECT cluster_id, c.x, c.y, count(distance) AS size, coalesce(sum(distance), 0)::BIGINT AS cost,
    rounds
FROM centres c LEFT JOIN assigned USING (cluster_id) GROUP BY ALL
"""

TIERS_PER_TAG = f"""
WITH RECURSIVE
points AS (SELECT tag AS run, 0::BIGINT AS x, high_score AS y FROM {scored_questions_sql()} WHERE tag NOTNULL),
seeds AS (
    SELECT run, unnest([0, 1, 2])::BIGINT AS cluster_id, 0::BIGINT AS x,
        unnest([min(y), trunc(median(y))::BIGINT, max(y)]) AS y, 20 AS tol, 120 AS max_iter
    FROM points GROUP BY run
),
{fit_ctes()}
SELECT run AS tag, cluster_id, centre_y AS centre, count(*) AS size, rounds
FROM assigned JOIN centres USING (run, cluster_id) GROUP BY ALL
"""

MIXING_BY_SPREAD = f"""
WITH RECURSIVE {_study_ctes("spread")},
clusters AS (
    SELECT run, cluster_id, count(*) AS languages, max(n) AS dominant, sum(n) AS size
    FROM (SELECT run, cluster_id, label_index, count(*) AS n FROM assigned GROUP BY ALL)
    GROUP BY ALL
)
SELECT run_name, spread, rounds, converged, count(size)::INTEGER AS n_clusters,
    (count(*) FILTER (languages > 1))::INTEGER AS n_mixed,
    100::DOUBLE * sum(dominant) / sum(size) AS purity_pct
FROM centres LEFT JOIN clusters USING (run, cluster_id) JOIN cluster_runs ON run_name = run
GROUP BY ALL
"""

SEPARATION_BY_K = f"""
WITH RECURSIVE {_study_ctes("k")},
scatters AS (
    SELECT run, cluster_id, count(*) AS n,
        (n * sum(x::HUGEINT * x + y::HUGEINT * y) - sum(x) * sum(x) - sum(y) * sum(y)) / n
            AS scatter
    FROM assigned GROUP BY run, ROLLUP (cluster_id)
),
rated AS (
    SELECT run AS run_name, n_centres, count(cluster_id)::INTEGER AS n_clusters,
        coalesce(sum(scatter ORDER BY scatter) FILTER (cluster_id NOTNULL), 0) AS cost,
        (max(scatter) FILTER (cluster_id ISNULL) - cost) / nullif(n_clusters - 1, 0)
            / nullif(cost / nullif(max(n) - n_clusters, 0), 0) AS variance_ratio
    FROM (SELECT run, count(*)::INTEGER AS n_centres FROM centres GROUP BY run)
    LEFT JOIN scatters USING (run)
    GROUP BY run, n_centres
)
SELECT *, variance_ratio IS NOT NULL
    AND row_number() OVER (ORDER BY variance_ratio DESC NULLS LAST, run_name) = 1 AS is_best
FROM rated
"""

LOWEST_COST_START = f"""
WITH RECURSIVE {_study_ctes("start")},
costs AS (
    SELECT cluster_id, run AS run_name, c.x, c.y, count(distance) AS size,
        coalesce(sum(distance), 0) AS cost
    FROM centres c LEFT JOIN assigned USING (run, cluster_id) GROUP BY ALL
)
SELECT * REPLACE (cost::DOUBLE AS cost) FROM costs
WHERE run_name = (SELECT run_name FROM costs GROUP BY run_name ORDER BY sum(cost), run_name LIMIT 1)
"""

AGREEMENT_OF_STARTS = f"""
WITH RECURSIVE {_study_ctes("start")},
cells AS (
    SELECT *,
        sum(n) OVER (PARTITION BY run_a, run_b, cluster_a) AS in_a,
        sum(n) OVER (PARTITION BY run_a, run_b, cluster_b) AS in_b
    FROM (
        SELECT a.run AS run_a, b.run AS run_b, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
            count(*) AS n
        FROM assigned a JOIN assigned b ON a.point_id = b.point_id AND a.run < b.run
        GROUP BY ALL
    )
),
counted AS (
    SELECT run_a, run_b, count(*) AS n_cells, sum(n * (n - 1)) AS in_both,
        sum(n * (in_a + in_b - 2)) / 2 AS most,
        sum(n * (in_a - 1)) * sum(n * (in_b - 1)) / nullif(sum(n) * (sum(n) - 1), 0) AS chance
    FROM cells GROUP BY ALL
)
SELECT run_a, run_b, coalesce(n_cells, 0) AS n_cells,
    coalesce((in_both - chance) / nullif(most - chance, 0), 1) AS adjusted_rand
FROM (SELECT DISTINCT a.run AS run_a, b.run AS run_b FROM seeds a JOIN seeds b ON a.run < b.run)
LEFT JOIN counted USING (run_a, run_b)
"""
