"""DuckDB reference SQL for the queries in :mod:`whole_job` that use fixed initial centres."""

from threadtiers.queries.common_sql import (
    PARSED_LINES,
    SUMMARY,
    initial_assignment_ctes,
    default_fit_ctes,
    fit_ctes,
    posting_points_sql,
)

_WIDE_SPREAD_FIT = default_fit_ctes(posting_points_sql(50_000), "wide")

DUMP_SUMMARY = f"""
WITH RECURSIVE {PARSED_LINES}, {default_fit_ctes(posting_points_sql(50_000, "parsed"), "wide")}, {SUMMARY}
SELECT * FROM summary
"""

CHECKPOINT_AND_FINAL_CENTRES = f"""
WITH RECURSIVE {_WIDE_SPREAD_FIT}
SELECT cluster_id, h.x AS saved_x, h.y AS saved_y, c.x, c.y, count(distance) AS size, rounds
FROM centres c JOIN history h USING (cluster_id) LEFT JOIN assigned USING (cluster_id)
WHERE h.iteration = least(rounds, 5)
GROUP BY ALL
"""

LABELLED_QUESTIONS = f"""
WITH RECURSIVE {_WIDE_SPREAD_FIT}
SELECT id, label, y AS high_score, cluster_id,
    dense_rank() OVER (PARTITION BY label ORDER BY centre_y, cluster_id)::INTEGER AS tier
FROM assigned JOIN vocabulary USING (label_index)
"""

REPORT_LINES = f"""
WITH {initial_assignment_ctes(posting_points_sql(20), "close")}, {SUMMARY}
SELECT position, cluster_id, printf(
    '%10d  %11d  %-17s (%-5s%%)      %7d',
    max_score, median_score, dominant_label, round(dominant_pct::DECIMAL(18, 12), 1)::VARCHAR, size
) AS line
FROM summary
"""

CLUSTERS_BY_RUN = f"""
WITH RECURSIVE points AS (
    SELECT run_name AS run, label_index, label_index * spread AS x, y
    FROM {posting_points_sql(1)} JOIN cluster_runs ON spread >= 1
),
seeds AS (
    SELECT run_name AS run, cluster_id, x, y, tol, max_iter
    FROM start_centres JOIN cluster_runs USING (run_name) WHERE spread >= 1
),
{fit_ctes()},
outcomes AS (
    SELECT run, max(iteration) AS rounds, max_by(total_shift, iteration)::DOUBLE AS last_shift,
        if(last_shift < tol, 'converged', 'limit_reached') AS status
    FROM history GROUP BY run, tol
),
dominant AS (
    SELECT run, cluster_id, label_index, count(*) AS n FROM assigned GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY run, cluster_id ORDER BY n DESC, label_index) = 1
),
scores AS (
    SELECT run, cluster_id, count(*) AS size, trunc(median(y))::BIGINT AS median_score,
        max(y) AS max_score
    FROM assigned GROUP BY ALL
)
SELECT run_name, coalesce(cluster_id, -1) AS cluster_id, coalesce(status, 'refused') AS status,
    rounds, last_shift, label AS dominant_label, (n // size * 100)::INTEGER AS whole_pct,
    size, median_score, max_score
FROM cluster_runs LEFT JOIN outcomes ON run = run_name LEFT JOIN scores USING (run)
LEFT JOIN dominant USING (run, cluster_id) LEFT JOIN vocabulary USING (label_index)
WHERE size IS NOT NULL OR rounds IS NULL
"""
