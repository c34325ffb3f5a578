"""DuckDB reference SQL for the final output of the queries in :mod:`streams`."""

from threadtiers.queries.common_sql import (
    MERGED_POSTINGS,
    PARSED_LINES,
    RECORD,
    SUMMARY,
    initial_assignment_ctes,
    initial_centres_sql,
    score_points_sql,
    nearest,
    posting_points_sql,
)

_QUESTION_LANGUAGES = """(
    SELECT id AS parent_id, min(label_index) AS label_index
    FROM postings LEFT JOIN vocabulary ON tag = label WHERE posting_type = 1 GROUP BY id
)"""

NUMBERED_POSTINGS = f"WITH {PARSED_LINES} SELECT line_id, {RECORD} FROM parsed"

DISTINCT_PAIRS = """
SELECT DISTINCT parent_id AS question_id, id AS answer_id, score AS answer_score FROM postings
WHERE posting_type = 2 AND parent_id IN (SELECT id FROM postings WHERE posting_type = 1)
"""

THREAD_SCORES = f"""
SELECT parent_id AS question_id, label_index, greatest(max(score), 0) AS high_score,
    count(*) AS n_answer_rows
FROM postings JOIN {_QUESTION_LANGUAGES} USING (parent_id) WHERE posting_type = 2
GROUP BY ALL
"""

LATEST_RECORDS = f"""
WITH {MERGED_POSTINGS} SELECT {RECORD}, update_id, changed_at FROM latest WHERE NOT is_deleted
"""

DAILY_LANGUAGE_SCORES = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, label, count(*) AS n_updates,
    max(score) AS top_score,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT * FROM posting_updates WHERE posting_type = 2 AND NOT is_deleted)
JOIN {_QUESTION_LANGUAGES} USING (parent_id) JOIN vocabulary USING (label_index)
GROUP BY ALL
"""

NARROW_SPREAD_SUMMARY = f"""
WITH {initial_assignment_ctes(score_points_sql(20), "close")}, {SUMMARY} SELECT * EXCLUDE (position) FROM summary
"""

CENTRES_BY_DELIVERY = f"""
WITH RECURSIVE
points AS (SELECT dense_rank() OVER (ORDER BY delivered_on) AS run, * FROM {score_points_sql(50_000)}),
states AS (
    SELECT 1::BIGINT AS run, NULL::DATE AS delivered_on, cluster_id, x, y, 0::BIGINT AS n_new,
        0::BIGINT AS n_total, 0::HUGEINT AS sum_x, 0::HUGEINT AS sum_y
    FROM {initial_centres_sql("wide")}
    UNION ALL
    SELECT run + 1, day, cluster_id,
        coalesce((sum_x + dx) // (n_total + n), x), coalesce((sum_y + dy) // (n_total + n), y),
        coalesce(n, 0), n_total + coalesce(n, 0), sum_x + coalesce(dx, 0), sum_y + coalesce(dy, 0)
    FROM states JOIN (SELECT DISTINCT run, delivered_on AS day FROM points) USING (run)
    LEFT JOIN (
        SELECT cluster_id, count(*) AS n, sum(x) AS dx, sum(y) AS dy
        FROM {nearest("states")} GROUP BY cluster_id
    ) USING (cluster_id)
)
SELECT delivered_on, cluster_id, x, y, n_new, n_total FROM states WHERE run > 1
"""

SUMMARY_AFTER_UPDATES = f"""
WITH {MERGED_POSTINGS}, {initial_assignment_ctes(posting_points_sql(50_000, "merged"), "wide")}, {SUMMARY}
SELECT * EXCLUDE (position) FROM summary
"""
