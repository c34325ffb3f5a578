"""DuckDB reference SQL for the queries in :mod:`changes` that return exact results."""

from threadtiers.queries.common_sql import (
    MERGED_POSTINGS,
    default_fit_ctes,
    fit_ctes,
    posting_points_sql,
    scored_questions_sql,
    single_run_ctes,
)

_SIZED_CENTRES = """
SELECT cluster_id, c.x, c.y, count(distance) AS size, rounds
FROM centres c LEFT JOIN assigned USING (cluster_id) GROUP BY ALL
"""

POSTINGS_AFTER_UPDATES = f"WITH {MERGED_POSTINGS} SELECT * FROM merged"

HIGH_SCORE_CHANGES = f"""
WITH {MERGED_POSTINGS}
SELECT id AS question_id, old_high_score, new_high_score, CASE
    WHEN old_high_score IS NULL THEN 'added'
    WHEN new_high_score IS NULL THEN 'removed'
    WHEN new_high_score > old_high_score THEN 'raised'
    ELSE 'lowered'
END AS change_kind
FROM (SELECT DISTINCT id, high_score AS old_high_score FROM {scored_questions_sql()})
FULL JOIN (SELECT DISTINCT id, high_score AS new_high_score FROM {scored_questions_sql("merged")}) USING (id)
WHERE old_high_score IS DISTINCT FROM new_high_score
"""

CENTRE_DRIFT = f"""
WITH {MERGED_POSTINGS},
first_fit AS (WITH RECURSIVE {default_fit_ctes(posting_points_sql(50_000), "wide")} {_SIZED_CENTRES}),
second_fit AS (
    WITH RECURSIVE {single_run_ctes(posting_points_sql(50_000, "merged"), "first_fit")}, {fit_ctes()}
    {_SIZED_CENTRES}
)
SELECT cluster_id, a.x AS old_x, a.y AS old_y, a.size AS old_size, b.x, b.y, b.size, b.rounds
FROM first_fit a JOIN second_fit b USING (cluster_id)
"""

HIGH_SCORE_HISTORY = """
WITH updates AS (
    SELECT *, DATE '1970-01-01' + floor(epoch(changed_at) / 86400)::INTEGER AS changed_on
    FROM posting_updates
),
days AS (
    SELECT day, lead(day) OVER by_day AS next_day, row_number() OVER by_day AS state
    FROM (SELECT changed_on AS day FROM updates UNION SELECT NULL)
    WINDOW by_day AS (ORDER BY day NULLS FIRST)
),
latest AS (
    SELECT * FROM days JOIN updates ON changed_on <= day
    QUALIFY row_number() OVER (PARTITION BY state, id ORDER BY changed_at DESC, update_id DESC) = 1
),
states AS (
    SELECT state, id, posting_type, parent_id, score
    FROM (SELECT * FROM days, postings) ANTI JOIN latest USING (state, id)
    UNION ALL
    SELECT state, id, posting_type, parent_id, score FROM latest WHERE NOT is_deleted
),
scores AS (
    SELECT a.state, a.parent_id AS question_id, greatest(max(a.score), 0) AS high_score
    FROM states a
    SEMI JOIN states q ON q.state = a.state AND q.id = a.parent_id AND q.posting_type = 1
    WHERE a.posting_type = 2 GROUP BY ALL
),
runs AS (
    SELECT question_id, high_score, min(state) AS first_state, max(state) AS last_state
    FROM (
        SELECT *,
            state - row_number() OVER (PARTITION BY question_id, high_score ORDER BY state) AS run
        FROM scores
    ) GROUP BY question_id, high_score, run
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY first_state)::INTEGER AS version,
    high_score, f.day AS valid_from, l.next_day AS valid_to
FROM runs JOIN days f ON f.state = first_state JOIN days l ON l.state = last_state
"""
