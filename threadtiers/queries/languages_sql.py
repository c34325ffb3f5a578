"""DuckDB reference SQL for the queries in :mod:`languages`."""

from threadtiers.queries.common_sql import DISTINCT_ANSWERS, scored_questions_sql

_LANGUAGE_QUESTIONS = f"""(
    SELECT * FROM (
        SELECT DISTINCT label, id FROM postings JOIN vocabulary ON tag = label
        WHERE posting_type = 1
    ) LEFT JOIN (
        SELECT question_id AS id, count(*) AS n_answers, max(score) AS top_score,
            greatest(max(score), 0) AS high_score,
            first(answer_id ORDER BY score DESC, answer_id) AS best_answer_id
        FROM {DISTINCT_ANSWERS} GROUP BY question_id
    ) USING (id)
)"""

LANGUAGE_PROFILE = f"""
SELECT label, count(id) AS n_questions, count(top_score) AS n_answered,
    count(*) FILTER (top_score < 0) AS n_floored, avg(high_score) AS mean_score,
    trunc(median(high_score))::BIGINT AS median_score, max(high_score) AS max_score
FROM vocabulary LEFT JOIN {_LANGUAGE_QUESTIONS} USING (label)
GROUP BY label
"""

ACCEPTED_VERSUS_BEST = f"""
SELECT label, CASE
        WHEN accepted_answer_id IS NULL THEN 'none'
        WHEN answer_id IS NULL THEN 'not_in_thread'
        WHEN a.score = top_score THEN 'best'
        ELSE 'beaten'
    END AS outcome,
    count(*) AS n, avg(top_score - a.score) AS mean_gap
FROM {scored_questions_sql()} JOIN vocabulary ON tag = label
LEFT JOIN {DISTINCT_ANSWERS} a ON question_id = id AND answer_id = accepted_answer_id
GROUP BY ALL
"""

TOP_QUESTIONS_PER_LANGUAGE = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY high_score DESC, id)::INTEGER AS place,
    id, high_score, n_answers, best_answer_id
FROM {_LANGUAGE_QUESTIONS} WHERE high_score IS NOT NULL
QUALIFY place <= 100
"""

HIGH_SCORE_PERCENTILES = f"""
SELECT label, id, high_score, rank() OVER (PARTITION BY label ORDER BY high_score DESC) AS place,
    100 * cume_dist() OVER (PARTITION BY label ORDER BY high_score) AS pct_at_or_below
FROM {_LANGUAGE_QUESTIONS} WHERE high_score IS NOT NULL
"""

THREAD_SIZE_HISTOGRAM = f"""
SELECT label, coalesce(pow(2, floor(log2(n_answers))), 0)::BIGINT AS size_from,
    count(*) AS n_questions, coalesce(sum(n_answers), 0)::BIGINT AS n_answers,
    avg(high_score) AS mean_high_score
FROM {_LANGUAGE_QUESTIONS}
GROUP BY 1, 2
"""

DRIFT_BY_DELIVERY = """
WITH compared AS (
    SELECT day, label_index, score, count_if(delivered_on = day) AS new,
        count_if(delivered_on < day) AS earlier
    FROM (SELECT DISTINCT label_index, delivered_on AS day FROM score_points)
    JOIN score_points USING (label_index) WHERE delivered_on <= day GROUP BY ALL
),
gaps AS (
    SELECT day, label_index, score,
        sum(new) OVER whole AS n_new, sum(earlier) OVER whole AS n_earlier,
        sum(earlier) OVER so_far * n_new - sum(new) OVER so_far * n_earlier AS scaled
    FROM compared
    WINDOW whole AS (PARTITION BY day, label_index),
        so_far AS (PARTITION BY day, label_index ORDER BY score)
)
SELECT day AS delivered_on, label_index, n_new::BIGINT AS n_new, n_earlier::BIGINT AS n_earlier,
    scaled / nullif(n_new * n_earlier, 0) AS gap, if(n_earlier > 0, score, NULL) AS at_score
FROM gaps
QUALIFY row_number() OVER (PARTITION BY day, label_index ORDER BY abs(scaled) DESC, score) = 1
"""
