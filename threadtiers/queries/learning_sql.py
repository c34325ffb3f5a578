"""DuckDB reference SQL for the outputs of :mod:`learning` that have a single correct result."""

# Brute-force search over all pairs of cut points.
OPTIMAL_SCORE_TIERS = """
WITH totals AS (
    SELECT label_index, score, row_number() OVER upward AS position,
        sum(count(*)) OVER upward AS n, sum(sum(score)) OVER upward AS s,
        sum(count(*)) OVER whole AS all_n, sum(sum(score)) OVER whole AS all_s
    FROM score_points GROUP BY label_index, score
    WINDOW upward AS (PARTITION BY label_index ORDER BY score), whole AS (PARTITION BY label_index)
),
cuts AS (
    SELECT label_index, a.score AS first_cut, b.score AS second_cut,
        [[a.n, a.s], [b.n - a.n, b.s - a.s], [b.all_n - b.n, b.all_s - b.s]] AS tiers,
        list_sum([t[2] * t[2] // t[1] FOR t IN tiers]) * 1000000000
            + (list_sum([t[2] * t[2] % t[1] / t[1] FOR t IN tiers]) * 1e9)::HUGEINT AS gain
    FROM totals a JOIN totals b USING (label_index)
    WHERE a.score < b.score AND b.n < b.all_n
    QUALIFY row_number() OVER (PARTITION BY label_index ORDER BY gain DESC, a.score, b.score) = 1
)
SELECT label_index,
    coalesce(1 + (score > first_cut)::INTEGER + (score > second_cut)::INTEGER, position)::INTEGER
        AS tier,
    min(score) AS min_score, max(score) AS max_score, count(*) AS size, avg(score) AS mean_score,
    (size * sum(score::HUGEINT * score) - sum(score) * sum(score)) / size AS cost
FROM score_points JOIN totals USING (label_index, score) LEFT JOIN cuts USING (label_index)
GROUP BY 1, 2
"""

# Input columns for thread clustering and high score prediction.
THREAD_FEATURES = """
SELECT q.id, greatest(max(q.score), 0) AS question_score, count(DISTINCT a.id) AS n_answers,
    greatest(max(a.score), 0) AS high_score
FROM postings q JOIN postings a ON a.parent_id = q.id AND q.posting_type = 1 AND a.posting_type = 2
GROUP BY q.id
"""

# Input columns for accepted answer prediction.
ANSWER_CANDIDATES = """
SELECT q.id AS question_id, a.id AS answer_id, max(a.score) AS score,
    a.id IS NOT DISTINCT FROM min(q.accepted_answer_id) AS is_accepted, q.id % 5 = 0 AS held_out
FROM postings q JOIN postings a ON a.parent_id = q.id AND q.posting_type = 1 AND a.posting_type = 2
GROUP BY q.id, a.id
"""
