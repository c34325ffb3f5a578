"""DuckDB reference SQL for the queries in :mod:`threads`."""

from threadtiers.queries.common_sql import (
    DISTINCT_ANSWERS,
    RECORD,
    posting_points_sql,
    scored_questions_sql,
)

_QUESTION_ANSWER_JOIN = """
postings q JOIN postings a ON a.parent_id = q.id AND q.posting_type = 1 AND a.posting_type = 2
"""

_EXPLODED_PAIRS = """(
    SELECT question_id, (generate_subscripts(pairs, 1) - 1)::INTEGER AS pair_no, unnest(pairs) AS p
    FROM thread_archive
)"""

QUESTIONS = f"SELECT id AS question_id, {RECORD} FROM postings WHERE posting_type = 1"

ANSWERS = f"""
SELECT parent_id AS question_id, {RECORD} FROM postings WHERE posting_type = 2 AND parent_id NOTNULL
"""

QUESTIONS_AND_ANSWERS = f"""
SELECT kind, question_id, id, accepted_answer_id, score, tag FROM (
    SELECT 'question' AS kind, * FROM ({QUESTIONS}) UNION ALL SELECT 'answer', * FROM ({ANSWERS})
)
"""

QUESTION_ANSWER_PAIRS = f"""
SELECT q.id AS question_id, q.score AS question_score, q.accepted_answer_id, q.tag,
    a.id AS answer_id, a.score AS answer_score
FROM {_QUESTION_ANSWER_JOIN}
"""

THREAD_STATS = f"""
SELECT q.id AS question_id, count(*) AS n_pairs, count(DISTINCT q) AS n_versions,
    count(DISTINCT a.id) AS n_answers, sum(a.score)::BIGINT AS score_sum
FROM {_QUESTION_ANSWER_JOIN}
GROUP BY q.id
"""

FLATTENED_THREADS = f"""
SELECT question_id, pair_no, p.question.score AS question_score,
    p.question.accepted_answer_id AS accepted_answer_id, p.question.tag AS tag,
    p.answer.id AS answer_id, p.answer.score AS answer_score
FROM {_EXPLODED_PAIRS}
"""

ARCHIVED_HIGH_SCORES = f"""
SELECT {RECORD}, greatest(max(answer_score), 0) AS high_score
FROM (
    SELECT unnest(p.question), p.answer.score AS answer_score FROM {_EXPLODED_PAIRS}
    WHERE p.question IS NOT NULL AND p.answer.score IS NOT NULL
)
GROUP BY ALL
"""

HIGH_SCORES = f"SELECT * FROM {scored_questions_sql()}"

TOP_ANSWERS = f"""
SELECT question_id, row_number() OVER ranking::INTEGER AS place, answer_id, score,
    first(score) OVER ranking - score AS gap
FROM {DISTINCT_ANSWERS}
WHERE question_id IN (SELECT id FROM postings WHERE posting_type = 1)
WINDOW ranking AS (PARTITION BY question_id ORDER BY score DESC, answer_id)
QUALIFY place <= 3
"""

ENCODED_LABELS = """
SELECT id, tag, label_index FROM postings LEFT JOIN vocabulary ON tag = label WHERE posting_type = 1
"""

VECTOR_COUNT = f"""
SELECT count(*) AS actual, 2121822::BIGINT AS expected, actual = expected AS ok
FROM {posting_points_sql(50_000)}
"""

WEIGHTED_POINTS = f"""
SELECT *, sum(weight) OVER (PARTITION BY x ORDER BY y)::BIGINT AS at_or_below
FROM (SELECT x, y, count(*) AS weight FROM {posting_points_sql(50_000)} GROUP BY ALL)
"""
