"""DuckDB reference SQL for the queries in :mod:`quality`."""

from string import ascii_lowercase, ascii_uppercase

from threadtiers.queries.common_sql import RECORD, scored_questions_sql

_CASE_FOLD_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_TAG_MATCHES_LABEL = f"""translate(trim(tag, ' "'), {_CASE_FOLD_ARGS}) = translate(label, {_CASE_FOLD_ARGS})"""

UNANSWERED_QUESTIONS = f"""
SELECT DISTINCT {RECORD} FROM postings q
WHERE posting_type = 1
    AND NOT EXISTS (FROM postings a WHERE a.posting_type = 2 AND a.parent_id = q.id)
"""

ORPHAN_ANSWERS = """
SELECT *, CASE
    WHEN parent_id IS NULL THEN 'no_parent'
    WHEN parent_id IN (SELECT id FROM postings) THEN 'parent_not_question'
    ELSE 'parent_missing'
END AS reason
FROM (
    SELECT id, parent_id, max(score) AS score FROM postings a
    WHERE posting_type = 2
        AND NOT EXISTS (FROM postings q WHERE q.posting_type = 1 AND q.id = a.parent_id)
    GROUP BY ALL
)
"""

DUPLICATE_IDS = """
SELECT id, count(*) AS n_rows, count(DISTINCT p) AS n_versions,
    count(DISTINCT p) FILTER (posting_type = 1) AS n_question_versions,
    concat_ws(',',
        if(count(DISTINCT [posting_type]) > 1, 'posting_type', NULL),
        if(count(DISTINCT [accepted_answer_id]) > 1, 'accepted_answer_id', NULL),
        if(count(DISTINCT [parent_id]) > 1, 'parent_id', NULL),
        if(count(DISTINCT [score]) > 1, 'score', NULL),
        if(count(DISTINCT [tag]) > 1, 'tag', NULL)
    ) AS differing
FROM postings p GROUP BY id HAVING count(*) > 1
"""

UNKNOWN_TAGS = f"""
SELECT *, (SELECT arg_min(label, label_index) FROM vocabulary WHERE {_TAG_MATCHES_LABEL})
    AS suggested_label
FROM (
    SELECT tag, count(DISTINCT id) AS n_questions, max(top_score) AS top_score FROM {scored_questions_sql()}
    WHERE tag IS NOT NULL AND tag NOT IN (SELECT label FROM vocabulary)
    GROUP BY tag
)
"""

TAG_LIST_LANGUAGES = f"""
SELECT id, min(label_index) AS label_index, arg_min(label, label_index) AS label,
    count(DISTINCT label_index)::INTEGER AS n_languages
FROM (SELECT id, unnest(string_split(tag, '|')) AS tag FROM postings WHERE posting_type = 1)
JOIN vocabulary ON {_TAG_MATCHES_LABEL}
GROUP BY id
"""

DERIVED_VOCABULARY = f"""
WITH answered AS {scored_questions_sql()}
SELECT row_number() OVER (ORDER BY n_questions DESC, tag) - 1 AS new_index, tag, n_questions,
    label_index AS old_index,
    100::DOUBLE * n_questions / (SELECT count(DISTINCT id) FROM answered) AS pct
FROM (SELECT tag, count(DISTINCT id) AS n_questions FROM answered WHERE tag <> '' GROUP BY tag)
LEFT JOIN vocabulary ON tag = label
QUALIFY new_index < 15
"""
