"""DuckDB reference SQL for the queries in :mod:`dumps`."""

from threadtiers.queries.common_sql import (
    PARSED_LINES,
    RECORD,
    posting_points_sql,
    scored_questions_sql,
)

PARSED_POSTINGS = f"WITH {PARSED_LINES} SELECT {RECORD} FROM parsed"

MALFORMED_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, line, reason FROM inspected WHERE reason IS NOT NULL
"""

FILE_VERDICTS = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (posting_type = 1) AS n_questions,
    count(*) FILTER (posting_type = 2) AS n_answers,
    count(*) FILTER (posting_type NOT IN (1, 2)) AS n_other,
    count(reason) AS n_malformed,
    min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
    count(reason) = 0 AS ok
FROM inspected LEFT JOIN parsed USING (line_id, file_name)
GROUP BY file_name
"""

FEATURE_VECTORS = (
    f"WITH {PARSED_LINES} SELECT id, x, y FROM {posting_points_sql(50_000, 'parsed')}"
)

VECTOR_FUNNEL = f"""
WITH {PARSED_LINES},
answered AS {scored_questions_sql("parsed")},
stages(stage_no, stage, n) AS (
    SELECT 1, 'lines', count(*) FROM posting_lines
    UNION ALL SELECT 2, 'well_formed', count(*) FROM parsed
    UNION ALL SELECT 3, 'question_rows', count(*) FROM parsed WHERE posting_type = 1
    UNION ALL SELECT 4, 'distinct_questions', count(*)
        FROM (SELECT DISTINCT {RECORD} FROM parsed WHERE posting_type = 1)
    UNION ALL SELECT 5, 'answered', count(*) FROM answered
    UNION ALL SELECT 6, 'tagged', count(tag) FROM answered
    UNION ALL SELECT 7, 'vectors', count(*) FROM answered JOIN vocabulary ON tag = label
)
SELECT *, coalesce(lag(n) OVER (ORDER BY stage_no) - n, 0) AS lost FROM stages
"""

POOLED_POSTINGS = f"""
WITH {PARSED_LINES},
archived AS (
    SELECT unnest(record) FROM (
        SELECT unnest([pair.question, pair.answer]) AS record
        FROM (SELECT unnest(pairs) AS pair FROM thread_archive)
    )
),
pooled AS (
    SELECT {RECORD}, 1 AS source FROM postings
    UNION ALL SELECT {RECORD}, 2 FROM parsed
    UNION ALL SELECT {RECORD}, 3 FROM archived
    WHERE id NOTNULL AND posting_type NOTNULL AND score NOTNULL
)
SELECT {RECORD}, bool_or(source = 1) AS in_table, bool_or(source = 2) AS in_dump,
    bool_or(source = 3) AS in_archive, count(*) OVER (PARTITION BY id) AS n_versions
FROM pooled GROUP BY {RECORD}
"""

EXPORTED_LINES = r"""
SELECT id, CASE
    WHEN tag = '' THEN 'empty_tag'
    WHEN regexp_matches(tag, '[,\n\r]') THEN 'separator_in_tag'
    ELSE 'written'
END AS status, CASE WHEN status = 'written' THEN
    concat(posting_type, ',', id, ',', accepted_answer_id, ',', parent_id, ',', score, ',', tag)
END AS line
FROM postings
"""
