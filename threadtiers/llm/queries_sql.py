"""DuckDB equivalents of the queries in :mod:`queries`, for the columns expressible in SQL."""

# The `quality_verdicts` metrics that do not depend on the line rules.
BASE_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF line ~ '.*[^\x20\x09-\x0D].*'] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeats FROM covered GROUP BY ALL) USING (doc_id)
"""

# The texts rendered by `chat_perspectives`, for complete conversations that fit in a single part.
RENDERED_PERSPECTIVES = """
SELECT conv_id, perspective,
    string_agg(
        '<|im_start|>'
        || CASE role WHEN perspective THEN 'assistant' WHEN 'system' THEN role
            ELSE 'user name=' || role END
        || chr(10) || text || '<|im_end|>' || chr(10),
        '' ORDER BY turn, role, text
    ) AS text,
    count(*) AS n_messages,
    sum(length(text || '<|im_end|>')) FILTER (role = perspective) AS n_loss_chars
FROM (SELECT DISTINCT * FROM conversations)
JOIN (
    SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system'
) USING (conv_id)
GROUP BY conv_id, perspective
"""
