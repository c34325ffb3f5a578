"""Table schemas. Readers specify them explicitly to avoid schema inference."""

QUESTION = 1
ANSWER = 2

# These six columns identify a record; rows that match on all six are duplicates.
POSTING_COLUMNS = (
    "id",
    "posting_type",
    "accepted_answer_id",
    "parent_id",
    "score",
    "tag",
)

POSTINGS = (
    "id bigint, posting_type int, accepted_answer_id bigint, parent_id bigint, "
    "score bigint, tag string"
)
POSTING_LINES = "line_id bigint, file_name string, line string"
POSTING_UPDATES = f"update_id bigint, changed_at timestamp, received_at timestamp, is_deleted boolean, {POSTINGS}"
THREADS = (
    "question_id bigint, "
    f"pairs array<struct<question: struct<{POSTINGS}>, answer: struct<{POSTINGS}>>>"
)
VECTORS = "id bigint, x bigint, y bigint"
SCORE_POINTS = "point_id bigint, label_index bigint, score bigint, delivered_on date"
VOCABULARY = "label string, label_index bigint"
CLUSTER_RUNS = (
    "run_name string, study string, spread bigint, k int, tol double, max_iter int"
)
CENTRES = "cluster_id bigint, x bigint, y bigint"
START_CENTRES = f"run_name string, {CENTRES}"
