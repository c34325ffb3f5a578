"""Shared CTEs and subqueries for the DuckDB reference SQL.

The reference SQL favours clarity over scalability and is only used to validate the Spark jobs.
It reads each input table through a view of the same name.
"""

RECORD = "id, posting_type, accepted_answer_id, parent_id, score, tag"


def _is_integer(field_index: int, data_type: str) -> str:
    expr = f"f[{field_index}]"
    return f"regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {data_type}) NOTNULL"


# CTEs: `inspected` (all lines, with any parse error) and `parsed` (postings from valid lines).
PARSED_LINES = f"""
inspected AS (
    SELECT *, CASE
        WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN NOT ({_is_integer(1, "INTEGER")}) THEN 'bad_posting_type'
        WHEN NOT ({_is_integer(2, "BIGINT")}) THEN 'bad_id'
        WHEN f[3] <> '' AND NOT ({_is_integer(3, "BIGINT")}) THEN 'bad_accepted_answer_id'
        WHEN f[4] <> '' AND NOT ({_is_integer(4, "BIGINT")}) THEN 'bad_parent_id'
        WHEN NOT ({_is_integer(5, "INTEGER")}) THEN 'bad_score'
    END AS reason
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM posting_lines)
),
parsed AS (
    SELECT line_id, file_name,
        TRY_CAST(f[2] AS BIGINT) AS id,
        TRY_CAST(f[1] AS INTEGER) AS posting_type,
        TRY_CAST(f[3] AS BIGINT) AS accepted_answer_id,
        TRY_CAST(f[4] AS BIGINT) AS parent_id,
        TRY_CAST(f[5] AS BIGINT) AS score,
        f[6] AS tag
    FROM inspected WHERE reason IS NULL
)"""

# CTEs: `latest` (the latest update per id) and `merged` (postings with all updates applied).
MERGED_POSTINGS = f"""
latest AS (
    SELECT * FROM posting_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT {RECORD}, 'kept' AS origin FROM postings WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT {RECORD}, if(id IN (SELECT id FROM postings), 'updated', 'inserted')
    FROM latest WHERE NOT is_deleted
)"""

DISTINCT_ANSWERS = """(
    SELECT parent_id AS question_id, id AS answer_id, max(score) AS score
    FROM postings WHERE posting_type = 2 GROUP BY ALL
)"""


def scored_questions_sql(postings: str = "postings") -> str:
    """Build a subquery of distinct answered question rows with ``high_score`` and ``top_score``."""
    return f"""(
    SELECT q.id, q.posting_type, q.accepted_answer_id, q.parent_id, q.score, q.tag,
        greatest(max(a.score), 0) AS high_score, max(a.score) AS top_score
    FROM {postings} q JOIN {postings} a ON a.parent_id = q.id
    WHERE q.posting_type = 1 AND a.posting_type = 2
    GROUP BY ALL
)"""


def posting_points_sql(spread: int, postings: str = "postings") -> str:
    """Build a subquery of coordinates for each scored question whose tag is in the vocabulary."""
    return f"""(
    SELECT id, label_index, label_index * {spread} AS x, high_score AS y
    FROM {scored_questions_sql(postings)} JOIN vocabulary ON tag = label
)"""


def score_points_sql(spread: int) -> str:
    """Build a subquery that adds coordinates to ``score_points``."""
    return f"(SELECT *, label_index * {spread} AS x, score AS y FROM score_points)"


def initial_centres_sql(run: str) -> str:
    """Build a subquery of a run's initial centres."""
    return f"(SELECT cluster_id, x, y FROM start_centres WHERE run_name = '{run}')"


def single_run_ctes(points: str, centres: str) -> str:
    """Build the ``points`` and ``seeds`` CTEs for one run with the default stopping criteria."""
    return f"""
points AS (SELECT '' AS run, * FROM {points}),
seeds AS (SELECT '' AS run, cluster_id, x, y, 20 AS tol, 120 AS max_iter FROM {centres})"""


SQUARED_EUCLIDEAN = (
    "(p.x - c.x)::HUGEINT * (p.x - c.x) + (p.y - c.y)::HUGEINT * (p.y - c.y)"
)
MANHATTAN = "abs(p.x - c.x) + abs(p.y - c.y)"
MEAN = "sum({0}) // count(*)"
MEDIAN = "trunc(median({0}))"


def nearest(
    centres: str, points: str = "points", distance: str = SQUARED_EUCLIDEAN
) -> str:
    """Build a subquery assigning each point to its run's nearest centre, with the distance."""
    return f"""(
    SELECT * FROM {points} JOIN (
        SELECT run, p.x, p.y, c.cluster_id, c.y AS centre_y, {distance} AS distance
        FROM (SELECT DISTINCT run, x, y FROM {points}) p JOIN {centres} c USING (run)
        QUALIFY row_number() OVER (PARTITION BY run, p.x, p.y ORDER BY distance, c.cluster_id) = 1
    ) USING (run, x, y)
)"""


def fit_ctes(distance: str = SQUARED_EUCLIDEAN, centre_agg: str = MEAN) -> str:
    """Build ``history``, final ``centres`` and ``assigned`` CTEs from ``points`` and ``seeds``."""
    return f"""
history AS (
    SELECT run, tol, max_iter, cluster_id, 0 AS iteration, x AS old_x, y AS old_y,
        0::BIGINT AS size, x, y, NULL::HUGEINT AS shift, NULL::HUGEINT AS total_shift
    FROM seeds
    UNION ALL (
        WITH moving AS (
            SELECT * FROM history
            WHERE iteration = 0 OR (total_shift >= tol AND iteration < max_iter)
        ),
        middles AS (
            SELECT run, cluster_id, count(*) AS n,
                ({centre_agg.format("x")})::BIGINT AS mx, ({centre_agg.format("y")})::BIGINT AS my
            FROM {nearest("moving", distance=distance)} GROUP BY ALL
        )
        SELECT run, tol, max_iter, cluster_id, iteration + 1, x, y, coalesce(n, 0),
            coalesce(mx, x), coalesce(my, y),
            coalesce((mx - x)::HUGEINT * (mx - x) + (my - y)::HUGEINT * (my - y), 0) AS moved,
            sum(moved) OVER (PARTITION BY run)
        FROM moving LEFT JOIN middles USING (run, cluster_id)
    )
),
centres AS (
    SELECT run, cluster_id, x, y, iteration AS rounds, total_shift < tol AS converged
    FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY run)
),
assigned AS {nearest("centres", distance=distance)}"""


def default_fit_ctes(points: str, run: str) -> str:
    """Build the input CTEs and :func:`fit_ctes` for k-means from a run's initial centres."""
    return f"{single_run_ctes(points, initial_centres_sql(run))}, {fit_ctes()}"


def initial_assignment_ctes(points: str, run: str) -> str:
    """Build the input and ``assigned`` CTEs for a run's initial centres, without fitting."""
    return f"{single_run_ctes(points, initial_centres_sql(run))}, assigned AS {nearest('seeds')}"


# CTE: `summary` (per-cluster statistics computed from `assigned`).
SUMMARY = """
summary AS (
    SELECT cluster_id,
        row_number() OVER (ORDER BY median_score, cluster_id)::INTEGER AS position,
        label AS dominant_label, 100::DOUBLE * n / size AS dominant_pct,
        size, median_score, max_score
    FROM (
        SELECT cluster_id, count(*) AS size, trunc(median(y))::BIGINT AS median_score,
            max(y) AS max_score
        FROM assigned GROUP BY ALL
    ) JOIN (
        SELECT cluster_id, label_index, count(*) AS n FROM assigned GROUP BY cluster_id, label_index
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label_index) = 1
    ) USING (cluster_id)
    LEFT JOIN vocabulary USING (label_index)
)"""
