"""Join questions to their answers and group the pairs into threads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from threadtiers.plans.lineage import shuffle_partitions
from threadtiers.plans.sizing import aggregate_by_key
from threadtiers.plans.skew import (
    SALT,
    compute_hot_key_salts,
    add_salt,
    salt_count,
    will_broadcast,
)
from threadtiers.schemas import ANSWER, QUESTION, POSTING_COLUMNS

# Longer threads are split across several rows so that no array exceeds a task's memory.
MAX_PAIRS_PER_PIECE = 1_000

# Threads whose pair count plus row count is below this are not worth salting.
_MIN_WORK_TO_SPLIT = 2_000
# If no question has more rows than this, the join fan-out is small enough to skip the shuffle.
_MAX_FAN_OUT = 32

# Projections of a pair, mapping output column names to field paths in the pair struct.
WHOLE_RECORDS = {"question": "question", "answer": "answer"}
MAIN_FIELDS = {
    "question_score": "question.score",
    "accepted_answer_id": "question.accepted_answer_id",
    "tag": "question.tag",
    "answer_id": "answer.id",
    "answer_score": "answer.score",
}


def is_question() -> Column:
    return col("posting_type") == QUESTION


def is_answer() -> Column:
    return col("posting_type") == ANSWER


def thread_id() -> Column:
    """Return ``id`` for a question, ``parent_id`` for an answer, and null otherwise."""
    return when(is_question(), col("id")).when(is_answer(), col("parent_id"))


def questions(postings: DataFrame) -> DataFrame:
    """Return the posting columns of each question row, keyed by ``question_id``."""
    return postings.filter(is_question()).select(
        col("id").alias("question_id"), *POSTING_COLUMNS
    )


def answers(postings: DataFrame) -> DataFrame:
    """Return answer rows with a non-null ``parent_id``, keyed by it as ``question_id``."""
    with_parent = postings.filter(is_answer() & col("parent_id").isNotNull())
    return with_parent.select(col("parent_id").alias("question_id"), "*")


def thread_rows(postings: DataFrame) -> DataFrame:
    """Return the rows of both :func:`questions` and :func:`answers` in a single scan."""
    in_thread = postings.filter(
        is_question() | (is_answer() & col("parent_id").isNotNull())
    )
    return in_thread.select(thread_id().alias("question_id"), "*")


def question_ids(postings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the distinct ``question_id`` values, using ``tasks`` partitions if given."""
    ids = postings.filter(is_question()).select(col("id").alias("question_id"))
    return aggregate_by_key(ids, ["question_id"], tasks) if tasks else ids.distinct()


def question_answer_pairs(postings: DataFrame) -> DataFrame:
    """Return ``question_id`` and the ``question`` and ``answer`` structs for each joined pair.

    Rows are not deduplicated. Unanswered questions and orphaned answers are dropped.
    """
    questions_df, answers_df = _question_and_answer_records(postings)
    high_fan_out = (
        questions_df.groupBy("question_id").count().filter(col("count") > _MAX_FAN_OUT)
    )
    if will_broadcast(questions_df) and high_fan_out.isEmpty():
        return answers_df.join(questions_df, "question_id").select(
            "question_id", "question", "answer"
        )
    return _salted_pairs(postings).select("question_id", "question", "answer")


def group_threads(
    postings: DataFrame, max_pairs: int = MAX_PAIRS_PER_PIECE
) -> DataFrame:
    """Collect the pairs of each ``question_id`` into an unordered ``pairs`` array.

    A thread spans several rows if it has over ``max_pairs`` pairs or would overload a task.
    ``is_whole`` marks rows known to hold an entire thread. The aggregation reuses the join's
    partitioning and sort order, so the pairs are never shuffled.
    """
    salted_key = ["question_id", SALT]
    running_window = Window.partitionBy(*salted_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_whole = (F.max("salts") == 1) & (col("piece") == 1) & (count("*") < max_pairs)
    return (
        _salted_pairs(postings)
        .withColumn("piece", ceil(count("*").over(running_window) / max_pairs))
        .groupBy(*salted_key, "piece")
        .agg(
            collect_list(struct("question", "answer")).alias("pairs"),
            is_whole.alias("is_whole"),
        )
        .select("question_id", "pairs", "is_whole")
    )


def flatten_threads(
    threads: DataFrame, fields: Mapping[str, str] = WHOLE_RECORDS
) -> DataFrame:
    """Explode ``pairs`` into one row per pair, with a zero-based ``pair_no`` and its ``fields``.

    Fields are projected before the arrays are exploded so that the scan can prune the rest.
    """
    projected_cols = (col(f"pairs.{path}").alias(name) for name, path in fields.items())
    return (
        threads.select("question_id", *projected_cols)
        .select("question_id", posexplode(arrays_zip(*fields)).alias("pair_no", "pair"))
        .select("question_id", "pair_no", "pair.*")
    )


def describe_threads(threads: DataFrame) -> DataFrame:
    """Count each thread's pairs, distinct question records and answer ids, and sum answer scores.

    Each :func:`group_threads` chunk is summarized within its row. Only split threads are merged.
    """
    chunk_stats = threads.select(
        "question_id",
        "is_whole",
        size("pairs.answer.id").cast("bigint").alias("n_pairs"),
        array_distinct("pairs.question").alias("versions"),
        array_distinct("pairs.answer.id").alias("answer_ids"),
        expr(
            "aggregate(pairs.answer.score, 0L, (total, score) -> total + score) AS score_sum"
        ),
    )
    unsplit_stats = chunk_stats.filter("is_whole").select(
        "question_id",
        "n_pairs",
        size("versions").cast("bigint").alias("n_versions"),
        size("answer_ids").cast("bigint").alias("n_answers"),
        "score_sum",
    )
    return unsplit_stats.unionByName(
        _merge_pieces(chunk_stats.filter(~col("is_whole")))
    )


def _merge_pieces(chunk_stats: DataFrame) -> DataFrame:
    """Merge chunk statistics per thread, deduplicating question versions and answer ids."""
    format_struct = (
        "struct({} AS version, {} AS id, {} AS n_pairs, {} AS score_sum)".format
    )
    structs_sql = f"""concat(
        transform(versions, version -> {format_struct("version", "NULL", 0, 0)}),
        transform(answer_ids, id -> {format_struct("NULL", "id", 0, 0)}),
        array({format_struct("NULL", "NULL", "n_pairs", "score_sum")})
    )"""
    sums = F.sum("n_pairs").alias("n_pairs"), F.sum("score_sum").alias("score_sum")
    return (
        chunk_stats.selectExpr("question_id", f"inline({structs_sql})")
        .groupBy("question_id", "version", "id")
        .agg(*sums)
        .groupBy("question_id")
        .agg(
            *sums, count("version").alias("n_versions"), count("id").alias("n_answers")
        )
    )


def _question_and_answer_records(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    record = struct(*POSTING_COLUMNS)
    return (
        questions(postings).select("question_id", record.alias("question")),
        answers(postings).select("question_id", record.alias("answer")),
    )


def _salted_pairs(postings: DataFrame) -> DataFrame:
    """Join questions to answers, salting skewed threads, and add the salt count as ``salts``.

    A thread's cost is driven by its pair count, which can be large even with few input rows, so
    both sides are counted exactly, in one pass. The larger side is distributed across the salts
    and the smaller side is replicated.
    """
    join_keys = ["question_id"]
    m = count_if(is_question())
    n = count_if(is_answer())
    sizes = thread_rows(postings).groupBy(xxhash64(*join_keys).alias("hash"))
    sizes = sizes.agg(
        (m > n).alias("deal_questions"), (m * 1.0 * n + m + n).alias("work")
    )
    loads = sizes.select(struct("hash", "deal_questions").alias("key"), "work")
    hot_key_salts = compute_hot_key_salts(loads, _MIN_WORK_TO_SPLIT)
    question_salts = {
        k.hash: salts for k, salts in hot_key_salts.items() if k.deal_questions
    }
    answer_salts = {
        k.hash: salts for k, salts in hot_key_salts.items() if not k.deal_questions
    }

    questions_df, answers_df = _question_and_answer_records(postings)
    questions_df = add_salt(
        questions_df, join_keys, dealt=question_salts, copied=answer_salts
    )
    answers_df = add_salt(
        answers_df, join_keys, dealt=answer_salts, copied=question_salts
    )
    if hot_key_salts:
        # AQE would coalesce these partitions because it sizes them by bytes, not by pair count.
        tasks = shuffle_partitions(postings.sparkSession)
        questions_df, answers_df = (
            side.repartition(tasks, *join_keys, SALT)
            for side in (questions_df, answers_df)
        )
    pairs = questions_df.hint("merge").join(answers_df, [*join_keys, SALT])
    return pairs.withColumn(
        "salts", salt_count(join_keys, question_salts | answer_salts)
    )
