"""Compare question tags against the language vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    posexplode,
    sort_array,
    struct,
    when,
)

from threadtiers.functions.bitsets import count_distinct_small
from threadtiers.functions.scalars import percent
from threadtiers.functions.tags import split_tag_list
from threadtiers.operators.scoring import answered_questions
from threadtiers.operators.threads import questions
from threadtiers.vocabulary import Vocabulary


def unknown_tags(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the out-of-vocabulary tags that exclude answered questions from clustering.

    ``suggested_label`` is the language a tag matches when padding, quotes and case are ignored.
    """
    suggested_label = vocabulary.label_of(array_min(vocabulary.loosely_named_by("tag")))
    return (
        answered_questions(postings)
        .filter(col("tag").isNotNull() & ~vocabulary.contains("tag"))
        .select("question_id", "tag", "top_score")
        .distinct()
        .groupBy("tag")
        .agg(count("*").alias("n_questions"), F.max("top_score").alias("top_score"))
        .withColumn("suggested_label", suggested_label)
    )


def encode_tag_lists(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the lowest-index matching language and the language count per question ``id``."""
    min_index = F.min("named")
    return (
        questions(postings)
        .select("id", explode(split_tag_list(col("tag"))).alias("piece"))
        .select("id", explode(vocabulary.loosely_named_by("piece")).alias("named"))
        .withColumn("slot", vocabulary.slot_of(col("named")))
        .groupBy("id")
        .agg(
            min_index.alias("label_index"),
            vocabulary.label_of(min_index).alias("label"),
            count_distinct_small("slot", len(vocabulary)).alias("n_languages"),
        )
    )


def derive_vocabulary(
    postings: DataFrame, current: Vocabulary, size: int = 15
) -> DataFrame:
    """Return the top ``size`` tags by answered question count, with their ``current`` indexes."""
    # The rollup's grand total row, which includes untagged questions, sorts first.
    top_tags = (
        answered_questions(postings)
        .rollup("tag")
        .agg(
            (grouping("tag") == 1).alias("is_total"),
            count_distinct("question_id").alias("n_questions"),
        )
        .filter(col("is_total") | (col("tag") != ""))
        .orderBy(desc("is_total"), desc("n_questions"), "tag")
        .limit(size + 1)
    )
    n = col("n_questions")
    entry = when(~col("is_total"), struct((-n).alias("rank"), "tag", n))
    return (
        top_tags.agg(
            F.max(n).alias("total"), sort_array(collect_list(entry)).alias("entries")
        )
        .select("total", posexplode("entries"))
        .select(
            col("pos").cast("bigint").alias("new_index"),
            "col.tag",
            "col.n_questions",
            current.index_of("col.tag").alias("old_index"),
            percent(col("col.n_questions"), col("total")).alias("pct"),
        )
    )
