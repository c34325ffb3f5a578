"""Conversion of postings between three formats: typed table, text dump and archive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, bool_or, col, concat, inline, lit

from threadtiers.functions.dump_format import format_dump_line, export_error_reason
from threadtiers.jobs.loading import LoadedDump
from threadtiers.plans.lineage import spooled
from threadtiers.plans.sieve import KeyFilter
from threadtiers.plans.sizing import aggregate_by_key, estimate_task_count
from threadtiers.plans.skew import HotKeyDetector
from threadtiers.schemas import POSTING_COLUMNS
from threadtiers.sources.table import Table


def consolidate_postings(
    postings: DataFrame, lines: DataFrame, archive: DataFrame, output: str
) -> DataFrame:
    """Union and deduplicate the three sources into ``<output>/postings``, and read it back.

    ``in_table``, ``in_dump`` and ``in_archive`` flag the sources containing a record, and
    ``n_versions`` counts the distinct records with its id. Malformed lines are quarantined under
    ``<output>/loaded``. Archived records with a null id, type or score are dropped.
    """
    nested_postings = concat(array_distinct("pairs.question"), "pairs.answer")
    archived_df = archive.select(inline(nested_postings)).dropna(
        subset=["id", "posting_type", "score"]
    )
    sources = {
        "in_table": postings,
        "in_dump": LoadedDump(lines.sparkSession, f"{output}/loaded")
        .replace(lines)
        .postings(),
        "in_archive": archived_df,
    }
    flagged_dfs = (
        df.select(
            *POSTING_COLUMNS, *(lit(name == source).alias(name) for name in sources)
        )
        for source, df in sources.items()
    )
    union_df = reduce(DataFrame.union, flagged_dfs)
    num_tasks = estimate_task_count(postings.sparkSession, union_df.count())
    # Every grouping and join key below includes the id, so checking the id for skew is enough.
    id_skew = HotKeyDetector(union_df, "id")
    is_balanced = not id_skew.hot
    source_flags = (bool_or(name).alias(name) for name in sources)
    deduplicated_df = spooled(
        aggregate_by_key(
            union_df, POSTING_COLUMNS, num_tasks, *source_flags, even=is_balanced
        ),
        "records",
    )

    ids_df = deduplicated_df.selectExpr("id", "1L AS n_versions")
    version_counts_df = aggregate_by_key(
        ids_df,
        ["id"],
        num_tasks,
        F.sum("n_versions").alias("n_versions"),
        even=is_balanced,
    )
    conflicts_df = spooled(version_counts_df.filter("n_versions > 1"), "conflicts")
    consolidated_df = KeyFilter(conflicts_df, "id").join(
        deduplicated_df, "left", id_skew
    )
    table = Table(postings.sparkSession, f"{output}/postings")
    return table.replace(consolidated_df.fillna(1, ["n_versions"])).read()


def export_dump(postings: DataFrame, output: str) -> tuple[Table, Table]:
    """Export postings to a text dump at ``<output>/dump`` that round-trips exactly.

    Rows whose tag would not round-trip are written unchanged to ``<output>/quarantine``, with the
    reason in ``status``.
    """
    spark = postings.sparkSession
    validated_df = postings.withColumn("status", export_error_reason())
    lines = validated_df.filter(col("status").isNull()).select(
        format_dump_line().alias("line")
    )
    return (
        Table(spark, f"{output}/dump", file_format="text").replace(lines),
        Table(spark, f"{output}/quarantine").replace(
            validated_df.filter(col("status").isNotNull())
        ),
    )
