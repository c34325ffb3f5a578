"""Detect documents that contain a full, partial or paraphrased benchmark item.

Every document passage is embedded in a latent semantic space and compared with the benchmark
passages by cosine similarity. Candidates are verified by checking the surrounding text for the
longest common subsequence of words and for the item's answer. The benchmark is broadcast in blocks
of bounded size, so the corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from threadtiers.llm.batches import Columns, map_partitions
from threadtiers.llm.benchmark_index import BenchmarkIndex
from threadtiers.llm.corpus import (
    with_passthrough_columns,
    document_key,
    restore_columns,
    text_or_empty,
)
from threadtiers.llm.latent_space import (
    SvdConfig,
    compute_idf,
    randomised_svd,
    single_pass_svd,
)
from threadtiers.llm.leak_checks import Leak, LeakRule
from threadtiers.plans.bounded import collect_bounded, create_local_dataframe
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import bounded_join

_LEAKS_SCHEMA = (
    "doc struct<doc_id: bigint, text_digest: bigint>, item_id bigint, "
    "lcs_share double, has_answer boolean, cosine double"
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Term frequencies are computed over the whole corpus. The latent space is fitted to a benchmark
    block of about ``block_chars`` characters plus all documents, scaled to the same total weight
    as the block. The fit is initialised from the block's own SVD basis, so it needs only one pass
    over the corpus. Every document is then searched.
    """

    min_cosine: float = 0.4
    block_chars: int = 1_000_000
    decomposition: SvdConfig = SvdConfig()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the leaked item count ``n_items`` to every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``; ``answer`` optionally names its answer column.
    The outputs ``item_id``, ``lcs_share``, ``has_answer`` and ``cosine`` describe a document's best
    match, with ties broken by lowest item id, and are null for clean documents.

    Case and punctuation are ignored. Documents with null or empty text are clean, and items with
    null or empty text match nothing. Duplicate items count once, and duplicate documents get the
    same result. Output columns replace input columns with the same name.
    """
    ranked_leak = struct(
        -col("lcs_share"), "item_id", "lcs_share", "has_answer", "cosine"
    )
    best_matches = (
        find_leaks(docs, benchmark, answer, retrieval, rule)
        .groupBy("doc")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min(ranked_leak).alias("leak"),
        )
    )
    outputs = {
        "contaminated": col("leak").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        **{
            name: col("leak")[name]
            for name in ("item_id", "lcs_share", "has_answer", "cosine")
        },
    }
    return restore_columns(
        _join_on_document_key(docs, best_matches, "left"), docs, **outputs
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`flag_contamination` flags; the rest are unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, answer, retrieval, rule).select("doc").distinct()
    )
    return restore_columns(
        _join_on_document_key(docs, contaminated_keys, "left_anti"), docs
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return one row per input row and leaked item, identified by ``doc`` and ``item_id``."""
    spark = docs.sparkSession
    svd_config = retrieval.decomposition
    texts = docs.select(text_or_empty())
    idf = compute_idf(texts, svd_config.n_terms)
    corpus_chars = texts.agg(F.sum(length("text"))).first()[0] or 1
    leak_dfs = [create_local_dataframe(spark, [], _LEAKS_SCHEMA)]
    for items in _iter_benchmark_blocks(benchmark, answer, retrieval.block_chars):
        weight = sum(len(item.text) for item in items) / corpus_chars
        block_df = create_local_dataframe(
            spark, [(item.text, 1.0) for item in items], "text string, weight double"
        )
        _, basis = randomised_svd(block_df.coalesce(1), idf, svd_config)
        training_df = texts.withColumn("weight", lit(weight)).union(
            block_df.coalesce(1)
        )
        _, basis = single_pass_svd(training_df, idf, basis, svd_config)
        index = BenchmarkIndex(items, idf, basis, rule.min_run)
        leak_dfs.append(_search_index(docs, index, retrieval.min_cosine, rule))
    return reduce(DataFrame.union, leak_dfs)


def _iter_benchmark_blocks(
    benchmark: DataFrame, answer: str | None, block_chars: int
) -> Iterator[list[Row]]:
    """Hash-partition the distinct non-empty items into blocks and collect one block at a time."""
    answer_col = col(answer) if answer else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        text_or_empty(),
        answer_col.cast("string").alias("answer"),
    )
    items = spooled(items.filter(col("text") != "").distinct(), "benchmark")
    item_chars = length(concat_ws("", "text", "answer"))
    n_blocks = math.ceil((items.agg(F.sum(item_chars)).first()[0] or 0) / block_chars)
    for block in range(n_blocks):
        block_df = items.filter(pmod(xxhash64(*items.columns), lit(n_blocks)) == block)
        if rows := collect_bounded(
            block_df, 2 * block_chars, "benchmark items in a block"
        ):
            yield rows


def _search_index(
    docs: DataFrame, index: BenchmarkIndex, min_cosine: float, rule: LeakRule
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if matches := broadcast_index.value.search(batch["text"], min_cosine, rule):
                (row_indices, item_ids), (leaks, cosines) = zip(*matches), zip(
                    *matches.values()
                )
                yield dict(zip(Leak._fields, zip(*leaks))) | {
                    "doc": batch["doc"].take(list(row_indices)),
                    "item_id": item_ids,
                    "cosine": np.round(cosines, 3),
                }

    texts = docs.select(document_key(), text_or_empty())
    leaks = spooled(map_partitions(texts, search_partition, _LEAKS_SCHEMA), "leaks")
    broadcast_index.destroy()
    return leaks


def _join_on_document_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    lookup_df = spooled(lookup_df, "leaking")
    return bounded_join(
        with_passthrough_columns(docs, document_key()),
        lookup_df,
        "doc",
        lookup_df.count(),
        how,
    )
