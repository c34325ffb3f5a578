"""Near-duplicate detection with SimHash, using Golay-code bucket keys to find candidates.

Fingerprints are deduplicated, self-joined on their fuzzy keys, verified by Hamming distance, and
grouped into connected components. Every matching pair is found, but each task emits only enough
edges to preserve connectivity, so a cluster never produces its full set of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threadtiers.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    sizes_to_offsets,
    runs,
)
from threadtiers.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from threadtiers.llm.corpus import (
    with_passthrough_columns,
    document_key,
    restore_columns,
    text_or_empty,
)
from threadtiers.llm.golay import MAX_DISTANCE, fuzzy_keys
from threadtiers.llm.words import Words, hash_spans
from threadtiers.plans.lineage import shuffle_partitions, spooled
from threadtiers.plans.skew import bounded_join, lookup_join

HASH_SEED = 42

# Expected number of sampled fingerprints per full block.
_SAMPLES_PER_BLOCK = 16


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    lowest id in the document's connected component. A hot key with more than about ``block_size``
    fingerprints is split across several tasks, which does not change the result.

    A null or blank text has fingerprint zero and is matched like any other. Duplicate rows are all
    returned. Edges depend only on fingerprints, so null or shared ids create none, and
    ``component_id`` is null if no document in the component has an id. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance, block_size)
    component_ids = _select_representatives(members).select(
        "root", col("doc.doc_id").alias("component_id")
    )
    assignments = lookup_join(
        members.select("fingerprint", "root"), component_ids, "root"
    )
    return lookup_join(fingerprints, assignments, "fingerprint").select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Keep one full row with the lowest id from each component of :func:`simhash_components`."""
    members = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance, block_size
    )
    representatives = spooled(
        _select_representatives(members).select("doc", "n_rows"), "leaders"
    )

    def select_rows(doc_keys: DataFrame) -> DataFrame:
        return with_passthrough_columns(docs, document_key()).join(
            doc_keys.hint("shuffle_hash"), "doc", "left_semi"
        )

    deduped = select_rows(representatives.filter("n_rows = 1"))
    if not (duplicate_keys := representatives.filter("n_rows > 1")).isEmpty():
        # Group by a key other than the join key so that each task deduplicates locally first.
        duplicates = select_rows(duplicate_keys).groupBy("doc.doc_id")
        deduped = deduped.union(
            duplicates.agg(first(struct("*")).alias("row")).select("row.*")
        )
    return restore_columns(deduped, docs)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute signed 64-bit SimHashes by a strict per-bit majority vote over shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    normalised = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = Words.of(pa.array(normalised, pa.binary()))
    word_counts = words.counts
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, position = runs(shingle_counts)
    first_words = words.offsets[text_idx] + position
    last_words = first_words + np.minimum(word_counts, shingle_words)[text_idx] - 1
    hashes = hash_spans(
        words.data, words.starts[first_words], words.ends[last_words], HASH_SEED
    )
    fingerprints = np.zeros(len(word_counts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = sizes_to_offsets(shingle_counts)[non_empty]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[non_empty[2 * votes > shingle_counts[non_empty]]] |= np.uint64(
            1 << bit
        )
    return fingerprints.view(np.int64)


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Build edges that connect all distinct ``fingerprint`` values within ``max_distance``.

    To handle skew, a hot key's fingerprints are hashed into blocks, and each pair of blocks gets
    its own bucket. Hot keys are estimated from a sample, which affects only load balancing.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    if block_size < 1:
        raise ValueError("block_size must be positive")
    sample_modulus = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sampled = _explode_bucket_keys(
        nodes.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
    )
    block_counts = sampled.groupBy("key").agg(
        ceil(count("*") * sample_modulus / block_size).alias("blocks")
    )
    hot_keys = spooled(block_counts.filter("blocks > 2"), "crowded-keys")

    keyed = _explode_bucket_keys(
        nodes.repartition(shuffle_partitions(nodes.sparkSession), "fingerprint")
    )
    if n_hot_keys := hot_keys.count():
        n_blocks = coalesce("blocks", lit(1))
        block_pair = least("own", "other"), greatest("own", "other")
        keyed = (
            bounded_join(keyed, hot_keys, "key", n_hot_keys, "left")
            .withColumn("own", pmod(F.hash("fingerprint"), n_blocks))
            .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
            .withColumn("key", xxhash64("key", *block_pair))
            .select(keyed.columns)
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return contract_to_stars(_find_close_pairs(batches, max_distance))

    return map_partitions(
        keyed.repartition("key").sortWithinPartitions("key"), build_edges, EDGE_SCHEMA
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc": batch["doc"],
            "fingerprint": compute_fingerprints(batch["text"], shingle_words),
        }

    schema = "doc struct<doc_id: bigint, text_digest: bigint>, fingerprint bigint"
    fingerprints = map_batches(
        docs.select(document_key(), text_or_empty()), fingerprint_batch, schema
    )
    return spooled(fingerprints, "fingerprints")


def _assign_components(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and component ``root``."""
    sort_key = struct(col("doc.doc_id").isNull().alias("is_nameless"), "doc", "n_rows")
    doc_counts = fingerprints.groupBy("fingerprint", "doc").agg(
        count("*").alias("n_rows")
    )
    nodes = spooled(
        doc_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    edges = build_fingerprint_edges(
        nodes.select("fingerprint"), max_distance, block_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = nodes.join(roots, "fingerprint", "left")
    return spooled(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    """Return each component's ``root``, its lowest ``doc``, and that document's ``n_rows``."""
    return (
        members.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("root", "first.*")
    )


def _explode_bucket_keys(nodes: DataFrame) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch) -> Columns:
        keys, row_idx = fuzzy_keys(batch["fingerprint"].to_numpy())
        return {"key": keys, "fingerprint": batch["fingerprint"].take(row_idx)}

    return map_batches(nodes, explode_batch, "key bigint, fingerprint bigint")


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge-join key-sorted rows with themselves, carrying each batch's last bucket forward."""
    open_bucket = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch[name].to_numpy() for name in ("key", "fingerprint")])
        keys, fingerprints = rows = np.hstack([open_bucket, rows])
        candidates = np.arange(open_bucket.shape[1], len(keys))
        for lag in range(1, len(keys)):
            candidates = candidates[
                (candidates >= lag) & (keys[candidates] == keys[candidates - lag])
            ]
            if not len(candidates):
                break
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates - lag]
            ).view(np.uint64)
            matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
            yield fingerprints[matches], fingerprints[matches - lag]
        open_bucket = rows[:, keys.searchsorted(keys[-1]) :]
