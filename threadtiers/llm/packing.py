"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are hashed into a vector and projected to a low-dimensional space. Documents
are sorted along a Hilbert curve through that space, and their tokens are concatenated in that order
and split into sequences. Only the last sequence needs padding.

The sort runs on a narrow, range-partitioned table of keys and sizes. Tokens are shuffled once, to
join them with their offsets. The result does not depend on how the input is partitioned.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from threadtiers.llm.batches import Columns, map_batches, sizes_to_offsets, runs
from threadtiers.llm.corpus import document_id, text_digest, text_or_empty
from threadtiers.llm.hilbert import MAX_KEY_BITS, hilbert_keys
from threadtiers.llm.tokenization import encoder_for, read_tokenizer
from threadtiers.plans.lineage import shuffle_partitions, spooled
from threadtiers.plans.skew import bounded_join

_VECTOR_BITS = 10
# Number of document vectors held in memory at once.
_VECTOR_BATCH_SIZE = 256
# Larger batches have more repeated words across documents.
_ENCODING_BATCH_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``tokenizer`` is a ``tokenizers`` file path, read only by the driver."""

    sequence_length: int = 4096
    end_id: int = 2
    pad_id: int = 0
    dimensions: int = 4
    seed: int = 42
    tokenizer: str | None = None

    def __post_init__(self):
        if self.sequence_length < 1 or not 2 <= self.dimensions <= MAX_KEY_BITS:
            raise ValueError(
                f"need a positive sequence_length and 2 to {MAX_KEY_BITS} dimensions"
            )


def pack_documents(
    docs_df: DataFrame, config: PackingConfig = PackingConfig(), with_ids: bool = True
) -> DataFrame:
    """Return one row per piece of a document in a sequence. Each token is in exactly one piece.

    A piece covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids if ``with_ids`` is
    set, ``ids_crc32`` is their checksum as little-endian 32-bit integers, and ``curve_key`` is the
    document's Hilbert key.

    Every document ends with ``end_id``, the only token for a null or empty text. Ties are broken by
    id, nulls first. Every row is packed, including duplicates. Other columns are ignored.
    """
    encoded_df = spooled(_encode_documents(docs_df, config), "tokens")
    positioned_df = encoded_df.join(
        _compute_token_positions(encoded_df).hint("shuffle_hash"), "row_id"
    )
    return map_batches(
        positioned_df.select("doc_id", "curve_key", "doc_tokens", "position", "tokens"),
        lambda batch: _pieces(batch, config.sequence_length, with_ids),
        _PIECE_SCHEMA + ", ids array<int>" * with_ids,
    )


def assemble_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each sequence's ``input_ids``, ``n_tokens``, and piece ``doc_ids`` and ``offsets``.

    A sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(
        config.sequence_length - n_tokens
    )
    pad_ids = array_repeat(lit(config.pad_id), pad_length.cast("int"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), pad_ids).alias("input_ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts."""
    projection = np.random.default_rng(seed).standard_normal(
        (1 << _VECTOR_BITS, dimensions)
    )
    # Centre the projection to remove the component shared by all non-negative vectors.
    projection -= projection.mean(axis=0)
    buckets = ids * np.uint32(0x9E3779B1) >> 32 - _VECTOR_BITS
    points = []
    for batch_start in range(0, len(offsets) - 1, _VECTOR_BATCH_SIZE):
        spans = pairwise(offsets[batch_start : batch_start + _VECTOR_BATCH_SIZE + 1])
        counts = np.array(
            [np.bincount(buckets[a:b], minlength=len(projection)) for a, b in spans]
        )
        points.append(np.sqrt(counts / counts.sum(axis=1, keepdims=True)) @ projection)
    bits = min(MAX_KEY_BITS // dimensions, 16)
    # Projected unit vectors are roughly standard normal; this sigmoid makes them roughly uniform.
    uniform_points = 0.5 + 0.5 * np.tanh(0.85 * np.vstack(points))
    return hilbert_keys(np.rint(uniform_points * ((1 << bits) - 1)), bits)


def _encode_documents(docs_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Compute each row's ``curve_key`` and ``tokens``, storing ids as uint16 where they fit."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(config.tokenizer)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(broadcast_tokenizer.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], config.end_id)
        offsets = offsets + np.arange(len(offsets))
        compact_ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
        return {
            "doc_id": batch["doc_id"],
            "text_digest": batch["text_digest"],
            "curve_key": compute_hilbert_keys(
                ids, offsets, config.dimensions, config.seed
            ),
            "doc_tokens": np.diff(offsets),
            "tokens": [
                compact_ids[start:end].tobytes() for start, end in pairwise(offsets)
            ],
        }

    return map_batches(
        docs_df.select(document_id(), text_digest(), text_or_empty()),
        encode_batch,
        "doc_id bigint, text_digest bigint, curve_key bigint, doc_tokens bigint, tokens binary",
        _ENCODING_BATCH_BYTES,
    ).withColumn("row_id", monotonically_increasing_id())


def _compute_token_positions(encoded_df: DataFrame) -> DataFrame:
    """Return the ``position`` of each ``row_id``: its global token offset in Hilbert order."""
    sort_keys = ["curve_key", "doc_id", "text_digest", "row_id"]
    n_partitions = shuffle_partitions(encoded_df.sparkSession)
    partitioned_df = encoded_df.select(*sort_keys, "doc_tokens").repartitionByRange(
        n_partitions, *sort_keys
    )
    # Materialise the result, because range boundaries are sampled and must not be recomputed.
    partitioned_df = spooled(
        partitioned_df.withColumn("range", spark_partition_id()), "curve"
    )

    def count_preceding_tokens(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("doc_tokens").over(running_window) - col("doc_tokens")

    totals_df = partitioned_df.groupBy("range").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    offsets_df = totals_df.select(
        "range", count_preceding_tokens(Window.orderBy("range")).alias("base")
    )
    position = col("base") + count_preceding_tokens(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return bounded_join(partitioned_df, offsets_df, "range", n_partitions).select(
        "row_id", position.alias("position")
    )


def _pieces(batch: pa.RecordBatch, sequence_length: int, with_ids: bool) -> Columns:
    sizes = batch["doc_tokens"].to_numpy()
    positions = batch["position"].to_numpy()
    encoded_docs = zip(batch["tokens"].to_pylist(), sizes.tolist())
    documents = [
        np.frombuffer(raw, f"<u{len(raw) // size}") for raw, size in encoded_docs
    ]
    ids = np.concatenate(documents, dtype="<u4")
    first_seq_ids = positions // sequence_length
    row_idx, piece_idx = runs(
        (positions + sizes - 1) // sequence_length - first_seq_ids + 1
    )
    seq_ids = first_seq_ids[row_idx] + piece_idx
    starts = np.maximum(positions[row_idx], seq_ids * sequence_length)
    lengths = (
        np.minimum((positions + sizes)[row_idx], (seq_ids + 1) * sequence_length)
        - starts
    )
    piece_offsets = sizes_to_offsets(lengths)
    pieces = {
        "start": starts - positions[row_idx],
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(ids[start:end]) for start, end in pairwise(piece_offsets)
        ],
        "sequence_id": seq_ids,
        "offset": starts % sequence_length,
    }
    if with_ids:
        pieces["ids"] = pa.ListArray.from_arrays(piece_offsets, ids.view("<i4"))
    return pieces | {
        name: batch[name].take(row_idx)
        for name in ("doc_id", "doc_tokens", "curve_key")
    }
