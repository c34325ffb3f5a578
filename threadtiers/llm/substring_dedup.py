"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of a text, and a chunk boundary is placed at the
minimum of every ``max_chunk``-byte window. Boundaries depend only on nearby bytes, so a passage is
chunked the same way wherever it appears, and an insertion affects only nearby chunks. Chunk size is
bounded by the window, which guarantees that sufficiently long duplicates are detected.

Chunks are short so that matches end close to a passage's edges. But short phrases always recur in a
large corpus, so each digest also covers enough of the following chunks to reach ``min_bytes``.
Matching digests therefore imply a long duplicate. Only digests and positions are shuffled to find
them.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from threadtiers.llm.batches import Columns, map_batches, runs
from threadtiers.llm.corpus import (
    passthrough_text_name,
    with_passthrough_columns,
    document_id,
    document_key,
    evaluate_once,
    restore_columns,
    text_digest,
    text_or_empty,
)
from threadtiers.llm.words import WHITE_SPACE, hash_spans, mix_bits
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import lookup_join

GEAR = (mix_bits(mix_bits(np.arange(1, 257, dtype=np.uint64))) >> 32).astype(np.uint32)
# Bits to shift the 32-bit hash per byte, which gives a 16-byte rolling window.
GEAR_SHIFT = 2

_MAX_UTF8_CHAR_BYTES = 4
_NO_CUT = np.uint32(2**32 - 1)
# Penalise mid-word boundaries so that they rank after all boundaries between words.
_CUT_PENALTY_BY_BYTE = np.array(
    [0 if byte in WHITE_SPACE else 1 << 31 for byte in range(256)], np.uint32
)

_MIN_DOC_ID = -(2**63)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings. Chunks average ``max_chunk / 2`` bytes, or a period in periodic text."""

    max_chunk: int = 56
    min_bytes: int = 160

    def __post_init__(self):
        if self.max_chunk < _MAX_UTF8_CHAR_BYTES or self.min_bytes < 1:
            raise ValueError(
                "max_chunk must hold any character, and min_bytes must be positive"
            )

    @property
    def sure_bytes(self) -> int:
        """The passage length that guarantees a digest match regardless of the surrounding text."""
        return 32 // GEAR_SHIFT + 2 * self.max_chunk + self.min_bytes


def dedup_substrings(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return every row of ``docs`` with passages that occurred earlier removed from ``text``.

    Occurrences are ordered by ``doc_id``, nulls first, then by position in the text. A passage is
    removed from its first chunk boundary to its last if they are at least ``min_bytes`` apart, so a
    few words remain at either end. With the defaults, removal is guaranteed from 288 bytes (about
    50 words) and likely from 240. Boundaries fall between words where possible and never split a
    character. ``removed_spans`` holds the ``start`` and ``end`` of each passage as code point
    offsets into the original text, and ``removed_chars`` is their total length.
    ``has_repeats`` flags every row with a duplicated passage, including the first occurrence.

    A null text becomes empty. Texts shorter than ``min_bytes`` never change. Rows that share an id
    are not deduplicated against each other, so duplicate rows get the same result. Output columns
    overwrite input columns of the same name.
    """
    chunks = spooled(digest_chunks(docs, config), "chunks")
    sort_key = coalesce("doc_id", lit(_MIN_DOC_ID))
    owners = chunks.groupBy("digest").agg(
        F.min(sort_key).alias("owner"), count("*").alias("n")
    )
    owners = spooled(owners.filter("n > 1").drop("n"), "repeated-chunks")
    duplicate_chunks = lookup_join(chunks, owners.hint("shuffle_hash"), "digest")
    span_to_remove = when(
        (sort_key > col("owner")) | col("seen_in_text"), struct("start", "end")
    )
    spans = (
        duplicate_chunks.groupBy(struct("doc_id", "text_digest").alias("doc"))
        .agg(sort_array(collect_set(span_to_remove)).alias("spans"))
        .select("doc", _merged(col("spans")).alias("spans"))
    )
    return _remove_spans(docs, spooled(spans, "repeated-spans"))


def digest_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk with its document key, ``digest`` and the code point span hashed."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunked = [
            _chunk_text(text.encode(), config) for text in batch["text"].to_pylist()
        ]
        row_idx, _ = runs(np.array([len(digests) for digests, *_ in chunked]))
        names = ("digest", "start", "end", "seen_in_text")
        columns = zip(names, map(np.concatenate, zip(*chunked)))
        return {
            name: batch[name].take(row_idx) for name in ("doc_id", "text_digest")
        } | dict(columns)

    return map_batches(
        docs.select(document_id(), text_digest(), text_or_empty()),
        chunk_batch,
        "doc_id bigint, text_digest bigint, "
        "digest bigint, start int, end int, seen_in_text boolean",
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at each byte, by window doubling."""
    hashes, window_size = GEAR.take(data), 1
    while window_size * GEAR_SHIFT < 32:
        hashes[window_size:] += hashes[:-window_size] << window_size * GEAR_SHIFT
        window_size *= 2
    return hashes


def find_chunk_boundaries(text: bytes, max_chunk: int) -> np.ndarray:
    """Return the chunk boundaries of a UTF-8 text as byte offsets, including its start and end."""
    if len(text) <= max_chunk:
        return np.array([0, len(text)])
    data = np.frombuffer(text, np.uint8)
    ranks = gear_hashes(data[:-1]) >> 1 | _CUT_PENALTY_BY_BYTE.take(data[:-1])
    ranks[_is_continuation_byte(data[1:])] = _NO_CUT
    padding = np.zeros(max_chunk - 1, np.uint32)
    window_minima = np.concatenate(
        [padding, _sliding_extreme(np.minimum, ranks, max_chunk), padding]
    )
    # A rank is a window minimum if it equals the largest minimum of the windows that contain it.
    boundaries = (
        np.flatnonzero(ranks == _sliding_extreme(np.maximum, window_minima, max_chunk))
        + 1
    )
    return np.concatenate([[0], boundaries, [len(text)]])


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window_size`` values, by window doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _chunk_text(text: bytes, config: ChunkingConfig) -> Iterable[np.ndarray]:
    boundaries = find_chunk_boundaries(text, config.max_chunk)
    starts = boundaries[boundaries <= len(text) - config.min_bytes]
    ends = boundaries[boundaries.searchsorted(starts + config.min_bytes)]
    if len(ends) and ends[-1] < len(text):
        starts, ends = np.append(starts, starts[-1]), np.append(ends, len(text))
    digests = hash_spans(text, starts, ends).view(np.int64)
    _, first_idx, inverse = np.unique(digests, return_index=True, return_inverse=True)
    seen_in_text = ends[first_idx[inverse]] <= starts
    # Periodic text yields many chunks, so collapse each run of already seen chunks into one row.
    run_starts = np.flatnonzero(~(seen_in_text & np.roll(seen_in_text, 1)))
    digests, starts, seen_in_text = (
        digests[run_starts],
        starts[run_starts],
        seen_in_text[run_starts],
    )
    ends = np.maximum.reduceat(ends, run_starts)
    continuation_offsets = np.flatnonzero(
        _is_continuation_byte(np.frombuffer(text, np.uint8))
    )
    starts, ends = (
        offsets - continuation_offsets.searchsorted(offsets)
        for offsets in (starts, ends)
    )
    return digests, starts, ends, seen_in_text


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes that both starts and ends are ascending."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(docs: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    text = text_or_empty(passthrough_text_name(docs))
    spans = col("removed")
    docs_with_spans = (
        with_passthrough_columns(docs, document_key())
        .join(spans_by_doc.hint("shuffle_hash"), "doc", "left")
        .withColumn("removed", evaluate_once(coalesce("spans", array())))
    )
    retained_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], octet_length(text)),
        lambda start, end: substr(text, start + 1, end - start),
    )
    removed_chars = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return restore_columns(
        docs_with_spans,
        docs,
        text=array_join(retained_segments, ""),
        has_repeats=col("spans").isNotNull(),
        removed_chars=removed_chars,
        removed_spans=spans,
    )
