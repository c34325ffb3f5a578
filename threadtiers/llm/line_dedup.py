"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within k edits if and only if they share a *variant*: a string with k gaps that either
line reduces to by deleting at most one character per gap. Variant hashes are the join keys. Lines
sharing a variant are all within k edits of each other, so each is verified only against the
earliest. This avoids generating all pairs for a frequent variant.

A line of n characters has O(n^k) variants, almost all unmatched, so the neighbourhood is expanded
in stages. Each gap starts as a wide window, and the key hashes the text outside the windows, which
is common to all variants with gaps inside them. Only keys shared by at least two lines are refined,
until each window is a single position and each key identifies a variant. This pruning never drops
a matching variant.

Running the same join over words instead of characters finds lines that differ by one word.

Only built-in functions are used. Exact duplicates are removed first, by a partial aggregation.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from threadtiers.llm.corpus import (
    WORD_PATTERN,
    passthrough_text_name,
    with_passthrough_columns,
    document_key,
    evaluate_once,
    restore_columns,
    text_or_empty,
)
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import lookup_join


class _Gap(NamedTuple):
    """A deletion of ``cut`` units between positions ``low`` and ``high`` of a variant."""

    low: Column
    high: Column
    cut: Column


class _EditUnit(NamedTuple):
    """A unit of edit distance, with functions to split, measure and slice a line in that unit.

    ``within`` checks whether two spans between the same gaps are within the edit limit.
    """

    name: str
    split: Callable[[Column], Column]
    size: Callable[[Column | str], Column]
    slice: Callable[[Column | str, Column, Column], Column]
    within: Callable[[Column, Column, int], Column]


_CHARACTERS = _EditUnit(
    "characters",
    lambda line: line,
    length,
    substr,
    lambda a, b, max_edits: levenshtein(a, b, max_edits) >= 0,
)
_WORDS = _EditUnit(
    "words",
    lambda line: F.split(line, "(?<=[^ \t])[ \t]"),
    F.size,
    F.slice,
    lambda a, b, max_edits: greatest(F.size(a), F.size(b)) <= max_edits,
)


class _EditBound(NamedTuple):
    unit: _EditUnit
    max_edits: int
    min_length: int


def dedup_lines(
    docs_df: DataFrame,
    max_edits: int = 1,
    min_length: int = 16,
    min_words: int | None = None,
) -> DataFrame:
    """Return every row of ``docs_df`` with duplicate lines removed from its ``text``.

    Lines are ordered by ``doc_id`` (nulls first), then by line number. A line is removed if any
    earlier line, retained or not, is identical, or is within ``max_edits`` character edits and both
    have at least ``min_length`` characters. In shorter lines, one edit is a meaningful difference.
    If ``min_words`` is set, a line is also removed if both have at least that many words and differ
    by one word insertion, deletion or substitution. Words are separated by one space or tab; any
    extra ones belong to the next word. ``n_lines``, ``n_exact_lines`` and ``n_near_lines`` count
    all lines, exact duplicates and near duplicates respectively.

    Lines without words are always retained. A text that is null or loses all lines becomes empty.
    Rows with the same id and text get the same result; texts sharing an id are ordered by hash.
    Output columns overwrite input columns of the same name.
    """
    if not 0 <= 2 * max_edits <= min_length:
        raise ValueError("max_edits must lie between 0 and half of min_length")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    bounds = [_EditBound(_CHARACTERS, max_edits, min_length)] if max_edits else []
    bounds += [_EditBound(_WORDS, 1, min_words)] if min_words else []
    distinct_df = spooled(_first_occurrences(docs_df, bounds), "lines")
    flags_df = distinct_df.select("place.doc", col("place.line_no").alias("first"))
    flags_df = flags_df.withColumn("near", lit(None).cast("int"))
    for unit, edit_limit, min_units in bounds:
        eligible_df = distinct_df.select("place", f"{unit.name}.*").filter(
            col("length") >= min_units
        )
        near_dups_df = _find_near_duplicates(docs_df, eligible_df, unit, edit_limit)
        near_dups_df = near_dups_df.select(
            "place.doc", col("place.line_no").alias("near")
        )
        flags_df = flags_df.unionByName(near_dups_df, allowMissingColumns=True)
    doc_flags_df = flags_df.groupBy("doc").agg(
        collect_list("first").alias("firsts"), collect_set("near").alias("nears")
    )
    return _remove_duplicate_lines(docs_df, spooled(doc_flags_df, "kept-lines"))


def _first_occurrences(docs_df: DataFrame, bounds: Sequence[_EditBound]) -> DataFrame:
    """Return each distinct line's first ``place``, plus ``length`` and initial ``keys`` by unit."""
    lines_df = docs_df.select(
        document_key(), posexplode(_lines()).alias("line_no", "text")
    )
    lines_df = lines_df.filter(col("text").rlike(WORD_PATTERN))
    for unit, max_edits, _ in bounds:
        keys = array(*(_key(gaps, unit) for gaps in _initial_gaps(max_edits)))
        lines_df = (
            lines_df.withColumn("line", unit.split(col("text")))
            .withColumn("length", unit.size("line"))
            .withColumn(unit.name, struct("length", keys.alias("keys")))
        )
    position = struct("doc", "line_no").alias("place")
    line_metadata = struct(position, *(bound.unit.name for bound in bounds))
    # Use two hashes, since a single 64-bit hash would have collisions across a trillion lines.
    digest = [xxhash64(lit(salt), "text").alias(f"digest_{salt}") for salt in range(2)]
    return (
        lines_df.select(*digest, line_metadata.alias("line"))
        .groupBy("digest_0", "digest_1")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )


def _find_near_duplicates(
    docs_df: DataFrame, distinct_df: DataFrame, unit: _EditUnit, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line."""
    initial_gaps = array(*map(_gaps_to_array, _initial_gaps(max_edits)))
    keyed_df = distinct_df.select(
        "place", "length", posexplode("keys").alias("choice", "key")
    )
    candidates_df = _filter_shared_keys(keyed_df).select(
        "place", initial_gaps[col("choice")].alias("gaps")
    )
    candidates_df = candidates_df.groupBy("place").agg(
        collect_list("gaps").alias("choices")
    )
    candidates_df = spooled(_attach_lines(candidates_df, docs_df), "suspect-lines")
    candidates_df = candidates_df.withColumn("line", unit.split(col("line")))
    lines_df = candidates_df.select("place", "line")

    coarse_df = candidates_df.select("place", "line", explode("choices").alias("gaps"))
    refined_df = spooled(
        _refine_windows(coarse_df, unit, max_edits, lambda width: ceil(sqrt(width))),
        "windows",
    )
    refined_df = _filter_shared_keys(refined_df, once_per_group=max_edits == 1).join(
        lines_df, "place"
    )
    variants_df = spooled(
        _refine_windows(refined_df, unit, max_edits, lambda _: lit(1)), "variants"
    )

    earliest_df = variants_df.groupBy("key").agg(F.min("place").alias("earlier"))
    pairs_df = lookup_join(variants_df, earliest_df, "key").filter(
        col("earlier") < col("place")
    )
    pairs_df = pairs_df.groupBy("place", "earlier").agg(F.min("gaps").alias("gaps"))
    pairs_df = spooled(pairs_df.join(lines_df, "place"), "line-pairs")
    pairs_df = lookup_join(
        pairs_df, lines_df.toDF("earlier", "earlier_line"), "earlier"
    )
    return pairs_df.filter(_within_edit_distance(unit, max_edits)).select("place")


def _within_edit_distance(unit: _EditUnit, max_edits: int) -> Column:
    """Verify that ``line`` and ``earlier_line``, which share a key, are within ``max_edits``.

    ``levenshtein`` takes quadratic time even with a threshold, so it is applied only to the span
    between the outermost ``gaps``. The prefix and suffix are compared for equality.
    """
    gaps = col("gaps")
    prefix_len = gaps[0]["low"]
    n_deleted = sum(gaps[edit]["cut"] for edit in range(max_edits))
    suffix_len = unit.size("line") - n_deleted - gaps[max_edits - 1]["high"]
    (affixes, middle), (earlier_affixes, earlier_middle) = (
        (
            array(
                unit.slice(line, lit(1), prefix_len),
                unit.slice(
                    line, greatest(unit.size(line) - suffix_len, lit(0)) + 1, suffix_len
                ),
            ),
            unit.slice(
                line,
                prefix_len + 1,
                greatest(unit.size(line) - prefix_len - suffix_len, lit(0)),
            ),
        )
        for line in ("line", "earlier_line")
    )
    affixes_match = (affixes == earlier_affixes) & (
        unit.size("earlier_line") >= prefix_len + suffix_len
    )
    return affixes_match & unit.within(middle, earlier_middle, max_edits)


def _filter_shared_keys(keyed_df: DataFrame, once_per_group: bool = False) -> DataFrame:
    """Return the rows whose ``key`` is shared with another line.

    Lines one edit apart share a variant in every window whose key they share, which is every window
    in a run of a repeated character. To avoid quadratic work on such lines, ``once_per_group``
    keeps only one of the keys shared by the same set of lines with the same deletions.
    """
    line_id = xxhash64("place")
    group_hash = bit_xor(xxhash64("place", "gaps.cut")) if once_per_group else lit(0)
    key_stats_df = keyed_df.groupBy("key").agg(
        (F.min(line_id) < F.max(line_id)).alias("several"), group_hash.alias("group")
    )
    shared_df = key_stats_df.filter("several")
    if once_per_group:
        shared_df = shared_df.groupBy("group").agg(F.min("key").alias("key"))
    return lookup_join(
        keyed_df, spooled(shared_df.select("key"), "shared-keys"), "key", "left_semi"
    )


def _attach_lines(positions_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text at each ``place``."""
    lookup_df = positions_df.groupBy("place.doc").agg(
        collect_list(struct("*")).alias("wanted")
    )
    texts_df = docs_df.select(document_key(), text_or_empty())
    return (
        texts_df.join(spooled(lookup_df, "wanted-lines").hint("shuffle_hash"), "doc")
        .select("wanted", evaluate_once(_lines()).alias("lines"))
        .select("lines", inline("wanted"))
        .select(*positions_df.columns, col("lines")[col("place.line_no")].alias("line"))
        .dropDuplicates(["place"])
    )


def _refine_windows(
    rows: DataFrame,
    unit: _EditUnit,
    max_edits: int,
    width_fn: Callable[[Column], Column],
) -> DataFrame:
    """Subdivide the windows in ``gaps`` and compute a key for each ordered combination."""
    rows = rows.withColumn("length", unit.size("line"))
    gaps = []
    for edit in range(max_edits):
        gap = _Gap(*(col("gaps")[edit][name] for name in _Gap._fields))
        width = width_fn(gap.high - gap.low + 1).cast("int")
        rows = rows.withColumn(
            f"low_{edit}", explode(sequence(gap.low, gap.high, width))
        )
        low = col(f"low_{edit}")
        if gaps:
            rows = rows.filter(gaps[-1].low <= low)
        gaps.append(_Gap(low, least(low + width - 1, gap.high), gap.cut))
    return rows.select(
        "place", _gaps_to_array(gaps).alias("gaps"), _key(gaps, unit).alias("key")
    )


def _initial_gaps(max_edits: int) -> list[list[_Gap]]:
    """List all assignments of gaps to ``max_edits + 1`` equal windows. One always has no gap."""
    n_windows = max_edits + 1

    def window_start(window: int, deletions: Sequence[int]) -> Column:
        return (
            (col("length") - sum(deletions) + 1).cast("bigint") * window / n_windows
        ).cast("int")

    return [
        [
            _Gap(
                window_start(window, deletions),
                window_start(window + 1, deletions) - 1,
                lit(n_deleted),
            )
            for window, n_deleted in zip(gap_windows, deletions)
        ]
        for deletions in product((0, 1), repeat=max_edits)
        for gap_windows in combinations_with_replacement(range(n_windows), max_edits)
    ]


def _key(gaps: Sequence[_Gap], unit: _EditUnit) -> Column:
    """Build a join key by hashing the window bounds and the parts of ``line`` outside them."""
    parts, start, n_deleted = [], lit(0), lit(0)
    for gap in gaps:
        parts += [
            unit.slice("line", start + n_deleted + 1, gap.low - start),
            gap.low,
            gap.high,
        ]
        start, n_deleted = gap.high, n_deleted + gap.cut
    return xxhash64(*parts, unit.slice("line", start + n_deleted + 1, col("length")))


def _gaps_to_array(gaps: Sequence[_Gap]) -> Column:
    return array(
        *(
            struct(*(column.alias(name) for name, column in gap._asdict().items()))
            for gap in gaps
        )
    )


def _remove_duplicate_lines(docs_df: DataFrame, doc_flags_df: DataFrame) -> DataFrame:
    """Keep only lines that have no words or are listed in ``firsts`` but not in ``nears``."""
    lines = col("lines")
    first_indices, near_dup_indices = (
        coalesce(name, array()) for name in ("firsts", "nears")
    )
    no_word_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )
    joined_df = (
        with_passthrough_columns(docs_df, document_key())
        .join(doc_flags_df.hint("shuffle_hash"), "doc", "left")
        .withColumn("lines", evaluate_once(_lines(passthrough_text_name(docs_df))))
        .withColumn(
            "kept",
            evaluate_once(
                sort_array(
                    concat(
                        array_except(first_indices, near_dup_indices), no_word_indices
                    )
                )
            ),
        )
    )
    output_columns = {
        "text": array_join(transform("kept", lambda i: lines[i]), "\n"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_exact_lines": (
            F.size(lines) - F.size("kept") - F.size(near_dup_indices)
        ).cast("bigint"),
        "n_near_lines": F.size(near_dup_indices).cast("bigint"),
    }
    return restore_columns(joined_df, docs_df, **output_columns)


def _lines(text: str = "text") -> Column:
    return F.split(text_or_empty(text), "\n")
