"""Tests for content-defined chunking and substring deduplication."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_records, rows
from threadtiers.llm.substring_dedup import (
    GEAR,
    GEAR_SHIFT,
    ChunkingConfig,
    find_chunk_boundaries,
    dedup_substrings,
    digest_chunks,
    gear_hashes,
)


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_text(40, 1).encode()
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << GEAR_SHIFT) + int(GEAR[byte])) % 2**32)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    def split_into_chunks(text):
        boundaries = find_chunk_boundaries(text.encode(), ChunkingConfig().max_chunk)
        return [
            text.encode()[start:end].decode()
            for start, end in zip(boundaries, boundaries[1:])
        ]

    text = generate_text(2_000, 2)
    before = split_into_chunks(text)
    after = split_into_chunks(text[:5_000] + "漢字 shifted " + text[5_000:])
    assert "".join(before) == text and len(set(map(len, before))) > 20
    assert len(set(before) - set(after)) <= 3


@given(st.text("ab é漢😀", max_size=200), st.integers(4, 40))
def test_chunks_respect_max_size_and_character_boundaries(text, max_chunk):
    boundaries = find_chunk_boundaries(text.encode(), max_chunk)
    assert np.diff(boundaries).max() <= max_chunk
    assert (
        "".join(
            text.encode()[start:end].decode()
            for start, end in zip(boundaries, boundaries[1:])
        )
        == text
    )


def test_detects_duplicates_of_guaranteed_length_in_any_context(spark):
    rng = random.Random(0)
    passages = [
        generate_text(80, n).encode("ascii", "ignore").decode() for n in range(1_000)
    ]
    passages += [rng.randbytes(200).hex() for _ in range(1_000)]
    texts = [
        rng.randbytes(n % 40).hex()
        + passage[: ChunkingConfig().sure_bytes]
        + generate_text(n % 30, 5_000 + n)
        for n, passage in enumerate(passages + passages[::-1])
    ]
    modified_df = dedup_substrings(make_documents_df(spark, enumerate(texts))).filter(
        "removed_chars > 0"
    )
    assert rows(modified_df, "doc_id") == [(n,) for n in range(2_000, 4_000)]


def test_removes_duplicate_passages_from_all_but_first_document(spark, no_broadcast):
    passages = [generate_text(51, n) for n in range(200)]
    texts = [
        f"{generate_text(5 + n % 40, 500 + n)} {passages[n % 200]} {generate_text(30, 999 + n)}"
        for n in range(400)
    ]
    results = sorted(
        dedup_substrings(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in results[:200]] == texts[:200]
    for row, original, passage in zip(results[200:], texts[200:], passages):
        ((start, end),) = row.removed_spans
        assert original[start:end] in texts[row.doc_id - 200]
        assert row.text == original[:start] + original[end:] and passage not in row.text
        assert row.removed_chars == end - start


def test_handles_exact_duplicates_internal_repeats_and_short_phrases(spark):
    text = generate_text(150, 1)
    phrase = generate_text(15, 2)
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(300))
    texts = [
        text,
        text,
        f"{phrase} {generate_text(60, 3)}",
        f"{phrase} {generate_text(60, 4)}",
    ]
    texts += [
        f"{generate_text(100, 5)} {generate_text(9, 6)} {generate_text(100, 5)}",
        cjk_text,
        f"前{cjk_text}後",
    ]
    results = sorted(
        dedup_substrings(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in results[:4]] == [text, "", *texts[2:4]]
    assert [row.has_repeats for row in results[:4]] == [True, True, False, False]
    assert results[4].text.startswith(f"{generate_text(100, 5)} {generate_text(9, 6)}")
    assert results[4].removed_chars > 450
    assert results[5].text == cjk_text and results[6].removed_chars > 250


def test_deduplicates_periodic_text_without_emitting_a_row_per_period(spark):
    docs_df = make_documents_df(
        spark, [(1, "the " * 5_000), (2, f"Before. {'the ' * 60}After.")]
    )
    assert digest_chunks(docs_df).count() < 100
    first, second = (
        text for _, text in rows(dedup_substrings(docs_df), "doc_id", "text")
    )
    assert 40 <= first.count("the") < 50
    assert (
        second.startswith("Before.")
        and second.endswith("After.")
        and second.count("the") < 15
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = dedup_substrings(
        with_conflicting_columns(docs_df, "removed_chars", "spans")
    )
    periodic_doc_id = EDGE_CASE_DOCUMENTS[-1][0]
    actual = rows(result_df, "doc_id", "text", "removed_chars", "spans")
    expected = [
        (i, text or "", 0, "extra")
        for i, text in EDGE_CASE_DOCUMENTS
        if i != periodic_doc_id
    ]
    assert [row for row in actual if row[0] != periodic_doc_id] == sort_records(
        expected
    )
    assert [
        160 <= len(row[1]) < 200 for row in actual if row[0] == periodic_doc_id
    ] == [True]
    assert rows(dedup_substrings(docs_df.limit(0))) == []
