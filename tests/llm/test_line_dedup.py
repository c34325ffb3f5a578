"""Test line deduplication against a brute-force pairwise comparison."""

import random
from functools import cache

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_NODES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_records, get_executed_plan, rows
from threadtiers.llm import line_dedup, queries
from threadtiers.llm.line_dedup import dedup_lines
from threadtiers.plans.lineage import spooled


@cache
def within(a, b, edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and edits):
        return max(len(a), len(b)) <= edits
    return any(
        within(x, y, edits - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_dedup(texts, max_edits, min_length, min_words=None):
    def is_duplicate(line, other):
        words = tuple(line.split()), tuple(other.split())
        if min_words and min(map(len, words)) >= min_words and within(*words, 1):
            return True
        meets_min_length = min(len(line), len(other)) >= min_length
        return line == other or (meets_min_length and within(line, other, max_edits))

    seen_lines = []
    for doc_id, text in enumerate(texts):
        output_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                output_lines.append(line)
            seen_lines += [line] if line.strip() else []
        yield doc_id, "\n".join(output_lines)


def add_typos(line, rng):
    """Apply up to three random single-character edits to the line."""
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, no_broadcast, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab é", k=length))
        for length in (*range(12), 20, 33, 64, 150)
    ]
    texts = [
        "\n".join(add_typos(rng.choice(base_lines), rng) for _ in range(6))
        for _ in range(70)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), max_edits, min_length=4
    )
    assert rows(result_df, "doc_id", "text") == list(
        brute_force_dedup(texts, max_edits, 4)
    )


def test_query_removes_lines_within_one_word_edit(spark, tmp_path):
    def apply_word_edits(words):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(words))
            new_words = rng.choices(vocabulary, k=rng.randrange(2))
            words = words[:pos] + new_words + words[pos + rng.randrange(2) :]
        return " ".join(words)

    rng = random.Random(0)
    vocabulary = ["or", "or", "or", "of", "ly", "é😀", "longer"]
    base_lines = [
        rng.choices(vocabulary, k=length) for length in (*range(5, 12), 20, 33, 64)
    ]
    texts = [
        "\n".join(apply_word_edits(rng.choice(base_lines)) for _ in range(6))
        for _ in range(70)
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(queries.deduplicated_lines(spark, str(tmp_path)), "doc_id", "text")
    assert (
        actual
        == list(brute_force_dedup(texts, 1, 16, 8))
        != list(brute_force_dedup(texts, 1, 16))
    )


def test_keeps_first_templated_and_long_lines_without_python_udfs(spark, monkeypatch):
    def check_plan_and_spool(df, purpose):
        assert not any(node in get_executed_plan(df) for node in PYTHON_NODES)
        return spooled(df, purpose)

    monkeypatch.setattr(line_dedup, "spooled", check_plan_and_spool)
    long_line = generate_text(30_000, 1)
    texts = [long_line, long_line[:77_777] + long_line[77_778:]]
    texts += [f"Entry {chr(0x4E00 + n)} of a list" for n in range(3_000)]
    result_df = check_plan_and_spool(
        dedup_lines(make_documents_df(spark, enumerate(texts))), "result"
    )
    assert rows(result_df.filter("text <> ''"), "doc_id") == [(0,), (2,)]
    assert (
        result_df.filter(
            "n_lines = 1 AND n_near_lines = 1 AND n_exact_lines = 0"
        ).count()
        == 3_000
    )


def test_long_single_character_runs_generate_few_variants(spark, monkeypatch):
    spooled_dfs = {}

    def spool_and_record(df, purpose):
        spooled_dfs[purpose] = spooled(df, purpose)
        return spooled_dfs[purpose]

    monkeypatch.setattr(line_dedup, "spooled", spool_and_record)
    separator_lines = ["-" * length for length in (40_000, 40_001, 40_003, 40_002)]
    result_df = dedup_lines(make_documents_df(spark, enumerate(separator_lines)))
    assert rows(result_df.filter("text <> ''"), "doc_id") == [(0,), (2,)]
    assert spooled_dfs["variants"].count() < 1_000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    null_id_text = EDGE_CASE_DOCUMENTS[3][1]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, f"Own.\n\n{null_id_text}\nOwn.\nOwl.")]
    )
    result_df = dedup_lines(with_conflicting_columns(docs_df, "n_lines", "firsts"))
    expected = [
        (i, text or "", "extra")
        for i, text in [*EDGE_CASE_DOCUMENTS, (1, "Own.\n\nOwl.")]
    ]
    assert rows(result_df, "doc_id", "text", "firsts") == sort_records(expected)
    assert rows(dedup_lines(docs_df.limit(0))) == []
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(docs_df, max_edits=3, min_length=5)
