"""Test the latent space against a dense SVD, and leak detection on synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sort_records, rows
from threadtiers.llm import decontamination, latent_space
from threadtiers.llm.decontamination import (
    RetrievalConfig,
    find_leaks,
    flag_contamination,
)
from threadtiers.llm.latent_space import SvdConfig, compute_idf, randomised_svd
from threadtiers.llm.leak_checks import BenchmarkItem, LeakRule
from threadtiers.llm.passages import Passages
from threadtiers.plans.bounded import create_local_dataframe

SMALL_RETRIEVAL_CONFIG = RetrievalConfig(
    decomposition=SvdConfig(n_terms=4_096, rank=48)
)


def make_benchmark_df(spark, records):
    return create_local_dataframe(
        spark, records, "item_id bigint, text string, answer string"
    )


def common_length(a, b):
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
        prev_row = row
    return prev_row[-1]


def paraphrase(words, edit_fraction, seed):
    """Replace a random fraction of the words with zero to two generated words each."""
    rng = random.Random(seed)
    fillers = iter(generate_words(2 * len(words), -seed - 10**6))
    edit_indices = set(rng.sample(range(len(words)), int(edit_fraction * len(words))))
    replacements = (
        (
            [next(fillers) for _ in range(rng.randrange(3))]
            if i in edit_indices
            else [word]
        )
        for i, word in enumerate(words)
    )
    return [word for replacement in replacements for word in replacement]


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_reference(a, b):
    assert BenchmarkItem(a, []).common_length(b) == common_length(a, b)


def test_leak_detection_uses_word_order_proximity_and_answer():
    words, rule = list(range(20)), LeakRule()
    item = BenchmarkItem(words, [77, 78])
    partial_match = [word if word % 5 < 3 else -1 for word in words]
    assert item.leak_in([-1, *words[:8], -1, *words[12:]], rule) == (0.8, False)
    assert item.leak_in([*partial_match, 77, 78], rule) == (0.6, True)
    scattered = [token for word in words for token in (word, -1, -1)]
    assert [
        item.leak_in(region, rule) for region in (partial_match, words[::-1], scattered)
    ] == [None] * 3


def test_flags_long_excerpt_unless_repetitive():
    words, rule = list(range(100)), LeakRule()
    assert BenchmarkItem(words, []).leak_in([-1, *words[30:50], -1], rule) == (
        0.2,
        False,
    )
    assert (
        BenchmarkItem(words, []).leak_in([-1, *words[30:49], -1, *words[60:70]], rule)
        is None
    )
    repetitive_words = [0, 1] * 15
    assert (
        BenchmarkItem(words + repetitive_words, []).leak_in(repetitive_words, rule)
        is None
    )


def test_retrieves_excerpts_at_any_offset_in_long_items(spark):
    items = [generate_words(120 * (1 + n % 2), 20_000 + n) for n in range(100)]
    texts = [generate_words(150, n) for n in range(300)]
    for n, item in enumerate(items):
        # Excerpts from the longer items span the boundary between their two sections.
        texts[n][n:n] = item[90 + n % 20 : 130 + n % 20] if n % 2 else item[n : n + 20]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(
            spark, [(n, " ".join(words), None) for n, words in enumerate(items)]
        ),
    )
    actual = set(rows(leaks_df, "doc.doc_id", "item_id"))
    assert actual <= {(n, n) for n in range(100)} and len(actual) >= 95


def test_detects_minimum_length_excerpt_across_section_boundary(spark):
    items = [generate_words(240, 30_000 + n) for n in range(57)]
    texts = [generate_words(150, n) for n in range(200)]
    for n, item in enumerate(items):
        # Cover every 20-word window spanning the boundary. Excerpts 38 onward are one word short.
        start = 101 + n % 19
        texts[n][n:n] = ["before", *item[start : start + 20 - (n >= 38)], "after"]
    item_texts = [
        (" = " if 19 <= n < 38 else " ").join(words) for n, words in enumerate(items)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(
            spark, [(n, text, None) for n, text in enumerate(item_texts)]
        ),
    )
    assert rows(leaks_df, "doc.doc_id", "item_id") == [(n, n) for n in range(38)]


def test_distributed_svd_matches_dense_svd(spark):
    topics = [generate_words(12, topic) for topic in range(6)]
    texts = [
        " ".join(random.Random(n).choices(topics[n % 6], k=20 + n)) for n in range(60)
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("weight", lit(1.0))
    terms = Passages.of(pa.array(texts), 256).terms()
    counts = np.array([np.bincount(row, minlength=257) for row in terms])

    idf = compute_idf(docs_df, 256)
    expected = np.log((len(counts) + 2) / ((counts > 0).sum(axis=0) + 1))
    assert idf[:-1] == pytest.approx(expected[:-1], rel=1e-5)
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    _, exact_values, exact_axes = np.linalg.svd(matrix)
    singular_values, axes = randomised_svd(docs_df, idf, SvdConfig(n_terms=256, rank=6))
    assert singular_values == pytest.approx(exact_values[:6], rel=0.01)
    assert np.linalg.svd(exact_axes[:6] @ axes)[1] == pytest.approx(
        np.ones(6), abs=0.01
    )


def test_retrieval_has_high_recall_against_brute_force(spark):
    items = [generate_words(12 + n % 50, 10_000 + n) for n in range(150)]
    texts = [generate_words(150, n) for n in range(400)]
    for n in range(150):
        texts[n][n % 90 : n % 90] = paraphrase(items[n], n % 4 / 12, n)
    leaks_df = find_leaks(
        make_documents_df(
            spark, [(n, ", ".join(words).upper()) for n, words in enumerate(texts)]
        ),
        make_benchmark_df(
            spark, [(n, " ".join(words), "absent") for n, words in enumerate(items)]
        ),
        "answer",
    )
    benchmark_items = [BenchmarkItem(words, []) for words in items]
    all_pairs = ((n, i) for n in range(400) for i in range(150))
    expected = {
        (n, i) for n, i in all_pairs if benchmark_items[i].leak_in(texts[n], LeakRule())
    }
    actual = set(rows(leaks_df, "doc.doc_id", "item_id"))
    assert actual <= expected <= {(n, n) for n in range(150)}
    assert len(actual) >= 0.98 * len(expected) > 140


def test_matches_answers_and_long_item_sections_across_blocks(spark):
    question = generate_words(40, 1)
    long_item = generate_words(380, 2)
    partial_match = " ".join(
        word if n % 5 < 3 else "other" for n, word in enumerate(question)
    )
    texts = [f"{partial_match} It is forty-two.", f"{partial_match} Who knows."]
    texts += [" ".join(long_item[120:260]), "Tiny odd item"]
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_text(90, 50 + n)} {text}") for n, text in enumerate(texts)],
    )
    items = [(1, " ".join(question), "forty two"), (2, " ".join(long_item), None)]
    items += [(3, "tiny odd item?", "")]
    config = RetrievalConfig(
        block_chars=1_500, decomposition=SMALL_RETRIEVAL_CONFIG.decomposition
    )
    result_df = flag_contamination(
        docs_df, make_benchmark_df(spark, items), "answer", config
    )
    assert rows(result_df, "doc_id", "item_id") == [(0, 1), (1, None), (2, 2), (3, 3)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked = [EDGE_CASE_DOCUMENTS[n][1] for n in (3, 5, 10)]
    items = [
        (5, leaked[0]),
        (4, leaked[0]),
        *[(6, leaked[1])] * 2,
        (None, leaked[2][-300:]),
    ]
    items = make_benchmark_df(
        spark, [(*item, None) for item in [*items, (7, None), (8, ""), (9, " ?! ")]]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "item_id", "leak"
    )
    flags_by_text = dict(zip(leaked, [(True, 2, 4), (True, 1, 6), (True, 1, None)]))
    expected = [
        (i, *flags_by_text.get(text, (False, 0, None)), "extra")
        for i, text in EDGE_CASE_DOCUMENTS
    ]
    result_df = flag_contamination(docs_df, items, retrieval=SMALL_RETRIEVAL_CONFIG)
    assert rows(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "leak"
    ) == sort_records(expected)

    punctuation_only_df = items.filter("item_id = 9")
    assert (
        rows(
            flag_contamination(
                docs_df.limit(0), punctuation_only_df, retrieval=SMALL_RETRIEVAL_CONFIG
            )
        )
        == []
    )
    unflagged_df = flag_contamination(docs_df, items.limit(0))
    assert rows(unflagged_df, "contaminated") == [(False,)] * len(expected)


def test_single_pass_svd_matches_dense_svd_for_low_rank_matrix(spark):
    texts = [" ".join(generate_words(25, n % 5 % 4)) for n in range(60)]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("weight", lit(1.0))
    idf = compute_idf(docs_df, 256)
    config = SvdConfig(n_terms=256, rank=4)
    terms = Passages.of(pa.array(texts), 256).terms()
    matrix = np.array([np.bincount(row, minlength=257) for row in terms]) * idf
    _, exact_values, exact_axes = np.linalg.svd(latent_space.normalise_rows(matrix))
    singular_values, axes = latent_space.single_pass_svd(
        docs_df, idf, exact_axes[:1].T, config
    )
    assert singular_values == pytest.approx(exact_values[:4], rel=0.001)
    assert np.linalg.svd(exact_axes[:4] @ axes)[1] == pytest.approx(
        np.ones(4), abs=0.001
    )


@pytest.fixture
def fitted_terms(monkeypatch):
    """Record the terms with nonzero loadings in each benchmark index's latent space."""
    term_sets = []
    index_cls = decontamination.BenchmarkIndex

    def index_spy(items, idf, axes, min_run):
        term_sets.append(set(np.flatnonzero(axes.any(axis=1))))
        return index_cls(items, idf, axes, min_run)

    monkeypatch.setattr(decontamination, "BenchmarkIndex", index_spy)
    return term_sets


def extract_terms(texts):
    n_terms = SvdConfig().n_terms
    return set(Passages.of(pa.array(texts), n_terms).strips.ravel()) - {n_terms}


def test_latent_space_is_fitted_on_all_documents(spark, fitted_terms):
    texts = [generate_text(30, 1), *(f"the word{n}" for n in range(3_000))]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, texts[0], None)])
    assert rows(find_leaks(docs_df, benchmark_df), "doc.doc_id", "item_id") == [(0, 1)]
    assert fitted_terms == [extract_terms(texts)]


def test_drop_contaminated_fits_each_block_on_full_corpus(spark, fitted_terms):
    texts = [
        *(generate_text(30, n) for n in range(8)),
        *(f"the word{n}" for n in range(3_000)),
    ]
    benchmark_df = make_benchmark_df(spark, [(n, texts[n], None) for n in range(8)])
    docs_df = make_documents_df(spark, enumerate(texts))
    config = RetrievalConfig(block_chars=1_000)
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, retrieval=config
    )
    assert rows(clean_df, "doc_id") == [(n,) for n in range(8, 3_008)]
    assert fitted_terms == [extract_terms(texts)] * 2
