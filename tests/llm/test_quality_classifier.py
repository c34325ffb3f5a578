"""Tests for the label model on simulated votes and the quality scorer on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    query_corpus,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from threadtiers.llm import queries
from threadtiers.llm.quality_classifier import fit_quality_model, score_quality
from threadtiers.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    fit_em,
    compute_text_metrics,
)
from threadtiers.llm.words import Words


@pytest.fixture
def simulated():
    """Return the true accuracies, vote patterns and counts for five labellers that may abstain."""
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    voted_good = (rng.random((100_000, 1)) < 0.8) == (
        rng.random((100_000, 5)) < accuracies
    )
    votes = np.where(
        rng.random(voted_good.shape) < 0.3, ABSTAIN, np.where(voted_good, GOOD, BAD)
    )
    return accuracies, *np.unique(votes, axis=0, return_counts=True)


def test_em_recovers_accuracies_without_ground_truth(simulated):
    accuracies, patterns, counts = simulated
    model = fit_em(LABELLERS[:5], patterns, counts)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx([0.2, 0.8], abs=0.02)
    assert model.posteriors(np.array([[BAD, ABSTAIN, ABSTAIN, GOOD, GOOD]])) < 0.5
    with pytest.warns(UserWarning, match="not settled after 2"):
        fit_em(LABELLERS[:5], patterns, counts, max_iter=2)


def test_text_metrics_are_independent_of_batching():
    texts = ["a b", "a b a b a", "", "End.", generate_text(40, 1), generate_text(40, 1)]
    batch_metrics = compute_text_metrics(Words.of(pa.array(texts)))
    for n, text in enumerate(texts):
        single_metrics = compute_text_metrics(Words.of(pa.array([text])))
        assert {m: v[0] for m, v in single_metrics.items()} == {
            m: v[n] for m, v in batch_metrics.items()
        }


def test_scorer_agrees_with_human_labels(spark, medium_folder):
    labels = dict(query_corpus(medium_folder, "SELECT doc_id, quality FROM labels"))
    scored_rows = queries.quality_scores(spark, medium_folder).collect()
    bad, good = (
        [row.kept for row in scored_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_handles_edge_cases_and_conflicting_columns(spark):
    spam_records = [(n, "BUY!! NOW!! " * (5 + n)) for n in range(3)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + spam_records), "kept", "target"
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df))
    assert rows(scored_df.filter("score = 0"), "doc_id") == [
        (1001,),
        (1002,),
        (1003,),
        (None,),
    ]
    assert rows(scored_df.filter("doc_id IN (2, 1005)"), "kept") == [
        (False,),
        (True,),
        (True,),
    ]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_DOCUMENTS + spam_records
    )
    assert (
        rows(score_quality(docs_df.limit(0), fit_quality_model(docs_df.limit(0)))) == []
    )
