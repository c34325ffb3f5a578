"""Tests for deobfuscation and toxicity scoring. Insults and obfuscations are synthetic data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    query_corpus,
    make_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sort_records, rows
from threadtiers.llm import queries
from threadtiers.llm.character_model import fit_character_model, encode_ngrams
from threadtiers.llm.deobfuscation import Decoder, build_lattice, deobfuscate_texts
from threadtiers.llm.toxicity import fit_toxicity_model, score_toxicity
from threadtiers.plans.bounded import create_local_dataframe

INSULTS = ("idiot", "stupid", "worthless", "loser")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d,": "stupid,",
    "W0RTHL3SS": "worthless",
    "1053r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid.",
    "l-0-s-3-r": "loser",
    "stuuuupiiid": "stupid",
    "worthlesssss!!!": "worthless!!!",
    "st*pid": "stupid",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "s - t - u - p - i - d": "stupid",
    "i..d..i..o..t": "idiot",
    "l/o/s/e/r": "loser",
    "wort.hless": "worthless",
    "st|_|pid": "stupid",
    "w()rt|-|less": "worthless",
    "l\N{CYRILLIC SMALL LETTER O}s\N{CYRILLIC SMALL LETTER IE}r": "loser",
}


def make_text_with_insults(insults, seed):
    words = generate_words(120, seed)
    for n, insult in enumerate(insults):
        words[30 * n + 9 : 30 * n + 10] = ["the", insult, "and"]
    return " ".join(words)


def make_labels_df(spark, records):
    return create_local_dataframe(spark, records, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        make_text_with_insults(rng.choices(INSULTS, k=3 * (n % 4 == 0)), n)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )


def test_language_model_probabilities_sum_to_one_per_context(model):
    assert np.exp(-model.characters.costs).reshape(-1, 32).sum(axis=1) == pytest.approx(
        1, 1e-4
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "the bace! of 1984, (it is) $15 - a | b",
        "dimo-nupa",
        make_text_with_insults([], 999),
        "",
    ]
    plain_texts += ["сор и роса", "bace() and/or the.ke"]
    restored_df = deobfuscate_texts(
        make_documents_df(spark, enumerate([*OBFUSCATIONS, *plain_texts])),
        model.characters,
    )
    assert [text for _, text in rows(restored_df)] == [
        *OBFUSCATIONS.values(),
        *plain_texts,
    ]


def test_restores_words_with_repeated_non_ascii_letters(spark):
    # Synthetic insults, obfuscated by repeating letters.
    elongated_words = {
        "rééééeuxment": "réeuxment",
        "BLÖÖÖÖDIG": "blödig",
        "toññño!": "toño!",
    }
    texts = [make_text_with_insults(elongated_words.values(), n) for n in range(50)]
    character_model = fit_character_model(make_documents_df(spark, enumerate(texts)))
    restored_df = deobfuscate_texts(
        make_documents_df(spark, enumerate(["", "😀 漢字", *elongated_words])),
        character_model,
    )
    assert [text for _, text in rows(restored_df)] == [
        "",
        "😀 漢字",
        *elongated_words.values(),
    ]


@pytest.mark.parametrize(
    "token", ["1d10t", "b a c 3", "g*uu!", "l1l1ss", "l()s.3r", "t..o..a"]
)
def test_viterbi_finds_minimum_cost_path(model, token):
    path_costs = {"": 0.0}
    for candidates in build_lattice(token):
        extended_paths = [
            (text + letter, cost + step_cost)
            for text, cost in path_costs.items()
            for letter, _, step_cost in candidates
        ]
        path_costs = dict(sorted(extended_paths, key=lambda path: -path[1]))
    ngram_costs = model.characters.costs
    total_costs = {
        text: cost + ngram_costs[encode_ngrams(pa.array([text]))].sum()
        for text, cost in path_costs.items()
    }
    decoded = Decoder(model.characters).decode(token)
    assert total_costs[f"{decoded} "] == pytest.approx(min(total_costs.values()))


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    pairs = list(zip(OBFUSCATIONS, reversed(OBFUSCATIONS)))
    cases = [(pair, [OBFUSCATIONS[word] for word in pair], []) for pair in pairs]
    texts = [
        make_text_with_insults(insults, 500 + n)
        for n, variants in enumerate(cases)
        for insults in variants
    ]
    scores = [
        s
        for _, s in rows(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        )
    ]
    assert scores[0::3] == scores[1::3]
    assert min(scores[0::3]) >= 0.7 and max(scores[2::3]) < 0.1


def test_detects_toxic_paragraph_in_long_document(spark, model):
    clean_words = generate_words(20_000, 700)
    paragraph = make_text_with_insults(INSULTS[:3], 701)
    texts = [
        " ".join([*clean_words[:offset], paragraph, *clean_words[offset:]])
        for offset in (0, 9_970, 20_000)
    ]
    docs_df = make_documents_df(spark, enumerate([*texts, " ".join(clean_words)]))
    *toxic_scores, clean_score = (
        score for _, score in rows(score_toxicity(docs_df, model))
    )
    assert min(toxic_scores) >= 0.7 and clean_score < 0.1


def test_held_out_f1_score_exceeds_threshold(spark, medium_folder):
    labels = dict(query_corpus(medium_folder, "SELECT doc_id, toxic FROM labels"))
    scored_rows = queries.toxicity_scores(spark, medium_folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.85


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "target"
    )
    scores = rows(score_toxicity(docs_df, model))
    assert [(i,) for i, score in scores if score < 0.1] == sort_records(
        (i,) for i, _ in EDGE_CASE_DOCUMENTS
    )

    untrained_model = fit_toxicity_model(docs_df.limit(0), make_labels_df(spark, []))
    assert {score for _, score in rows(score_toxicity(docs_df, untrained_model))} == {
        0.5
    }
    single_class_model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(1001, 0), (1009, 0)])
    )
    assert {
        score for _, score in rows(score_toxicity(docs_df, single_class_model))
    } == {0.25}
    assert rows(score_toxicity(docs_df.limit(0), model)) == []
