"""Test the supervised models for held-out accuracy and absence of label leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import answer, make_postings_df, question, rows, fetch_sql_rows
from threadtiers.prediction.accepted_answer import predict_accepted_answer
from threadtiers.prediction.high_score import predict_high_score
from threadtiers.queries import learning
from threadtiers.queries.learning_sql import ANSWER_CANDIDATES, THREAD_FEATURES
from threadtiers.sources.catalog import Catalog


def test_high_score_model_beats_baseline_without_label_leakage(spark, odd_folder):
    actual = rows(learning.predict_high_score(spark, odd_folder))
    assert [row[:4] for row in actual] == fetch_sql_rows(odd_folder, THREAD_FEATURES)
    assert all(row[4] == (row[0] % 5 == 0) for row in actual)
    _, _, _, scores, held_out, predictions = map(np.array, zip(*actual))
    target = np.log1p(scores)
    rmse = np.sqrt(np.mean((predictions - target)[held_out] ** 2))
    assert rmse <= 0.8 * np.sqrt(
        np.mean((target[held_out] - target[~held_out].mean()) ** 2)
    )

    perturbed_score = expr("if(posting_type = 2 AND parent_id % 5 = 0, 777, score)")
    rerun_df = predict_high_score(
        Catalog(spark, odd_folder).postings().withColumn("score", perturbed_score)
    )
    assert [row[-1] for row in rows(rerun_df)] == pytest.approx(
        predictions.tolist(), abs=1e-9
    )


def test_only_tags_seen_in_training_affect_prediction(spark):
    tags = {n: "rich" if n % 2 else "poor" for n in range(1, 1_000)} | {0: "unseen"}
    records = [question(n, tag) for n, tag in tags.items()]
    records += [
        answer(-n - 1, n, 100 if tag == "rich" else 0) for n, tag in tags.items()
    ]
    predictions = dict(
        rows(predict_high_score(make_postings_df(spark, records)), "id", "prediction")
    )
    assert [predictions[n] for n in (10, 0, 5)] == pytest.approx(
        [0, 2.3, 4.6], abs=0.15
    )


def test_accepted_answer_model_beats_baseline_without_label_leakage(
    spark, odd_folder, no_broadcast
):
    actual = sorted(learning.predict_accepted_answer(spark, odd_folder).collect())
    assert [row[:5] for row in actual] == fetch_sql_rows(odd_folder, ANSWER_CANDIDATES)
    candidate_counts = Counter(row.question_id for row in actual)
    probability_sums = Counter()
    for row in actual:
        probability_sums[row.question_id] += row.probability
    assert (
        np.allclose(list(probability_sums.values()), 1)
        and min(row.probability for row in actual) >= 0
    )
    held_out_accepted = [row for row in actual if row.held_out and row.is_accepted]
    log_loss = -np.log([row.probability for row in held_out_accepted]).mean()
    assert (
        log_loss
        <= 0.9
        * np.log(
            [candidate_counts[row.question_id] for row in held_out_accepted]
        ).mean()
    )

    masked_label = expr("if(id % 5 = 0, NULL, accepted_answer_id)")
    postings_df = (
        Catalog(spark, odd_folder)
        .postings()
        .withColumn("accepted_answer_id", masked_label)
    )
    rerun_probabilities = [
        row[-1] for row in rows(predict_accepted_answer(postings_df))
    ]
    assert np.allclose(
        rerun_probabilities, [row.probability for row in actual], rtol=0, atol=1e-9
    )


def test_predictions_are_neutral_without_training_data(spark):
    postings_df = make_postings_df(
        spark, [question(5, accepted=1), answer(1, 5, 9), answer(2, 5, -9)]
    )
    assert rows(predict_accepted_answer(postings_df), "probability") == [(0.5,), (0.5,)]
    assert rows(predict_high_score(postings_df)) == [(5, 0, 2, 9, True, 0.0)]
