"""Predict which answer to a question is accepted.

The model is a conditional logit: each answer has a utility that grows with its score, and its
probability is the softmax of the utilities in its thread. Under that model, the probability of
choosing one answer over another is logistic in their utility difference. The model is therefore
fitted by logistic regression on a histogram of (accepted score, non-accepted score). There is one
row per non-accepted answer before aggregation, but the histogram does not grow with thread count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, log1p, when

from threadtiers.functions.scalars import clip_lower
from threadtiers.operators.scoring import deduplicate_answers
from threadtiers.operators.threads import answers, questions
from threadtiers.plans.lineage import checkpoint_reliably, spooled
from threadtiers.plans.skew import HotKeyDetector, lookup_join
from threadtiers.prediction.holdout import is_held_out

# This penalty also bounds the coefficients, so exp(utility) cannot overflow for any 32-bit score.
_L2_PENALTY = 0.002


def _score_features(score: Column) -> list[Column]:
    """Return separate log-scaled features for the positive and negative parts of a score."""
    return [log1p(clip_lower(score)), log1p(clip_lower(-score))]


@dataclass(frozen=True)
class AcceptanceModel:
    """Conditional logit model whose ``factors`` are the coefficients of the two score features."""

    factors: tuple[float, ...] = (0.0, 0.0)

    @classmethod
    def fit(cls, candidates: DataFrame) -> AcceptanceModel:
        """Fit on :func:`answer_candidates`; with no training pairs, probabilities are uniform."""
        comparisons = checkpoint_reliably(_pairwise_comparisons(candidates))
        if comparisons.isEmpty():
            return cls()
        # Emit each comparison in both directions so that both labels occur.
        feature_pairs = zip(
            _score_features(col("accepted_score")), _score_features(col("score"))
        )
        sign = col("label") * 2 - 1
        examples = comparisons.withColumn("label", explode(lit([0.0, 1.0]))).withColumn(
            "features",
            array_to_vector(
                array(*(sign * (accepted - other) for accepted, other in feature_pairs))
            ),
        )
        regression = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=_L2_PENALTY,
        )
        return cls(tuple(regression.fit(examples).coefficients.toArray().tolist()))

    def with_probability(self, candidates: DataFrame) -> DataFrame:
        """Add each answer's acceptance ``probability``, given its thread has an accepted answer."""
        pos_coef, neg_coef = self.factors
        exp_utility = F.pow(
            F.abs("score") + 1, when(col("score") > 0, pos_coef).otherwise(neg_coef)
        )
        thread_totals = candidates.groupBy("question_id").agg(
            F.sum(exp_utility).alias("thread_appeal")
        )
        return (
            lookup_join(candidates, thread_totals, "question_id")
            .withColumn("probability", exp_utility / col("thread_appeal"))
            .drop("thread_appeal")
        )


def answer_candidates(postings: DataFrame) -> DataFrame:
    """Return one row per question and ``answer_id``, with its ``score`` and ``is_accepted`` flag.

    If duplicate question rows conflict, the lowest accepted answer id is used.
    """
    accepted_id = F.min("accepted_answer_id").alias("pick")
    accepted_ids = questions(postings).groupBy("question_id").agg(accepted_id)
    probe = HotKeyDetector(answers(postings), "question_id")
    joined = lookup_join(
        deduplicate_answers(postings), accepted_ids, "question_id", probe=probe
    )
    is_accepted = col("answer_id").eqNullSafe(col("pick"))
    return joined.select(
        "question_id", "answer_id", "score", is_accepted.alias("is_accepted")
    )


def predict_accepted_answer(postings: DataFrame) -> DataFrame:
    """Train on questions that are not ``held_out`` and predict every answer's ``probability``."""
    candidates = spooled(answer_candidates(postings), "answers")
    candidates = candidates.select("*", is_held_out("question_id"))
    return AcceptanceModel.fit(candidates.filter(~col("held_out"))).with_probability(
        candidates
    )


def _pairwise_comparisons(candidates: DataFrame) -> DataFrame:
    """Return the total ``weight`` of each (``accepted_score``, non-accepted ``score``) pair.

    Weights sum to 1 within each thread, so that very large threads cannot dominate the fit.
    """
    eligible_threads = (
        candidates.groupBy("question_id")
        .agg(
            F.max(when(col("is_accepted"), col("score"))).alias("accepted_score"),
            count("*").alias("n_answers"),
        )
        .filter(col("accepted_score").isNotNull() & (col("n_answers") > 1))
    )
    non_accepted = candidates.filter(~col("is_accepted")).select("question_id", "score")
    return (
        lookup_join(non_accepted, eligible_threads, "question_id")
        .groupBy("accepted_score", "score")
        .agg(F.sum(1 / (col("n_answers") - 1)).alias("weight"))
    )
