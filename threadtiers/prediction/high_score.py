"""Predict a question's highest answer score from its score, tag and answer count.

The model is a ridge regression of ``log(1 + high_score)`` with an offset per tag. Tags are hashed
into a fixed number of buckets, so one aggregate yields the normal equations, and the model is a
literal of bounded size that predicts without a join. Unseen tags need no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from threadtiers.functions.literals import typed_literal
from threadtiers.operators.features import thread_features
from threadtiers.plans.lineage import spooled
from threadtiers.prediction.holdout import is_held_out

_FEATURE_EXPRS = ("1D", "log1p(question_score)", "ln(n_answers)")
_TARGET = "log1p(high_score)"
TAG_BUCKETS = 4_096

# Shrinks each tag's offset as if the tag had this many extra questions with zero offset.
_TAG_PENALTY = 20.0
# Just enough regularization to keep the equations solvable when a feature is constant.
_FEATURE_PENALTY = 1e-6


@dataclass(frozen=True)
class HighScoreModel:
    """Ridge regression model with a coefficient per feature and an offset per tag bucket."""

    factors: list[float]
    tag_offsets: list[float]

    @classmethod
    def fit(cls, threads: DataFrame, tag_buckets: int = TAG_BUCKETS) -> HighScoreModel:
        """Fit the model on rows from :func:`model_inputs`."""
        columns = [*_FEATURE_EXPRS, _TARGET]
        products = ", ".join(f"sum({a} * {b})" for a in _FEATURE_EXPRS for b in columns)
        product_sums = np.zeros((tag_buckets, len(_FEATURE_EXPRS), len(columns)))
        by_bucket = threads.groupBy("tag_bucket").agg(expr(f"array({products})"))
        for bucket, values in by_bucket.collect():
            product_sums[bucket].flat = values

        # The first feature is the constant 1, so its products are the per-bucket column sums.
        # Eliminating the offsets leaves a linear system with only the coefficients as unknowns.
        column_sums = product_sums[:, 0]
        shrunk_means = column_sums / (column_sums[:, :1] + _TAG_PENALTY)
        system = product_sums.sum(axis=0) - column_sums[:, :-1].T @ shrunk_means
        penalty = _FEATURE_PENALTY * np.eye(len(_FEATURE_EXPRS))
        coefs = np.linalg.lstsq(system[:, :-1] + penalty, system[:, -1])[0]
        return cls(
            coefs.tolist(),
            (shrunk_means[:, -1] - shrunk_means[:, :-1] @ coefs).tolist(),
        )

    def prediction(self) -> Column:
        """Return the predicted ``log(1 + high_score)`` for a row of :func:`model_inputs`."""
        offset = typed_literal(self.tag_offsets, "array<double>")[col("tag_bucket")]
        return sum(
            (
                expr(feature) * coef
                for feature, coef in zip(_FEATURE_EXPRS, self.factors)
            ),
            offset,
        )


def model_inputs(postings: DataFrame, tag_buckets: int = TAG_BUCKETS) -> DataFrame:
    """Return thread features with a ``tag_bucket`` derived from the question's lowest tag hash."""
    bucket = pmod(F.min(F.hash("tag")), lit(tag_buckets))
    return thread_features(postings, bucket.alias("tag_bucket"))


def predict_high_score(
    postings: DataFrame, tag_buckets: int = TAG_BUCKETS
) -> DataFrame:
    """Train on questions that are not ``held_out`` and predict for every answered question."""
    threads = spooled(model_inputs(postings, tag_buckets), "thread-features")
    threads = threads.select("*", is_held_out("id"))
    model = HighScoreModel.fit(threads.filter(~col("held_out")), tag_buckets)
    return threads.withColumn("prediction", model.prediction()).drop("tag_bucket")
