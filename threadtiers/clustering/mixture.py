"""Soft score tiers from a three-component Gaussian mixture over each language's log scores.

Spark aggregates each language into narrow bins and computes their moments. With 32-bit scores
there are at most about two thousand bins. Expectation-maximisation (EM) then runs on those bins,
one language per task, and a final pass evaluates the fitted model on the exact scores.
"""

import logging
import math
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, floor, log1p, posexplode

from threadtiers.functions.scalars import clip_lower
from threadtiers.operators.features import weigh_points
from threadtiers.plans.lineage import checkpoint_reliably, spooled
from threadtiers.plans.skew import lookup_join
from threadtiers.settings import StopRule

logger = logging.getLogger(__name__)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_TIERS = 3
# Every combination of three of these quantiles is tried as the initial means.
_INITIAL_QUANTILES = (0.05, 0.35, 0.65, 0.9, 0.99)


def fit_score_mixture(
    score_points: DataFrame,
    min_variance: float = 0.1,
    stop: StopRule = StopRule(tol=1e-7, max_iter=20_000),
    bins_per_unit: int = 100,
) -> DataFrame:
    """Fit mixtures to ``log(1 + score)`` and return one component per ``label_index`` and ``tier``.

    Negative scores are clipped to 0. ``avg_loglik`` is the mean log-likelihood of the language's
    rows, and is never below that of the best single Gaussian. Log scores in the same bin (of width
    ``1 / bins_per_unit``) share their tier probabilities. Fitting stops when an iteration improves
    the mean log-likelihood by less than ``stop.tol``, or with a warning at ``stop.max_iter``.
    """
    counts = weigh_points(score_points, ["label_index", "score"]).withColumnRenamed(
        "weight", "n"
    )
    log_scores = checkpoint_reliably(
        counts.withColumn("value", log1p(clip_lower(col("score"))))
    )
    bins = log_scores.groupBy(
        "label_index", floor(col("value") * bins_per_unit).alias("bin")
    ).agg(
        expr("sum(n) AS n"),
        expr("sum(n * value) / sum(n) AS mean"),
        expr("sum(n * value * value) / sum(n) AS square"),
    )
    fitted_df = bins.groupBy("label_index").applyInArrow(
        lambda language_bins: _fit_language(language_bins, min_variance, stop),
        "label_index bigint, weight array<double>, log_mean array<double>, "
        "log_variance array<double>, converged boolean",
    )
    fitted_df = spooled(fitted_df, "mixtures")
    if num_unconverged := fitted_df.filter(~col("converged")).count():
        logger.warning(
            "%d mixtures reached the limit of %d iterations",
            num_unconverged,
            stop.max_iter,
        )
    mixtures = fitted_df.select(
        "label_index", arrays_zip("weight", "log_mean", "log_variance").alias("tiers")
    )
    return (
        mixtures.join(_compute_log_likelihoods(log_scores, mixtures), "label_index")
        .select("*", posexplode("tiers"))
        .selectExpr("label_index", "pos + 1 AS tier", "n", "col.*", "avg_loglik")
    )


def _compute_log_likelihoods(log_scores: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Compute ``n`` and ``avg_loglik`` per language, using log-sum-exp to avoid underflow."""
    log_term = (
        "ln(t.weight) - ln(2 * pi() * t.log_variance) / 2"
        " - pow(value - t.log_mean, 2) / (2 * t.log_variance)"
    )
    scaled_sum = (
        "aggregate(terms, 0D, (total, term) -> total + exp(term - array_max(terms)))"
    )
    return (
        lookup_join(log_scores, mixtures, "label_index")
        .withColumn("terms", expr(f"transform(tiers, t -> {log_term})"))
        .withColumn("loglik", expr(f"array_max(terms) + ln({scaled_sum})"))
        .groupBy("label_index")
        .agg(expr("sum(n) AS n"), expr("sum(n * loglik) / sum(n) AS avg_loglik"))
    )


def _fit_language(bins: pa.Table, min_variance: float, stop: StopRule) -> pa.Table:
    """Run EM vectorised over (initialisation, tier, bin) and return the highest-likelihood fit.

    Values in a bin share their responsibilities, so the likelihood computed here is a lower bound.
    It is exact for the last initialisation, which is three copies of the best single Gaussian.
    """
    bins = bins.sort_by("bin")
    bin_weight, bin_mean, bin_mean_sq = (
        bins[name].to_numpy().astype(float) for name in ("n", "mean", "square")
    )
    bin_weight /= bin_weight.sum()
    overall_mean = bin_weight @ bin_mean
    overall_variance = max(bin_weight @ bin_mean_sq - overall_mean**2, min_variance)

    quantiles = bin_mean[np.searchsorted(bin_weight.cumsum(), _INITIAL_QUANTILES)]
    mean = np.array(
        [*combinations(quantiles, _NUM_TIERS), [overall_mean] * _NUM_TIERS]
    )[..., None]
    variance = np.full_like(mean, max(overall_variance / _NUM_TIERS, min_variance))
    variance[-1] = overall_variance
    weight = np.full_like(mean, 1 / _NUM_TIERS)

    loglik = -np.inf
    for _ in range(max(stop.max_iter, 1)):
        sq_deviation = bin_mean_sq - 2 * bin_mean * mean + mean**2
        log_terms = (
            np.log(weight)
            - np.log(2 * math.pi * variance) / 2
            - sq_deviation / (2 * variance)
        )
        log_density = np.logaddexp.reduce(log_terms, axis=1, keepdims=True)
        prev_loglik = loglik
        loglik = log_density[:, 0] @ bin_weight
        if converged := bool(np.all(loglik - prev_loglik < stop.tol)):
            break
        weighted_resp = np.maximum(np.exp(log_terms - log_density), 1e-200) * bin_weight
        weight = weighted_resp.sum(axis=2, keepdims=True)
        mean = (weighted_resp @ bin_mean)[..., None] / weight
        variance = np.maximum(
            (weighted_resp @ bin_mean_sq)[..., None] / weight - mean**2, min_variance
        )

    best_index = loglik.argmax()
    tier_order = mean[best_index, :, 0].argsort()
    components = {"weight": weight, "log_mean": mean, "log_variance": variance}
    return pa.table(
        {"label_index": bins["label_index"][:1], "converged": [converged]}
        | {
            name: [array[best_index, tier_order, 0]]
            for name, array in components.items()
        }
    )
