"""Multi-feature clustering of threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, log1p, rint, stddev_pop

from threadtiers.clustering.bisecting import fit_bisecting_centres
from threadtiers.clustering.points import WeightedPoints
from threadtiers.operators.features import thread_features
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import bounded_join
from threadtiers.settings import DEFAULT_K, DEFAULT_MAX_ITER

FEATURE_COLUMNS = ("question_score", "n_answers", "high_score")


def cluster_threads(
    postings: DataFrame,
    k: int = DEFAULT_K,
    steps_per_stddev: int = 16,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """Return the three features and the ``cluster_id`` of each answered question.

    The features are long-tailed and differ in scale, so they are log-transformed and standardised,
    then quantised to ``steps_per_stddev`` steps per standard deviation. The grid is much finer
    than any cluster and keeps the number of distinct points from growing with the thread count.
    """
    threads_df = spooled(thread_features(postings), "thread-features")
    log_cols = [log1p(name) for name in FEATURE_COLUMNS]
    stats = threads_df.agg(
        *(array(avg(log_col), stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    features = {
        f"{name}_steps": rint(
            (log_col - (mean or 0)) / (stddev or 1) * steps_per_stddev
        )
        for name, log_col, (mean, stddev) in zip(FEATURE_COLUMNS, log_cols, stats)
    }
    quantised_df = threads_df.withColumns(
        {name: steps.cast("bigint") for name, steps in features.items()}
    )
    points = WeightedPoints.of(quantised_df, list(features))
    assigned_df = points.assign(fit_bisecting_centres(points, k, max_iter=max_iter))
    labelled_df = bounded_join(
        quantised_df, assigned_df, points.features, points.distinct
    )
    return labelled_df.select("id", *FEATURE_COLUMNS, "cluster_id")
