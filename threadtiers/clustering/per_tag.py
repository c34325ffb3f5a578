"""Three score tiers per tag, computed as thousands of independent one-dimensional k-means fits.

Each tag's scores are first aggregated into a histogram. Nearly all histograms are small enough to
be fitted by a single SQL expression on one row. Larger ones stay distributed and are updated
together in each iteration, with their centres in a DataFrame. Nothing is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, percentile, struct

from threadtiers.operators.features import weigh_points
from threadtiers.plans.lineage import checkpoint_reliably, spooled
from threadtiers.plans.ordering import weighted_medians
from threadtiers.plans.skew import HotKeyDetector, lookup_join
from threadtiers.settings import StopRule

# Maximum number of distinct scores to aggregate into a single row.
MAX_SCORES_PER_ROW = 20_000

# Initial `fit` state, with its centres taken from `start`.
_INITIAL_FIT_SQL = "struct(start AS centres, start AS before, 0 AS rounds)"

# Index of the centre in `fit` that is nearest to `score`.
_NEAREST_CENTRE_SQL = """
CASE
    WHEN abs(score.y - fit.centres[0])
        <= least(abs(score.y - fit.centres[1]), abs(score.y - fit.centres[2])) THEN 0
    WHEN abs(score.y - fit.centres[1]) <= abs(score.y - fit.centres[2]) THEN 1
    ELSE 2
END"""

# Centres of `fit`, each updated to the truncated mean of its assigned `scores`.
_UPDATED_CENTRES_SQL = f"""
transform(fit.centres, (centre, number) -> aggregate(
    filter(scores, score -> {_NEAREST_CENTRE_SQL} = number),
    struct(0L AS size, 0L AS total),
    (t, score) -> struct(t.size + score.weight AS size, t.total + score.weight * score.y AS total),
    t -> if(t.size = 0, centre, t.total DIV t.size)
))"""

# Sum of squared centre shifts in the last iteration of `fit`.
_CENTRE_SHIFT_SQL = " + ".join(
    f"pow(fit.centres[{i}] - fit.before[{i}], 2)" for i in range(3)
)


def kmeans_per_tag(
    scored_df: DataFrame,
    stop: StopRule = StopRule(),
    max_scores: int = MAX_SCORES_PER_ROW,
) -> DataFrame:
    """Cluster ``high_score`` per non-null ``tag`` and summarise each non-empty cluster.

    Each row has the cluster's centre, size and iteration count. The three centres are initialised
    to the tag's minimum, median and maximum score.
    """
    tagged_df = scored_df.filter(col("tag").isNotNull()).selectExpr(
        "tag", "high_score AS y"
    )
    histogram = checkpoint_reliably(weigh_points(tagged_df, ["tag", "y"]))
    large_tags = (
        histogram.groupBy("tag").count().filter(col("count") > max_scores).select("tag")
    )
    if large_tags.isEmpty():
        return _summarise_clusters(_fit_with_arrays(histogram, stop))

    detector = HotKeyDetector(histogram, "tag")
    small_df, large_df = (
        lookup_join(histogram, large_tags, "tag", how, detector)
        for how in ("left_anti", "left_semi")
    )
    return _summarise_clusters(
        _fit_with_arrays(small_df, stop).unionByName(_fit_with_joins(large_df, stop))
    )


def _fit_with_arrays(histogram: DataFrame, stop: StopRule) -> DataFrame:
    """Fit each ``tag`` with array functions and return every ``score`` with its final ``fit``."""
    median = percentile("y", 0.5, col("weight")).cast("bigint")
    tags = histogram.groupBy("tag").agg(
        collect_list(struct("y", "weight")).alias("scores"),
        array(F.min("y"), median, F.max("y")).alias("start"),
    )
    has_stopped = f"fit.rounds < n - 1 OR {_has_converged(stop)}"
    fit_sql = f"""aggregate(
        sequence(1, {max(stop.max_iter, 1)}),
        {_INITIAL_FIT_SQL},
        (fit, n) -> if(
            {has_stopped}, fit, struct({_UPDATED_CENTRES_SQL} AS centres, fit.centres AS before, n AS rounds)
        )
    )"""
    fits = tags.selectExpr("tag", "scores", f"{fit_sql} AS fit")
    return fits.selectExpr("tag", "fit", "explode(scores) AS score")


def _fit_with_joins(histogram: DataFrame, stop: StopRule) -> DataFrame:
    """Fit all tags like :func:`_fit_with_arrays`, using one join and aggregation per iteration."""
    histogram = spooled(histogram, "long-tags")
    scores = histogram.select("tag", struct("y", "weight").alias("score"))
    detector = HotKeyDetector(scores, "tag")
    initial_centres = array("lowest", "median", "highest").alias("start")
    initial_df = weighted_medians(histogram, ["tag"], "y").select(
        "tag", initial_centres
    )
    fits = spooled(
        initial_df.selectExpr("tag", f"{_INITIAL_FIT_SQL} AS fit"), "tag-fits"
    )
    converged = expr(_has_converged(stop))
    for _ in range(max(stop.max_iter, 1)):
        if (active_fits := fits.filter(~converged)).isEmpty():
            break
        updated_fits = _run_iteration(
            lookup_join(scores, active_fits, "tag", probe=detector)
        )
        fits = spooled(fits.filter(converged).union(updated_fits), "tag-fits")
    return lookup_join(scores, fits, "tag", probe=detector)


def _run_iteration(scores: DataFrame) -> DataFrame:
    """Run one k-means iteration over the scores and return the updated ``fit`` per ``tag``."""

    def cluster_mean_sql(cluster_id: int) -> str:
        weight_sql = f"if({_NEAREST_CENTRE_SQL} = {cluster_id}, score.weight, NULL)"
        return f"sum({weight_sql} * score.y) DIV sum({weight_sql})"

    means = array(*(expr(cluster_mean_sql(i)) for i in range(3))).alias("means")
    centres_sql = (
        "zip_with(means, fit.centres, (mean, centre) -> coalesce(mean, centre))"
    )
    fit_sql = f"struct({centres_sql} AS centres, fit.centres AS before, fit.rounds + 1 AS rounds)"
    return (
        scores.groupBy("tag", "fit").agg(means).selectExpr("tag", f"{fit_sql} AS fit")
    )


def _has_converged(stop: StopRule) -> str:
    return f"(fit.rounds > 0 AND {_CENTRE_SHIFT_SQL} < double('{stop.tol}'))"


def _summarise_clusters(scores: DataFrame) -> DataFrame:
    cluster_id = expr(f"bigint({_NEAREST_CENTRE_SQL}) AS cluster_id")
    return scores.groupBy(
        "tag", cluster_id, expr(f"fit.centres[{_NEAREST_CENTRE_SQL}] AS centre")
    ).agg(F.sum("score.weight").alias("size"), F.max("fit.rounds").alias("rounds"))
