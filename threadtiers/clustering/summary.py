"""Summary statistics for clusters.

``assigned_df`` is the output of :meth:`WeightedPoints.assign`: weighted points with a
``cluster_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    min_by,
    row_number,
    struct,
)

from threadtiers.clustering.assignment import coordinate_type
from threadtiers.clustering.points import WeightedPoints
from threadtiers.functions.nearest import squared_distance
from threadtiers.functions.scalars import percent
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.plans.ordering import (
    with_row_number,
    running_totals,
    top_per_group,
    value_at_rank,
    weighted_medians,
)
from threadtiers.plans.skew import bounded_join
from threadtiers.settings import Centres, ShareMode, validate_spread
from threadtiers.vocabulary import Vocabulary

SUMMARY_METRICS = (
    "dominant_label",
    "dominant_pct",
    "size",
    "median_score",
    "max_score",
)


def cluster_sizes(assigned_df: DataFrame) -> DataFrame:
    """Return the ``size`` of each non-empty cluster."""
    return assigned_df.groupBy("cluster_id").agg(F.sum("weight").alias("size"))


def max_scores(assigned_df: DataFrame) -> DataFrame:
    """Return the ``max_score`` of each non-empty cluster."""
    return assigned_df.groupBy("cluster_id").agg(F.max("y").alias("max_score"))


def median_scores(assigned_df: DataFrame) -> DataFrame:
    """Return the exact ``median_score`` of each non-empty cluster, truncated toward zero."""
    medians_df = weighted_medians(assigned_df, ["cluster_id"], "y")
    return medians_df.select("cluster_id", col("median").alias("median_score"))


def dominant_languages(
    assigned_df: DataFrame,
    vocabulary: Vocabulary,
    spread: int,
    share: ShareMode = "exact",
) -> DataFrame:
    """Return each cluster's most frequent language, its share and the cluster ``size``.

    Ties are broken by the lowest label index.
    """
    return _aggregate_dominant_language(
        _language_counts(assigned_df, spread), ["cluster_id"], vocabulary, share
    )


def cluster_summary(
    points: WeightedPoints,
    centres: Centres,
    vocabulary: Vocabulary,
    spread: int,
    share: ShareMode = "exact",
) -> DataFrame:
    """Return each non-empty cluster's dominant language and share, size, median and max score.

    Rows are sorted by ``position``, a 1-based row number ordered by median, then cluster id.
    """
    assigned_df = points.assign(centres).withColumn("label_index", _label_index(spread))
    return sort_for_report(
        describe_clusters(assigned_df, [], vocabulary, share, points.distinct)
    )


def describe_clusters(
    assigned_df: DataFrame,
    group_cols: Sequence[str],
    vocabulary: Vocabulary,
    share: ShareMode,
    max_rows: int,
) -> DataFrame:
    """Compute the :func:`cluster_summary` metrics for each clustering keyed by ``group_cols``.

    ``assigned_df`` must have at most ``max_rows`` points and a ``label_index`` column.
    """
    key_cols = [*group_cols, "cluster_id"]
    counts_df = assigned_df.groupBy(*key_cols, "label_index").agg(
        F.sum("weight").alias("n")
    )
    scores_df = weighted_medians(assigned_df, key_cols, "y", max_rows).selectExpr(
        *key_cols, "median AS median_score", "highest AS max_score"
    )
    return _aggregate_dominant_language(counts_df, key_cols, vocabulary, share).join(
        scores_df, key_cols
    )


def sort_for_report(clusters_df: DataFrame) -> DataFrame:
    """Sort the clusters of one clustering by median and id, and add a ``position`` column."""
    ordered_df = with_row_number(
        clusters_df, ["median_score", "cluster_id"], "position"
    )
    return ordered_df.select("cluster_id", "position", *SUMMARY_METRICS)


def language_mix(
    assigned_df: DataFrame, vocabulary: Vocabulary, spread: int
) -> DataFrame:
    """Return counts per cluster and language, with percentages of each cluster and language."""
    n = col("n")
    cluster_window = Window.partitionBy("cluster_id")
    size = F.sum(n).over(cluster_window)
    rank = row_number().over(cluster_window.orderBy(n.desc(), "label_index"))
    return _language_counts(assigned_df, spread).select(
        "cluster_id",
        "label_index",
        vocabulary.label_of(col("label_index")).alias("label"),
        "n",
        percent(n, size).alias("cluster_pct"),
        percent(n, F.sum(n).over(Window.partitionBy("label_index"))).alias(
            "language_pct"
        ),
        ((n == size).cast("int") * 100).alias("whole_pct"),
        (rank == 1).alias("is_dominant"),
    )


def cluster_quantiles(
    assigned_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the nearest-rank score percentile for each cluster and ``pct``.

    Using the score histogram is cheaper than a quantile sketch over the rows, and makes
    ``estimate`` exact.
    """
    histogram_df = assigned_df.groupBy("cluster_id", "y").agg(
        F.sum("weight").alias("weight")
    )
    rank = expr("(weight_in_all * pct + 99) DIV 100")
    return (
        running_totals(histogram_df, ["cluster_id"], "y")
        .withColumn("pct", explode(lit(list(percentiles))))
        .groupBy("cluster_id", "pct")
        .agg(
            F.max("weight_in_all").alias("size"),
            value_at_rank("y", rank).alias("estimate"),
        )
    )


def cluster_outliers(
    df: DataFrame, points: WeightedPoints, centres: Centres, key_col: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` rows of each cluster farthest from its centre, with their rank in ``place``.

    ``points`` must be derived from ``df``. Rows closer than a cluster's n-th farthest point
    cannot qualify, so they are filtered out before ranking.
    """
    data_type = coordinate_type(centres) if points.is_whole else "double"
    distance = expr(squared_distance(points.features, "centre", data_type)).alias(
        "distance"
    )
    assigned_df = points.assign(centres).select(
        *points.features, "cluster_id", distance
    )
    thresholds_df = (
        top_per_group(assigned_df, ["cluster_id"], [desc("distance")], n, "place")
        .groupBy("cluster_id")
        .agg(F.min("distance").alias("bar"))
    )
    farthest_df = bounded_join(
        assigned_df, thresholds_df, "cluster_id", len(centres)
    ).filter("distance >= bar")
    candidates_df = bounded_join(
        df, farthest_df.drop("bar"), points.features, points.distinct
    )
    return top_per_group(
        candidates_df, ["cluster_id"], [desc("distance"), key_col], n, "place"
    )


def centre_costs(points: WeightedPoints, centres: Centres) -> DataFrame:
    """Return every centre with its ``size`` and ``cost`` (weighted sum of squared distances)."""
    cost = expr(squared_distance(points.features, "centre", "double")) * col("weight")
    return aggregate_by_centre(points.assign(centres), centres, points.features, cost)


def aggregate_by_centre(
    assigned_df: DataFrame, centres: Centres, features: Sequence[str], cost: Column
) -> DataFrame:
    """Return each centre's coordinates, ``size`` and total ``cost`` (both 0 for empty clusters)."""
    data_type = coordinate_type(centres)
    schema = ", ".join(
        ["cluster_id bigint", *(f"{name} {data_type}" for name in features)]
    )
    centres_df = create_local_dataframe(
        assigned_df.sparkSession, ((i, *p) for i, p in centres.items()), schema
    )
    totals_df = assigned_df.groupBy("cluster_id").agg(
        F.sum("weight").alias("size"), F.sum(cost).alias("cost")
    )
    return centres_df.join(totals_df, "cluster_id", "left").fillna(0, ["size", "cost"])


def _aggregate_dominant_language(
    counts_df: DataFrame,
    key_cols: Sequence[str],
    vocabulary: Vocabulary,
    share: ShareMode,
) -> DataFrame:
    if share not in ("exact", "truncated"):
        raise ValueError(f"share must be 'exact' or 'truncated', not {share!r}")
    max_count, size = F.max("n"), F.sum("n")
    pct = (
        percent(max_count, size)
        if share == "exact"
        else (max_count == size).cast("double") * 100
    )
    dominant_index = min_by("label_index", struct(-col("n"), "label_index"))
    return counts_df.groupBy(*key_cols).agg(
        vocabulary.label_of(dominant_index).alias("dominant_label"),
        pct.alias("dominant_pct"),
        size.alias("size"),
    )


def _language_counts(assigned_df: DataFrame, spread: int) -> DataFrame:
    return assigned_df.groupBy("cluster_id", _label_index(spread)).agg(
        F.sum("weight").alias("n")
    )


def _label_index(spread: int) -> Column:
    validate_spread(spread)
    return expr(f"x DIV {spread}").alias("label_index")
