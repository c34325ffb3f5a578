"""Exact silhouette scores for a clustering, using squared Euclidean distance.

A point's mean squared distance to the points of a cluster equals its squared distance to their
mean plus their variance. This allows two passes over the data instead of a pairwise comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from threadtiers.clustering.points import WeightedPoints
from threadtiers.functions.literals import numeric_literal_sql
from threadtiers.functions.nearest import squared_distance
from threadtiers.settings import Centres


def cluster_silhouette(points: WeightedPoints, centres: Centres) -> DataFrame:
    """Return each non-empty cluster's ``size``, ``cost`` and mean ``silhouette`` (-1 to 1)."""
    moments = [
        {
            "id": i,
            "size": stats.size,
            "mean": stats.mean(),
            "variance": float(stats.scatter() / stats.size),
        }
        for i, stats in points.totals(centres, squares=True).items()
    ]
    clusters_sql = numeric_literal_sql(
        moments,
        "array<struct<id: bigint, size: bigint, mean: array<double>, variance: double>>",
    )

    def mean_distance_sql(cluster: str) -> str:
        distance_to_mean = squared_distance(
            points.features, f"{cluster}.mean", "double"
        )
        return f"({distance_to_mean} + {cluster}.variance)"

    other_clusters_sql = f"filter({clusters_sql}, c -> c.id != cluster_id)"
    distances_df = (
        points.assign(centres)
        .withColumn(
            "own", expr(f"get(filter({clusters_sql}, c -> c.id = cluster_id), 0)")
        )
        .selectExpr(
            "cluster_id",
            "weight",
            f"{squared_distance(points.features, 'centre', 'double')} AS distance",
            f"{mean_distance_sql('own')} * try_divide(own.size, own.size - 1) AS inside",
            f"array_min(transform({other_clusters_sql}, c -> {mean_distance_sql('c')})) AS outside",
        )
    )
    # Default to 0: `inside` is null for a singleton cluster, and `outside` if there is one cluster.
    silhouette = expr("coalesce((outside - inside) / greatest(inside, outside), 0)")
    weight = col("weight")
    return distances_df.groupBy("cluster_id").agg(
        F.sum(weight).alias("size"),
        F.sum(weight * col("distance")).alias("cost"),
        (F.sum(weight * silhouette) / F.sum(weight)).alias("silhouette"),
    )
