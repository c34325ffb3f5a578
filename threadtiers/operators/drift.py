"""Score distribution drift between each delivery and all earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct

from threadtiers.operators.features import weigh_points
from threadtiers.plans.lineage import checkpoint_reliably, spooled
from threadtiers.plans.ordering import running_totals
from threadtiers.plans.skew import lookup_join


def delivery_drift(score_points: DataFrame) -> DataFrame:
    """Compute the signed Kolmogorov-Smirnov statistic per ``delivered_on`` and ``label_index``.

    ``gap`` is the largest difference between the empirical CDFs of the ``n_earlier`` and ``n_new``
    rows, reached at ``at_score``. It is positive when the new rows score higher, and null for a
    language's first delivery. Gaps are compared exactly, with ties broken by the lowest score. Only
    the first aggregation reads the input rows; later steps use score histograms.
    """
    counts = weigh_points(score_points, ["label_index", "delivered_on", "score"])
    counts = spooled(counts, "deliveries")
    delivery_dates = counts.groupBy("label_index").agg(
        collect_set("delivered_on").alias("days")
    )
    histograms = (
        lookup_join(counts, delivery_dates, "label_index")
        .withColumn(
            "day", explode(F.filter("days", lambda day: day >= col("delivered_on")))
        )
        .groupBy("label_index", "day", "score")
        .agg(
            expr("sum(if(delivered_on = day, weight, 0)) AS new"),
            expr("sum(if(delivered_on < day, weight, 0)) AS earlier"),
        )
    )
    group_keys = ["day", "label_index"]
    # Scale the gap by both row counts so that it is an exact integer.
    scaled_gap = expr(
        "CAST(earlier_so_far AS decimal(18, 0)) * new_in_all"
        " - CAST(new_so_far AS decimal(18, 0)) * earlier_in_all"
    )
    return (
        running_totals(
            checkpoint_reliably(histograms), group_keys, "score", ["new", "earlier"]
        )
        .groupBy(*group_keys, "new_in_all", "earlier_in_all")
        .agg(
            F.min(
                struct(-F.abs(scaled_gap), "score", scaled_gap.alias("scaled"))
            ).alias("widest")
        )
        .selectExpr(
            "day AS delivered_on",
            "label_index",
            "new_in_all AS n_new",
            "earlier_in_all AS n_earlier",
            "try_divide(double(widest.scaled), double(new_in_all) * earlier_in_all) AS gap",
            "if(earlier_in_all > 0, widest.score, NULL) AS at_score",
        )
    )
