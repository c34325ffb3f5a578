"""K-medians clustering with Manhattan distance, which is robust to outlier scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from threadtiers.clustering.assignment import (
    get_centre_coordinates,
    with_centre,
    empty_assignment,
)
from threadtiers.clustering.kmeans import Fit
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.summary import aggregate_by_centre
from threadtiers.functions.nearest import manhattan_distance, nearest_by_manhattan
from threadtiers.plans.ordering import weighted_medians
from threadtiers.settings import DEFAULT_MAX_ITER, Centres, StopRule


def fit_kmedians(
    points: WeightedPoints, centres: Centres, max_iter: int = DEFAULT_MAX_ITER
) -> Fit:
    """Update integer centres to exact coordinate-wise medians until convergence or ``max_iter``."""
    fit = Fit(centres, StopRule(max_iter=max_iter))
    while not fit.is_finished:
        new_centres = _compute_median_centres(points, fit.centres)
        fit = Fit(
            new_centres,
            fit.stop,
            fit.iterations + 1,
            converged=new_centres == fit.centres,
        )
    fit.log()
    return fit


def manhattan_costs(points: WeightedPoints, centres: Centres) -> DataFrame:
    """Return each centre with its ``size`` and ``cost`` (total Manhattan distance of its points)."""
    cost = expr(manhattan_distance(points.features, "centre")) * col("weight")
    return aggregate_by_centre(
        _assign_clusters(points, centres), centres, points.features, cost
    )


def _assign_clusters(points: WeightedPoints, centres: Centres) -> DataFrame:
    if not centres:
        return empty_assignment(points.frame)
    position = nearest_by_manhattan(points.features, get_centre_coordinates(centres))
    return with_centre(points.frame, [centres], "0", position)


def _compute_median_centres(points: WeightedPoints, centres: Centres) -> Centres:
    coordinates_df = _assign_clusters(points, centres).selectExpr(
        "cluster_id",
        "weight",
        f"posexplode(array({', '.join(points.features)})) AS (axis, value)",
    )
    num_rows = points.distinct * len(points.features)
    new_centres = {cluster_id: list(centre) for cluster_id, centre in centres.items()}
    for row in weighted_medians(
        coordinates_df, ["cluster_id", "axis"], "value", num_rows
    ).collect():
        new_centres[row.cluster_id][row.axis] = row.median
    return {cluster_id: tuple(centre) for cluster_id, centre in new_centres.items()}
