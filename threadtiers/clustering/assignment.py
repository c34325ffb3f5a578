"""Assign rows to their nearest cluster centre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, NumericType

from threadtiers.functions.literals import numeric_literal_sql
from threadtiers.functions.nearest import (
    Coordinates,
    is_whole,
    nearest_in_set,
    nearest_unrolled,
    squared_distance,
)
from threadtiers.settings import FEATURES, Centres


def assign_clusters(
    df: DataFrame, centres: Centres, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add each row's nearest ``cluster_id`` and squared ``distance``, breaking ties by lowest id.

    This is a plain projection, so it also works on streams. Empty ``centres`` yield no rows.
    Integers are compared exactly; the returned distance is a double, rounded only above 2^53.
    """
    coordinates = get_centre_coordinates(centres)
    is_integral = has_integer_features(df, features) and is_whole(coordinates)
    if not centres:
        assigned_df = empty_assignment(df)
    elif is_integral:
        assigned_df = with_centre(
            df, [centres], "0", nearest_unrolled(features, coordinates)
        )
    else:
        position_sql = nearest_in_set(features, [coordinates], "0", reach=float("inf"))
        assigned_df = with_centre(df, [centres], "0", position_sql)
    distance_sql = squared_distance(features, "centre", "double")
    return assigned_df.withColumn("distance", expr(distance_sql)).drop("centre")


def has_integer_features(df: DataFrame, features: Sequence[str]) -> bool:
    """Return whether all feature columns have an integer type.

    Raises ``ValueError`` if a feature is not numeric or its name is not an ASCII identifier.
    """
    feature_types = {name: df.schema[name].dataType for name in features}
    for name, data_type in feature_types.items():
        if not (
            name.isascii()
            and name.isidentifier()
            and isinstance(data_type, NumericType)
        ):
            raise ValueError(
                f"feature {name!r} must be a numeric column with a plain name"
            )
    return all(
        isinstance(data_type, IntegralType) for data_type in feature_types.values()
    )


def get_centre_coordinates(centres: Centres) -> list[Coordinates]:
    """Return the coordinates sorted by cluster id, so the lowest index has the lowest id."""
    return [centres[cluster_id] for cluster_id in sorted(centres)]


def coordinate_type(*centre_sets: Centres) -> str:
    """Return the SQL type for the coordinates: bigint if all are integers, otherwise double."""
    return (
        "bigint"
        if all(is_whole(get_centre_coordinates(centres)) for centres in centre_sets)
        else "double"
    )


def with_centre(
    df: DataFrame, centre_sets: Sequence[Centres], set_index_sql: str, position_sql: str
) -> DataFrame:
    """Add the ``cluster_id`` and ``centre`` at ``position_sql`` in centre set ``set_index_sql``."""
    coordinates = [get_centre_coordinates(centres) for centres in centre_sets]
    ids_sql = numeric_literal_sql(
        [sorted(centres) for centres in centre_sets], "array<array<bigint>>"
    )
    coordinates_sql = numeric_literal_sql(
        coordinates, f"array<array<array<{coordinate_type(*centre_sets)}>>>"
    )
    centre_columns = {
        # Keep the id non-nullable, or a join on it would add a null filter that re-evaluates
        # the nearest-centre search.
        "cluster_id": expr(f"coalesce({ids_sql}[{set_index_sql}][_position], -1)"),
        "centre": expr(f"{coordinates_sql}[{set_index_sql}][_position]"),
    }
    return (
        df.withColumn("_position", expr(position_sql))
        .withColumns(centre_columns)
        .drop("_position")
    )


def empty_assignment(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the assignment schema, for when there are no centres."""
    return with_centre(df.limit(0), [{}], "0", "CAST(NULL AS INT)")
