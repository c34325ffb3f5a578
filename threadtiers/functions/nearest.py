"""SQL expressions that find a row's nearest centre.

Centres are literals in the plan, so assignment needs neither a join nor a shuffle. Every search
returns the centre's 0-based index, with ties broken by the lowest index. Expressions are built as
SQL text because fitting plans a new query for each iteration.

For integer coordinates the search reduces to a plain minimum. As ``|p|^2`` is the same for all k
centres, ``k * (|c|^2 - 2 p.c) + index`` orders them by distance and then index, and the minimum
key modulo k is the nearest centre's index. Where a key could overflow 64 bits, the distances are
compared as decimals instead, so the result is exact either way.
"""

from collections.abc import Sequence

from threadtiers.functions.literals import numeric_literal_sql

Coordinates = tuple[int, ...] | tuple[float, ...]

_MAX_BIGINT = 2**63 - 1

# Unrolling more centres than this would make the generated code too large.
_MAX_UNROLLED = 500


def squared_distance(features: Sequence[str], centre_sql: str, data_type: str) -> str:
    """Build SQL for the squared Euclidean distance from a row to the array ``centre_sql``."""
    diffs = [
        f"(CAST({name} AS {data_type}) - {centre_sql}[{i}])"
        for i, name in enumerate(features)
    ]
    square_template = "pow({0}, 2)" if data_type == "double" else "{0} * {0}"
    return "(" + " + ".join(map(square_template.format, diffs)) + ")"


def manhattan_distance(features: Sequence[str], centre_sql: str) -> str:
    """Build SQL for the Manhattan distance from a row to the array ``centre_sql``."""
    diffs = (f"abs({name} - {centre_sql}[{i}])" for i, name in enumerate(features))
    return "(" + " + ".join(diffs) + ")"


def is_whole(centres: Sequence[Coordinates]) -> bool:
    """Return whether every coordinate is an integer."""
    return all(isinstance(value, int) for centre in centres for value in centre)


def nearest_in_set(
    features: Sequence[str],
    centre_sets: Sequence[Sequence[Coordinates]],
    set_index_sql: str,
    reach: int | float,
) -> str:
    """Build SQL that finds the nearest centre in the set selected by ``set_index_sql``.

    ``reach`` is the largest absolute coordinate of any row, and is an int for integer features.
    The generated code does not depend on the centres, so it is compiled only once per fit.
    """
    all_centres = [centre for centres in centre_sets for centre in centres]
    if not (isinstance(reach, int) and is_whole(all_centres)):
        centres_sql = numeric_literal_sql(centre_sets, "array<array<array<double>>>")
        distance_sql = squared_distance(features, "_c", "double")
        return _argmin_sql(f"{centres_sql}[{set_index_sql}]", distance_sql)
    k = max(map(len, centre_sets))
    if reach > _max_safe_coordinate(all_centres, k):
        return _nearest_by_decimals(features, centre_sets, set_index_sql)
    coeffs_sql = numeric_literal_sql(
        [_key_coefficients(centres, k) for centres in centre_sets],
        "array<array<array<bigint>>>",
    )
    key_sql = _key(features, [f"_c[{i}]" for i in range(len(features) + 1)])
    return f"CAST(pmod(array_min(transform({coeffs_sql}[{set_index_sql}], _c -> {key_sql})), {k}) AS INT)"


def nearest_unrolled(features: Sequence[str], centres: Sequence[Coordinates]) -> str:
    """Build unrolled SQL that finds the nearest integer centre, for one pass over many rows.

    This takes longer to compile than :func:`nearest_in_set` but runs about ten times faster.
    """
    k = len(centres)
    safe_limit = _max_safe_coordinate(centres, k)
    decimal_sql = _nearest_by_decimals(features, [centres], "0")
    if safe_limit < 0:
        return decimal_sql
    if 1 < k <= _MAX_UNROLLED:
        keys = (
            _key(features, [f"({c}L)" for c in coeffs])
            for coeffs in _key_coefficients(centres, k)
        )
        bigint_sql = f"CAST(pmod(least({', '.join(keys)}), {k}) AS INT)"
    else:
        bigint_sql = nearest_in_set(features, [centres], "0", safe_limit)
    in_range_sql = " AND ".join(
        f"{name} BETWEEN {-safe_limit}L AND {safe_limit}L" for name in features
    )
    return f"if({in_range_sql}, {bigint_sql}, {decimal_sql})"


def nearest_by_manhattan(
    features: Sequence[str], centres: Sequence[Coordinates]
) -> str:
    """Build SQL that finds the nearest integer centre by Manhattan distance."""
    k = len(centres)
    key_sql = f"{manhattan_distance(features, '_c')} * {k} + _i"
    centres_sql = numeric_literal_sql(centres, "array<array<bigint>>")
    return f"CAST(pmod(array_min(transform({centres_sql}, (_c, _i) -> {key_sql})), {k}) AS INT)"


def _key_coefficients(centres: Sequence[Coordinates], k: int) -> list[list[int]]:
    """Return each centre's sort key coefficients: the constant term, then one per feature."""
    return [
        [
            k * sum(value * value for value in centre) + index,
            *(2 * k * value for value in centre),
        ]
        for index, centre in enumerate(centres)
    ]


def _key(features: Sequence[str], coeffs: Sequence[str]) -> str:
    return " - ".join(
        [coeffs[0], *(f"{name} * {coeff}" for name, coeff in zip(features, coeffs[1:]))]
    )


def _max_safe_coordinate(centres: Sequence[Coordinates], k: int) -> int:
    """Return the largest absolute coordinate whose keys all fit in 64 bits (negative if none)."""
    offset = k * max(sum(value * value for value in centre) for centre in centres) + k
    slope = 2 * k * max(sum(map(abs, centre)) for centre in centres)
    return (_MAX_BIGINT - offset) // max(slope, 1)


def _nearest_by_decimals(
    features: Sequence[str],
    centre_sets: Sequence[Sequence[Coordinates]],
    set_index_sql: str,
) -> str:
    centres_sql = numeric_literal_sql(centre_sets, "array<array<array<bigint>>>")
    distance_sql = squared_distance(features, "_c", "decimal(20, 0)")
    return _argmin_sql(f"{centres_sql}[{set_index_sql}]", distance_sql)


def _argmin_sql(centres_sql: str, distance_sql: str) -> str:
    return f"array_min(transform({centres_sql}, (_c, _i) -> struct({distance_sql} AS d, _i AS i))).i"
