"""Selection of initial centres (seeds) from the data.

When languages are far apart in feature space, a centre cannot move between them, so seeds must be
stratified by language. When they are close together, seeds are sampled regardless of language.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from threadtiers.clustering.distant_seeds import (
    kmeans_plus_plus_seeds,
    farthest_point_seeds,
)
from threadtiers.clustering.points import WeightedPoints
from threadtiers.functions.literals import typed_literal
from threadtiers.functions.randomness import (
    DEFAULT_SEED,
    exponential,
    random_rank,
    uniform,
)
from threadtiers.operators.features import with_coordinates
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.plans.lineage import spooled
from threadtiers.plans.ordering import top_per_group
from threadtiers.settings import (
    MAX_CENTRES,
    Centres,
    RunConfig,
    Seeding,
    Settings,
    validate_spread,
)
from threadtiers.vocabulary import Vocabulary

_SAMPLE_ORDER_COLUMNS = ("turn", "x", "y")

# Sampling first prefilters to an expected size of twice the quota plus this many extra rows.
_SPARE_ROWS = 64
_EXPANSION_FACTOR = 16

_RUN_SEEDS_SCHEMA = (
    "run_name string, cluster_id bigint, strategy string, status string, "
    "point_id bigint, x bigint, y bigint"
)


def validate_seeding_settings(settings: Settings, vocabulary: Vocabulary) -> None:
    """Reject seeding settings that are invalid regardless of the data.

    Automatic seeding requires a k that is valid for stratified seeding, so it works at any spread.
    """
    validate_spread(settings.spread)
    if not 1 <= settings.k <= MAX_CENTRES:
        raise ValueError(f"k must be from 1 to {MAX_CENTRES}, not {settings.k}")
    may_stratify = settings.seeding in (Seeding.AUTO, Seeding.STRATIFIED)
    if may_stratify and (not vocabulary or settings.k % len(vocabulary)):
        raise ValueError(
            f"k = {settings.k} is no multiple of the {len(vocabulary)} languages"
        )


def draw_seeds(
    points: WeightedPoints, vocabulary: Vocabulary, settings: Settings
) -> Centres:
    """Select exactly k seeds from the rows underlying ``points``, numbered by ascending x.

    Uniform and stratified seeds are sampled without replacement, but duplicate rows can yield
    duplicate seeds. Raises ``ValueError`` if exactly k seeds cannot be selected.
    """
    validate_seeding_settings(settings, vocabulary)
    k = settings.k
    seed = settings.seed
    method = Seeding(settings.seeding).at(settings.spread)
    match method:
        case Seeding.UNIFORM:
            centres = (
                _assign_sample_keys(points, k, seed)
                .orderBy(*_SAMPLE_ORDER_COLUMNS)
                .select("x", "y")
                .take(k)
            )
        case Seeding.STRATIFIED:
            quota = k // len(vocabulary)
            sampled_df = top_per_group(
                _assign_sample_keys(points, quota, seed),
                ["x"],
                _SAMPLE_ORDER_COLUMNS,
                quota,
                "place",
            )
            centres = (
                sampled_df.orderBy(*_SAMPLE_ORDER_COLUMNS).select("x", "y").take(k + 1)
            )
        case Seeding.FARTHEST_POINT:
            centres = [
                seed_point.place for seed_point in farthest_point_seeds(points, k)
            ]
        case Seeding.DISTANCE_WEIGHTED:
            centres = [
                seed_point.place
                for seed_point in kmeans_plus_plus_seeds(points, k, seed)
            ]
    if len(centres) != k:
        raise ValueError(
            f"{method} seeding needs {k} points but could draw {len(centres)}"
        )
    return dict(enumerate(sorted(map(tuple, centres), key=lambda centre: centre[0])))


def seed_runs(
    score_points: DataFrame,
    runs: Sequence[RunConfig],
    vocabulary: Vocabulary,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample initial centres per run. A run that cannot be seeded gets one row with the reason.

    The points are scanned twice regardless of the number of runs: once to count and once to sample.
    Each run ranks all rows by its own hash, so its sample is independent of the other runs.
    Only the top-ranked candidates are sorted. If there are too few, e.g. due to duplicate ids,
    sampling is retried with more candidates, so the result always matches that of a full sort.
    """
    known_df = score_points.filter(vocabulary.has_index("label_index"))
    observed_counts = dict(known_df.groupBy("label_index").count().collect())
    label_counts = {
        index: observed_counts.get(index, 0) for index in vocabulary.indexes.values()
    }
    statuses = [(run, _get_seeding_status(run, label_counts)) for run in runs]
    rejected_rows = (
        (run.name, -1, Seeding.AUTO.at(run.spread).value, status, None, None, None)
        for run, status in statuses
        if status != "ok"
    )
    rejected_df = create_local_dataframe(
        score_points.sparkSession, rejected_rows, _RUN_SEEDS_SCHEMA
    )
    valid_runs = [run for run, status in statuses if status == "ok"]
    if not valid_runs:
        return rejected_df
    expected_count = sum(run.k for run in valid_runs)
    oversampling_factor = 1
    while True:
        sampled_df = spooled(
            _sample_run_seeds(
                known_df, valid_runs, label_counts, seed, oversampling_factor
            ),
            "seeds",
        )
        if sampled_df.count() == expected_count or oversampling_factor >= sum(
            label_counts.values()
        ):
            break
        oversampling_factor *= _EXPANSION_FACTOR
    return (
        sampled_df.withColumn("status", lit("ok"))
        .select(rejected_df.columns)
        .unionByName(rejected_df)
    )


def _assign_sample_keys(
    points: WeightedPoints, max_copies: int, seed: int
) -> DataFrame:
    """Explode each point into at most ``max_copies`` rows with a random sort key, ``turn``.

    If each of a point's w rows had an exponentially distributed key, the gaps between the sorted
    keys would be exponential with rates w, w - 1, and so on. Summing these gaps gives the smallest
    keys without materialising the remaining rows.
    """
    weight = col("weight")
    sample_key = aggregate(
        sequence(lit(0), "copy"),
        lit(0.0),
        lambda acc, i: acc + exponential(seed, *points.features, i) / (weight - i),
    )
    copy_index = explode(sequence(lit(0), least(weight, lit(max_copies)) - 1))
    return points.frame.withColumn("copy", copy_index).withColumn("turn", sample_key)


def _is_stratified(run: RunConfig) -> bool:
    return Seeding.AUTO.at(run.spread) is Seeding.STRATIFIED


def _get_seeding_status(run: RunConfig, label_counts: Mapping[int, int]) -> str:
    if min(run.spread, run.k, len(label_counts)) < 1:
        return "bad_parameters"
    if run.k % len(label_counts):
        return "k_not_multiple"
    if _is_stratified(run):
        num_available = min(label_counts.values()) * len(label_counts)
    else:
        num_available = sum(label_counts.values())
    return "ok" if num_available >= run.k else "too_few_points"


def _sample_run_seeds(
    known_df: DataFrame,
    runs: Sequence[RunConfig],
    label_counts: Mapping[int, int],
    seed: int,
    reach: int,
) -> DataFrame:
    run_specs = [
        {
            "run_name": run.name,
            "spread": run.spread,
            "strategy": Seeding.AUTO.at(run.spread).value,
            "quota": run.k // len(label_counts) if _is_stratified(run) else run.k,
        }
        for run in runs
    ]
    specs_type = (
        "array<struct<run_name: string, spread: bigint, strategy: string, quota: int>>"
    )
    specs_array = typed_literal(run_specs, specs_type)
    # Each row is ranked once per run, so keep only numeric columns until the sample is selected.
    is_stratified = col("order.strategy") == Seeding.STRATIFIED.value
    counts_df = create_local_dataframe(
        known_df.sparkSession,
        label_counts.items(),
        "label_index bigint, n_points bigint",
    )
    points = known_df.select("point_id", "label_index", "score")
    points_with_counts = points.join(broadcast(counts_df), "label_index")
    population_size = when(is_stratified, col("n_points")).otherwise(
        sum(label_counts.values())
    )
    expected_candidates = (col("order.quota") * 2.0 + _SPARE_ROWS) * reach
    is_candidate = (
        uniform(seed, "order.run_name", "point_id") * population_size
        <= expected_candidates
    )
    candidates = points_with_counts.select(
        "*", posexplode(specs_array).alias("run", "order")
    ).filter(is_candidate)
    ranked_df = candidates.select(
        "run",
        when(is_stratified, col("label_index")).alias("stratum"),
        random_rank(seed, "order.run_name", "point_id").alias("luck"),
        "point_id",
        "label_index",
        "score",
    )
    sort_cols = ["luck", "point_id"]
    max_quota = max(spec["quota"] for spec in run_specs)
    run_window = Window.partitionBy("run").orderBy("label_index", *sort_cols)
    return (
        top_per_group(ranked_df, ["run", "stratum"], sort_cols, max_quota, "pick")
        .select("*", inline(array(specs_array[col("run")])))
        .filter(col("pick") <= col("quota"))
        .withColumn("cluster_id", (row_number().over(run_window) - 1).cast("bigint"))
        .transform(with_coordinates, col("spread"))
    )
