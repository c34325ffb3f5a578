"""Run the end-to-end clustering job for multiple configurations at once."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtiers.clustering.studies import Study
from threadtiers.clustering.summary import sort_for_report
from threadtiers.operators.features import posting_vectors
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.settings import RunConfig, ShareMode
from threadtiers.sources.report import write_report
from threadtiers.sources.table import Table
from threadtiers.vocabulary import Vocabulary


def report_runs(
    postings: DataFrame,
    runs: Sequence[RunConfig],
    output_dir: str,
    vocabulary: Vocabulary = Vocabulary.of(),
    share_mode: ShareMode = "exact",
) -> DataFrame:
    """Fit each run from its initial centres, and return its non-empty clusters with its outcome.

    ``status`` is ``converged`` or ``limit_reached``. A run without centres or with a spread below 1
    is ``refused`` and has one row, for cluster -1. Postings are scored once and all runs share each
    scan. Writes ``<output_dir>/clusters``, and ``<output_dir>/reports/run-<name>`` for each fit.
    """
    spark = postings.sparkSession
    scores = posting_vectors(postings, vocabulary, spread=1).toDF(
        "id", "label_index", "score"
    )
    study = Study.fit(scores, (run for run in runs if run.spread >= 1))
    outcomes = {run.name: (None, "refused", None, None) for run in runs}
    for run_index, (run, fit) in enumerate(zip(study.runs, study.fits)):
        status = "converged" if fit.converged else "limit_reached"
        outcomes[run.name] = (
            run_index,
            status,
            fit.iterations,
            float(fit.steps[-1].total_shift),
        )
    schema = "run_name string, run int, status string, rounds int, last_shift double"
    clusters = (
        create_local_dataframe(
            spark, ((name, *outcome) for name, outcome in outcomes.items()), schema
        )
        .join(study.clusters(vocabulary, share_mode), "run", "left")
        .filter("size IS NOT NULL OR status = 'refused'")
        .fillna(-1, ["cluster_id"])
    )
    stored_clusters = (
        Table(spark, f"{output_dir}/clusters").replace(clusters.drop("run")).read()
    )
    for run in study.runs:
        summary = sort_for_report(stored_clusters.filter(col("run_name") == run.name))
        write_report(summary, f"{output_dir}/reports/run-{quote(run.name, safe='')}")
    return stored_clusters
