"""Command-line interface: ``python -m threadtiers <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from threadtiers.clustering.model import ModelStore
from threadtiers.jobs.clustering import cluster_dump
from threadtiers.jobs.loading import (
    LoadedDump,
    load_dump,
    load_valid_files,
    store_vectors,
)
from threadtiers.jobs.models import label_questions, refit
from threadtiers.jobs.resumable import ResumableFit
from threadtiers.queries.registry import get_named_queries
from threadtiers.session import get_session
from threadtiers.settings import (
    CLUSTERS_PER_LANGUAGE,
    Centres,
    Seeding,
    Settings,
    ShareMode,
    StopRule,
    collect_centres,
)
from threadtiers.sources.dump import read_lines, read_lines_stream
from threadtiers.sources.table import Table
from threadtiers.streaming.postings import DumpIngest
from threadtiers.vocabulary import DEFAULT_LANGUAGES, Vocabulary


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadtiers").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.command(options)


def _run_cluster(options: argparse.Namespace) -> None:
    """Cluster the questions of a text dump and print the report."""
    spark = get_session()
    cluster_dump(
        spark,
        options.input,
        options.output,
        Vocabulary.of(options.languages),
        _build_settings(options),
        _centres(spark, options),
        options.strict,
        numbered=True,
    )
    for (line,) in Table(spark, f"{options.output}/report").read().toLocalIterator():
        print(line)


def _load(options: argparse.Namespace) -> None:
    """Load a text dump into a postings table and quarantine malformed lines."""
    dump = _load_input_dump(options)
    print(
        f"{dump.postings().count()} postings, {dump.quarantine().count()} malformed lines"
    )


def _run_validate(options: argparse.Namespace) -> None:
    """Load only the dump files with no malformed lines and save per-file validation results."""
    lines_df = read_lines(get_session(), options.input, numbered=True)
    validation_df = load_valid_files(lines_df, options.output)
    print(
        f"{validation_df.filter('ok').count()} of {validation_df.count()} files accepted"
    )


def _vectors(options: argparse.Namespace) -> None:
    """Convert a text dump into a table of feature vectors."""
    vocabulary = Vocabulary.of(options.languages)
    vectors_df = store_vectors(
        _postings(options),
        options.output,
        vocabulary,
        options.spread,
        options.expected_rows,
    )
    print(f"{vectors_df.count()} vectors")


def _run_fit(options: argparse.Namespace) -> None:
    """Fit centres, checkpointing each iteration; resume if the output already contains a fit."""
    spark = get_session()
    job = ResumableFit(spark, options.output)
    if not job.has_begun():
        vocabulary = Vocabulary.of(options.languages)
        job.begin(
            _postings(options),
            vocabulary,
            _build_settings(options),
            _centres(spark, options),
        )
    fit = job.run(options.pause_after)
    status = (
        "converged"
        if fit.converged
        else "reached its limit" if fit.is_finished else "paused"
    )
    print(f"{status} after {fit.iterations} iterations")


def _run_refit(options: argparse.Namespace) -> None:
    """Refit a saved model on a newer text dump, warm-starting from its centres, and save it."""
    model_store = ModelStore(get_session(), options.model)
    k = len(model_store.load().fit.centres)
    refit(_postings(options), model_store).orderBy("cluster_id").show(k)


def _run_label(options: argparse.Namespace) -> None:
    """Label the questions of a text dump with a saved model's clusters and tiers."""
    model = ModelStore(get_session(), options.model).load()
    vectors_df = store_vectors(
        _postings(options), options.output, model.vocabulary, model.spread
    )
    print(
        f"{label_questions(vectors_df, model, options.output).count()} questions labelled"
    )


def _run_watch(options: argparse.Namespace) -> None:
    """Append the dump files that arrive in a folder to a postings table, exactly once."""
    spark = get_session()
    job = DumpIngest(spark, options.output)
    lines_df = read_lines_stream(spark, options.input)
    if options.every:
        job.start(lines_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(lines_df)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, preview the result and optionally save it."""
    spark = get_session()
    query = get_named_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = query(
        spark, options.tables, **({"output": options.output} if accepts_output else {})
    )
    if options.output:
        result_df = Table(spark, f"{options.output}/result").replace(result_df).read()
    result_df.show(options.rows, truncate=False)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0].replace('``', '')}")


def _load_input_dump(options: argparse.Namespace) -> LoadedDump:
    return load_dump(
        get_session(), options.input, options.output, options.strict, numbered=True
    )


def _postings(options: argparse.Namespace) -> DataFrame:
    return _load_input_dump(options).postings()


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        spread=options.spread,
        k=(
            CLUSTERS_PER_LANGUAGE * len(options.languages)
            if options.k is None
            else options.k
        ),
        stop=StopRule(options.tol, options.max_iter),
        seed=options.seed,
        expected_rows=options.expected_rows,
        seeding=Seeding(options.seeding),
        share=options.share,
    )


def _centres(spark: SparkSession, options: argparse.Namespace) -> Centres | None:
    return (
        collect_centres(spark.read.parquet(options.centres))
        if options.centres
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    defaults = Settings()
    io_parser, strict_parser, feature_parser, fit_parser, model_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    io_parser.add_argument(
        "--input", required=True, help="headerless text files of postings"
    )
    io_parser.add_argument("--output", required=True, help="folder for the results")
    strict_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    model_parser.add_argument(
        "--model", required=True, help="the model folder of an earlier output"
    )

    add_arg = feature_parser.add_argument
    add_arg(
        "--languages",
        nargs="+",
        default=DEFAULT_LANGUAGES,
        help="the vocabulary, in order",
    )
    add_arg(
        "--spread", type=int, default=defaults.spread, help="distance between languages"
    )
    add_arg("--expected-rows", type=int, help="fail unless there are this many vectors")

    add_arg = fit_parser.add_argument
    add_arg(
        "--k",
        type=int,
        help=f"number of clusters; {CLUSTERS_PER_LANGUAGE} per language",
    )
    add_arg(
        "--tol",
        type=float,
        default=defaults.stop.tol,
        help="squared move that ends a fit",
    )
    add_arg(
        "--max-iter", type=int, default=defaults.stop.max_iter, help="most iterations"
    )
    add_arg("--seeding", choices=list(map(str, Seeding)), default=defaults.seeding)
    add_arg(
        "--seed", type=int, default=defaults.seed, help="seed for drawing start centres"
    )
    add_arg(
        "--share",
        choices=get_args(ShareMode),
        default=defaults.share,
        help="percent to report",
    )
    add_arg(
        "--centres", help="Parquet table of cluster_id, x and y to start from instead"
    )

    parser = argparse.ArgumentParser(prog="threadtiers")
    parser.add_argument(
        "--quiet", action="store_true", help="do not log each iteration"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command(
        "cluster", _run_cluster, io_parser, strict_parser, feature_parser, fit_parser
    )
    add_command("load", _load, io_parser, strict_parser)
    add_command("validate", _run_validate, io_parser)
    add_command("vectors", _vectors, io_parser, strict_parser, feature_parser)
    add_arg = add_command(
        "fit", _run_fit, io_parser, strict_parser, feature_parser, fit_parser
    )
    add_arg("--pause-after", type=int, help="stop after this many iterations in all")
    add_command("refit", _run_refit, io_parser, strict_parser, model_parser)
    add_command("label", _run_label, io_parser, strict_parser, model_parser)
    add_arg = add_command("watch", _run_watch, io_parser)
    add_arg("--every", help="keep running and look this often, such as '1 minute'")
    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    add_arg("--tables", required=True, help="folder of the input tables")
    add_arg("--output", help="folder for the result and whatever else the query stores")
    add_arg("--rows", type=int, default=50, help="how many rows to show")
    add_command("queries", _list_queries)
    return parser
