"""CLI tests on a synthetic dump with one malformed line."""

from pathlib import Path

import pytest

from tests.support import rows
from threadtiers.cli import main
from threadtiers.jobs.loading import LoadedDump
from threadtiers.queries.registry import get_named_queries
from threadtiers.sources.table import Table
from threadtiers.streaming.postings import DumpIngest

DUMP = """\
1,1,,,0,Elm
2,11,,1,3
1,2,,,0,Elm
2,21,,2,40
1,3,,,0,Zig
2,31,,3,-2
not a posting
"""
LANGUAGES = ["--languages", "Elm", "Zig"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.csv").write_text(DUMP)

    def run_command(name, *options):
        path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
        main(["--quiet", name, *path_args, *options])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_cluster_then_label_and_refit(spark, tmp_path, run):
    assert run("cluster", *LANGUAGES, "--k", "2", "--expected-rows", "3")[3:] == [
        "         0            0  Zig               (100.0%)            1",
        "        40           21  Elm               (100.0%)            2",
    ]
    assert run("label", "--model", f"{tmp_path}/out/model") == ["3 questions labelled"]
    labelled_df = Table(spark, f"{tmp_path}/out/labelled").read()
    assert rows(labelled_df) == [
        (1, "Elm", 3, 0, 1),
        (2, "Elm", 40, 0, 1),
        (3, "Zig", 0, 1, 1),
    ]

    (tmp_path / "in" / "second.csv").write_text("2,32,,3,77\n")
    assert any(
        "77" in line for line in run("refit", "--model", f"{tmp_path}/out/model")
    )


def test_load_and_vectors(run):
    assert run("load") == ["6 postings, 1 malformed lines"]
    assert run("vectors", *LANGUAGES) == ["3 vectors"]
    with pytest.raises(Exception, match="not a posting"):
        run("vectors", "--strict")


def test_validate_loads_only_valid_files(spark, tmp_path, run):
    (tmp_path / "in" / "second.csv").write_text("2,32,,3,77\n")
    assert run("validate") == ["1 of 2 files accepted"]
    assert rows(Table(spark, f"{tmp_path}/out/postings").read(), "id") == [(32,)]


def test_malformed_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, run, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"2,{n},,3,7" for n in range(500)]
    lines[321] = lines[499] = ""
    (tmp_path / "in" / "second.csv").write_text("\n".join(lines) + "\n")
    run("validate")
    validation_df = Table(spark, f"{tmp_path}/out/verdicts").read()
    assert rows(validation_df, "n_lines", "first_bad_line_id") == [(7, 7), (500, 322)]
    run("load")
    quarantine_df = LoadedDump(spark, f"{tmp_path}/out/loaded").quarantine()
    assert rows(quarantine_df, "line_id") == [(7,), (322,), (500,)]


def test_cluster_warns_at_max_iterations_and_supports_both_share_modes(run, caplog):
    options = ["--spread", "1", "--k", "1", "--seeding", "uniform", *LANGUAGES]
    assert "(66.7 %)" in run("cluster", *options)[-1]
    assert caplog.messages == []
    assert (
        "(0.0  %)"
        in run("cluster", *options, "--share", "truncated", "--max-iter", "1")[-1]
    )
    assert caplog.messages == [
        "the fit reached its limit of 1 iterations before it converged"
    ]


def test_fit_from_initial_centres_pauses_and_resumes(spark, tmp_path, run):
    spark.sql("SELECT 0L cluster_id, 0L x, 0L y").write.parquet(f"{tmp_path}/centres")
    options = [*LANGUAGES, "--centres", f"{tmp_path}/centres"]
    assert run("fit", *options, "--pause-after", "1") == ["paused after 1 iterations"]
    assert run("fit", *options) == ["converged after 2 iterations"]


def test_watch_appends_only_new_files(spark, tmp_path, run):
    run("watch")
    (tmp_path / "in" / "second.csv").write_text("2,32,,3,77\n")
    run("watch")
    job = DumpIngest(spark, f"{tmp_path}/out")
    assert (job.result().count(), job.quarantine().count()) == (7, 1)


def test_named_queries_are_listed_and_run(spark, small_folder, tmp_path, capsys):
    main(["queries"])
    assert "vector_funnel" in capsys.readouterr().out
    main(
        [
            "query",
            "validate_dump_files",
            "--tables",
            small_folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert "first_bad_line_id" in capsys.readouterr().out
    stored_rows = [
        rows(Table(spark, f"{tmp_path}/{name}").read())
        for name in ("result", "verdicts")
    ]
    assert stored_rows[0] == stored_rows[1] != []


def test_readme_lists_every_named_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in get_named_queries() if f"| `{name}` |" not in readme] == []
