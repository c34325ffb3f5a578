"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sort_records, rows
from threadtiers.llm.corpus import SCHEMAS
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.plans.lineage import spooled

ITEM = generate_text(40, 1)
SHARED = generate_text(30, 2)
TEXTS = {
    1: f"{generate_text(200, 3)}\n{SHARED}\nAll rights reserved.",
    2: " | ".join(generate_words(100, 4)),
    3: f"{SHARED[:20]}x{SHARED[21:]}\n{generate_text(100, 5)}",
    4: generate_text(200, 3),
    5: generate_text(100, 5).replace(". ", ".  "),
    6: f"{generate_text(100, 6)} {ITEM} {generate_text(100, 7)}",
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_dataframe(spark, [(1, ITEM)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_documents_df(spark, records):
    return create_local_dataframe(
        spark, [(*r, None, "web", None) for r in records], SCHEMAS["documents"]
    )


def test_each_stage_applies_with_edge_cases_and_conflicting_columns(spark, folder):
    docs_df = make_documents_df(spark, [*TEXTS.items(), *EDGE_CASE_DOCUMENTS]).coalesce(
        2
    )
    edge_case_ids = [None, 1005, 1006, 1006, 2**63 - 1]
    expected_ids_by_stage = [
        [1, 3, 4, 5, 6, 1005],
        [1, 3, 5, 6, 1005],
        [1, 3, 6],
        [1, 3],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        output_df = spooled(
            stage(spark, with_conflicting_columns(docs_df, "kept"), folder), name
        )
        assert output_df.dtypes == docs_df.dtypes
        assert rows(
            output_df.filter("n_chars = length(text)"), "doc_id"
        ) == sort_records(zip(ids + edge_case_ids))
        docs_df = output_df
    assert rows(docs_df.filter("doc_id < 9"), "doc_id", "text", "source") == [
        (1, f"{generate_text(200, 3)}\n{SHARED}", "web"),
        (3, generate_text(100, 5), "web"),
    ]
    packed_df = corpus_pipeline.packing(spark, docs_df, folder)
    assert rows(packed_df.filter("start = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_line_dedup_removes_line_differing_by_one_word(spark, folder):
    docs_df = make_documents_df(
        spark, [(1, f"{SHARED} first {ITEM}"), (2, f"{SHARED} second {ITEM}")]
    )
    assert rows(corpus_pipeline.line_dedup(spark, docs_df, folder), "doc_id") == [(1,)]


def test_empty_corpus_succeeds_and_rerun_skips_completed_stages(
    spark, folder, monkeypatch
):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder, f"{folder}/output")) == []
    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert (
        "sequence_id" in corpus_pipeline.run(spark, folder, f"{folder}/output").columns
    )


def test_cli_recomputes_stages_downstream_of_new_stage(
    spark, folder, monkeypatch, capsys
):
    def run_cli(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([folder, f"{folder}/output"])
        return capsys.readouterr().out.splitlines()

    make_documents_df(spark, TEXTS.items()).write.parquet(f"{folder}/documents.parquet")
    low_id_stage = "low", lambda spark, docs_df, _: docs_df.filter("doc_id <= 4")
    even_id_stage = "even", lambda spark, docs_df, _: docs_df.filter("doc_id % 2 = 0")
    assert run_cli(low_id_stage) == ["documents 6", "low 4"]
    assert run_cli(even_id_stage, low_id_stage) == ["documents 6", "even 3", "low 2"]
