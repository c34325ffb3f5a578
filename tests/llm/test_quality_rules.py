"""Tests for line rules, document filtering and base metrics on synthetic text."""

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_NODES,
    query_corpus,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sort_records, get_executed_plan, rows
from threadtiers.llm import queries
from threadtiers.llm.quality_rules import LINE_RULES, apply_quality_rules
from threadtiers.llm.queries_sql import BASE_MEASURES

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_COUNT_COLUMNS = [f"n_{rule}_lines" for rule in LINE_RULES]


def test_base_metrics_match_reference_sql(spark, small_folder):
    result_df = queries.quality_verdicts(spark, small_folder)
    assert not any(
        node in get_executed_plan(result_df) for node in (*PYTHON_NODES, "Exchange")
    )
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == sort_records(
        query_corpus(small_folder, BASE_MEASURES)
    )


def test_base_metrics_match_known_values(spark):
    texts = [
        "a b c d a b c\nx\n\n\nx\nx \n<é>",
        "a a a a",
        "a a a",
        "a\N{NO-BREAK SPACE}b\vc",
    ]
    result_df = apply_quality_rules(make_documents_df(spark, enumerate([*texts, None])))
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == [
        (0, 11, 13, 2, 1, 6, True),
        (1, 4, 4, 0, 0, 4, True),
        (2, 3, 3, 0, 0, 0, True),
        (3, 2, 4, 0, 0, 0, True),
        (4, 0, 0, 0, 0, 0, True),
    ]


def test_removes_low_quality_lines_and_keeps_prose(spark):
    prose = [
        generate_text(90, 1),
        "",
        "She said: “It uses cookies.” " + generate_text(60, 2),
        generate_text(30, 3)[:-1],
    ]
    navigation = ["Home | News | Sport | Weather", "  « Back to top"]
    boilerplate = ["© Made-up Press", "All Rights Reserved."]
    punctuation = ["no sentence ends here", "BUY!! NOW!! CHEAP!!"]
    text = "\n".join([*navigation, *prose[:2], *boilerplate, *prose[2:], *punctuation])
    result_df = apply_quality_rules(make_documents_df(spark, [(1, text)]))
    assert rows(result_df, "clean_text", *LINE_COUNT_COLUMNS, "kept") == [
        ("\n".join(prose), 2, 2, 2, True)
    ]


def test_rejects_document_when_too_much_text_is_removed(spark):
    def make_text_with_menu(num_entries):
        return generate_text(100, 1) + "\n" + " | ".join(generate_words(num_entries, 2))

    result_df = apply_quality_rules(
        make_documents_df(
            spark, [(1, make_text_with_menu(10)), (2, make_text_with_menu(60))]
        )
    )
    assert rows(result_df, "doc_id", "base_failed", "kept") == [
        (1, False, True),
        (2, False, False),
    ]


def test_filter_results_agree_with_labels(spark, medium_folder):
    labels = dict(query_corpus(medium_folder, "SELECT doc_id, quality FROM labels"))
    results = (
        queries.quality_verdicts(spark, medium_folder)
        .filter("NOT base_failed")
        .collect()
    )
    matches = [
        row.kept == labels[row.doc_id] for row in results if row.doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 300


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = apply_quality_rules(with_conflicting_columns(docs_df, "KEPT", "faults"))
    expected = [
        (i, t, len((t or "").split()) >= 50, "extra") for i, t in EDGE_CASE_DOCUMENTS
    ]
    assert rows(result_df, "doc_id", "text", "kept", "lines") == sort_records(expected)
    assert rows(apply_quality_rules(docs_df.limit(0))) == []
