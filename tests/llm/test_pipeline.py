"""Tests that each corpus pipeline stage handles the bad records it targets and preserves clean documents."""

import pytest

import corpus_pipeline
from bidyard.llm import queries
from bidyard.runtime import create_local_dataframe
from bidyard.sources.tables import read_input, read_table
from tests.llm.corpora import (
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = text("question", 30)


def write_tables(spark, data_dir, rows):
    document_rows = [
        (doc_id, content, None, doc_id and "web", content and len(content) or None)
        for doc_id, content in rows
    ]
    documents(spark, document_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, [(0, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, text(doc_id, 100)) for doc_id in range(1, 41)]
    spam_rows = [(50, "buy ### now " * 30)]
    duplicate_rows = [(60, text(1, 100)), (61, text(2, 100) + " more")]
    contaminated_rows = [(70, f"{text(70, 50)} {QUESTION} {text(71, 50)}")]
    # The password is a dummy value for this test.
    secret_rows, redacted_rows = (
        [(80, f"{text(80, 50)} password={value}")]
        for value in ("9c1fe07ab35d48e6f2", "[REDACTED]")
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *clean_rows,
            *spam_rows,
            *duplicate_rows,
            *contaminated_rows,
            *secret_rows,
            *make_edge_case_rows(),
        ],
    )
    chunks_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    long_edge_cases = [
        row for row in make_edge_case_rows() if (row[1] or "").count(" ") > 20
    ]
    deduplicated_edge_cases = [*{*long_edge_cases} - {(None, text("twice", 70))}]
    expected_by_stage = {
        "quality_rules": [
            *clean_rows,
            *duplicate_rows,
            *contaminated_rows,
            *secret_rows,
            *long_edge_cases,
        ],
        "near_duplicates": [
            *clean_rows,
            *contaminated_rows,
            *secret_rows,
            *deduplicated_edge_cases,
        ],
        "decontamination": [*clean_rows, *secret_rows, *deduplicated_edge_cases],
        "secret_scan": [*clean_rows, *redacted_rows, *deduplicated_edge_cases],
    }
    for stage, rows in expected_by_stage.items():
        stage_df = read_table(spark, f"{tmp_path}/out/{stage}")
        assert stage_df.dtypes == read_input(spark, data_dir, "documents").dtypes
        assert collect_sorted_rows(stage_df, "doc_id", "text", "n_chars") == in_order(
            (*row, len(row[1])) for row in rows
        )
    assert collect_sorted_rows(chunks_df.filter("piece = 0"), "doc_id") == in_order(
        row[:1] for row in expected_by_stage["secret_scan"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.resharded_documents,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.benchmark_leaks,
        queries.secret_findings,
    ],
)
def test_query_returns_one_row_per_sample_document(spark, sample_dir, query):
    actual_ids = in_order((row.doc_id,) for row in query(spark, sample_dir).collect())
    assert actual_ids == collect_sorted_rows(
        read_input(spark, sample_dir, "documents"), "doc_id"
    )


def test_every_sample_conversation_has_window_at_offset_zero(spark, sample_dir):
    first_windows_df = queries.chat_training_windows(spark, sample_dir).filter(
        "token_offset = 0"
    )
    assert collect_sorted_rows(first_windows_df, "conv_id") == collect_sorted_rows(
        read_input(spark, sample_dir, "conversations")[["conv_id"]].distinct()
    )
