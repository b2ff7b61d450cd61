"""Tests that seed-and-extend deduplication removes the same words as a brute-force comparison of all windows."""

import math

import pytest

from bidyard.llm.substring_dedup import remove_repeats
from bidyard.runtime import session_setting
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    in_order,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
    text,
    tokenize_words,
)


def compute_expected_dedup(rows, width):
    def extract_windows(content):
        words = tokenize_words(content)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_occurrence, result = {}, []
    keyed_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, content)
        for doc_id, content in rows
    ]
    for sort_key, _, content in keyed_rows:
        for window in extract_windows(content):
            first_occurrence[window] = min(
                sort_key, first_occurrence.get(window, sort_key)
            )
    for sort_key, doc_id, content in keyed_rows:
        duplicate_starts = [
            start
            for start, window in enumerate(extract_windows(content))
            if first_occurrence[window] < sort_key
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        words = tokenize_words(content)
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ),
            )
        )
    return in_order(result)


def assert_matches_reference(spark, rows, width=50, anchor_words=12):
    deduplicated_df = remove_repeats(documents(spark, rows), width, anchor_words)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == compute_expected_dedup(rows, width)


def test_duplicate_spans_are_maximal_and_meet_minimum_length(spark):
    passage = generate_words("passage", 130)
    rows = [
        (1, " ".join(passage)),
        (2, "\n".join(["ahead", *passage[:49], "after"])),
        (3, "\t".join(["before", *passage[10:60], "after"])),
        (4, " ".join(["before", *passage[:60], "between", *passage[61:], "after"])),
        (5, " ".join(passage)),
    ]
    result_rows = collect_sorted_rows(
        remove_repeats(documents(spark, rows)), "doc_id", "repeats"
    )
    spans = [
        (doc_id, [tuple(span) for span in repeats]) for doc_id, repeats in result_rows
    ]
    assert spans == [
        (1, []),
        (2, []),
        (3, [(1, 51)]),
        (4, [(1, 61), (62, 131)]),
        (5, [(0, 130)]),
    ]


def test_deduplicates_later_documents_when_earliest_differs(spark):
    passage = generate_words("passage", 90)
    edited_passage = [*passage[:45], "changed", *passage[46:]]
    assert_matches_reference(
        spark,
        [
            (1, " ".join(edited_passage)),
            (2, " ".join(["x", *passage])),
            (3, " ".join([*passage, "y"])),
        ],
    )


def test_handles_edge_case_rows(spark):
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            (970, text("long", 30_000) + " more"),
            (971, "la " * 400),
            (972, "la " * 70),
        ],
    )


def test_deduplicates_frequent_passage_across_small_arrow_batches(spark, as_if_large):
    passage = generate_words("passage", 80)
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, n % 7, 3),
                    *apply_random_edits(passage, n % 40, n % 3),
                    *generate_words(-n, 5),
                ]
            ),
        )
        for n in range(500)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_matches_reference(spark, rows)


@pytest.mark.parametrize(("width", "anchor_words"), [(9, 1), (9, 4), (9, 9), (1, 12)])
def test_result_is_independent_of_anchor_length_on_repetitive_text(
    spark, width, anchor_words
):
    assert_matches_reference(
        spark,
        [(n // 2, text(n, n, vocabulary=2 + n % 2)) for n in range(90)],
        width,
        anchor_words,
    )


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert_matches_reference(spark, [])
    assert_matches_reference(spark, [(1, "too short"), (2, "too short")])
