"""Tests that quality metrics match a Python reference and host blocking uses smoothed failure rates."""

import random
import re
from collections import Counter

import pytest

from bidyard.llm.quality import (
    METRIC_COLUMNS,
    fit_prior,
    evaluate_documents,
    filter_by_quality,
)
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
    text,
    tokenize_words,
)
from tests.support import get_physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_metrics(content):
    words = tokenize_words(content)
    lines = [line for line in (content or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", content or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_source_documents(source, first_id, num_passing, num_failing):
    return [
        (first_id + i, text(first_id + i, 40 if i < num_passing else 3), source)
        for i in range(num_passing + num_failing)
    ]


def test_metrics_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text(doc_id, 10 * doc_id, vocabulary=2)) for doc_id in range(12)),
        (20, "a b\n\na b\n \n \na b\r\nc # <d>|\na b"),
        (21, "same " * 8),
        (22, "same " * 9),
    ]
    evaluated_df = evaluate_documents(
        documents(spark, [(*row, None) for row in rows], SOURCE_DOCUMENT_SCHEMA)
    )
    expected = in_order(
        (doc_id, *compute_expected_metrics(content)) for doc_id, content in rows
    )
    assert (
        collect_sorted_rows(evaluated_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )


def test_reports_violated_rules_and_accepts_boundary_values(spark):
    repeated_phrase = generate_words("refrain", 15)
    cases = [
        (text(0, 20), []),
        (text(0, 19), ["few_words"]),
        (" ".join([*repeated_phrase, *generate_words(1, 70), *repeated_phrase]), []),
        (
            " ".join([*repeated_phrase, *generate_words(1, 69), *repeated_phrase]),
            ["repeated_words"],
        ),
        (text(2, 30) + "###", []),
        (text(2, 30) + "####", ["symbols"]),
        (text(3, 30) + "\nmenu" * 3, []),
        (text(3, 30) + "\nmenu" * 4, ["repeated_lines"]),
        (" ".join("abcdefghijklmnopqrstuvwxyz"), ["word_length"]),
    ]
    docs_df = documents(
        spark,
        [(doc_id, content, None) for doc_id, (content, _) in enumerate(cases)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    expected = [
        (doc_id, violations, not violations)
        for doc_id, (_, violations) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(evaluate_documents(docs_df), "doc_id", "broken", "kept")
        == expected
    )


def test_low_quality_host_is_blocked_only_with_enough_documents(spark, either_size):
    rows = [
        row
        for host in range(20)
        for row in make_source_documents(f"host{host}", 1000 * host, 27, 3)
    ]
    rows += [
        *make_source_documents("Spam", 50_000, 5, 40),
        *make_source_documents("spam", 51_000, 5, 40),
        *make_source_documents("tiny", 60_000, 1, 2),
    ]
    rows += [
        *make_source_documents(None, 70_000, 1, 30),
        (50_000, text(50_000, 40), "host0"),
    ]
    docs_df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    assert collect_sorted_rows(
        evaluate_documents(docs_df).where("host_blocked").select("host").distinct()
    ) == [("spam",)]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        row
        for row in rows
        if len(tokenize_words(row[1])) == 40 and row[2] not in ("Spam", "spam")
    ]
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "source") == in_order(
        expected
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randrange(1, 400) for _ in range(4000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    prior = fit_prior(
        create_local_dataframe(spark, host_counts, "documents long, failures long"),
        (1.0, 1000.0),
    )
    assert (prior.failures, prior.documents) == pytest.approx((4, 20), rel=0.1)


def test_physical_plan_has_no_python_udfs(spark, capsys):
    plan = get_physical_plan(
        filter_by_quality(
            documents(
                spark, make_source_documents("a", 0, 2, 2), SOURCE_DOCUMENT_SCHEMA
            )
        ),
        capsys,
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            filter_by_quality(documents(spark, [], SOURCE_DOCUMENT_SCHEMA))
        )
        == []
    )
