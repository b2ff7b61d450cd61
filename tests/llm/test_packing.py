"""Tests that sequence packing includes each token exactly once and matches best-fit decreasing."""

import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidyard.errors import ConstraintError
from bidyard.llm.packing import assemble_sequences, chunk_documents, pack, plan_slots
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    text,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths, capacity):
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in fill_lengths if used + length <= capacity]
        if candidates:
            fill_lengths[fill_lengths.index(max(candidates))] += length
        else:
            fill_lengths.append(length)
    return sorted(fill_lengths)


def get_validated_fill_lengths(placements):
    """Assert that (sequence_id, offset, length) placements are contiguous and return the sorted sequence lengths."""
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    return sorted(fill_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_from_length_histogram_matches_best_fit_decreasing(lengths):
    placements = [
        (
            first_sequence + i // chunks_per_sequence,
            first_offset + i % chunks_per_sequence * length,
            length,
        )
        for length, _, num_chunks, chunks_per_sequence, first_sequence, first_offset in plan_slots(
            Counter(lengths), 24
        )
        for i in range(num_chunks)
    ]
    assert get_validated_fill_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_chunk_counts():
    plan = plan_slots({length: 10**12 // length for length in range(1, 4097)}, 4096)
    assert len(plan) < 5 * 4096


def test_edge_case_rows_are_chunked_and_packed_without_token_loss(spark, tokenizer):
    rows = [*make_edge_case_rows(), *((n, text(n, 3 * n)) for n in range(60))]
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    expected = []
    for doc_id, content in rows:
        token_ids = [
            *reference_tokenizer.encode(content or "", add_special_tokens=False).ids,
            1,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), 256)):
            chunk = token_ids[start : start + 256]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    packed_df = pack(chunk_documents(documents(spark, rows), tokenizer, 256), 256)
    packed_rows = packed_df.collect()
    assert in_order(tuple(row)[:5] for row in packed_rows) == in_order(expected)
    fill_lengths = get_validated_fill_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert fill_lengths == reference_best_fit([row.length for row in packed_rows], 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_document_exactly_at_capacity_is_not_split(spark, tokenizer):
    chunks_df = chunk_documents(
        documents(spark, [(1, "a " * 7), (2, "a " * 8)]), tokenizer, 8
    )
    assert collect_sorted_rows(chunks_df, "doc_id", "piece", "start", "length") == [
        (1, 0, 0, 8),
        (2, 0, 0, 8),
        (2, 1, 8, 1),
    ]


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, as_if_large
):
    chunks_df = documents(
        spark,
        [(doc_id, 0, 3 if doc_id % 3 else doc_id % 9 + 1) for doc_id in range(300)],
        PIECE_SCHEMA,
    )
    packed_df = pack(chunks_df.withColumn("offset", chunks_df.length), 10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(chunks_df.repartition(7), 10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ConstraintError):
        pack(documents(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert (
        collect_sorted_rows(pack(chunk_documents(documents(spark, []), tokenizer)))
        == []
    )
