"""Tests that token counts match those from the Hugging Face tokenizers library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from bidyard.errors import MissingInputError, ModelError
from bidyard.llm import tokenizing
from bidyard.llm.token_counts import count_tokens, pre_token_vocabulary
from bidyard.llm.tokenizing import WordwiseTokenizer, share_tokenizer
from tests.llm.corpora import (
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    text,
)


def compute_expected_counts(rows, tokenizer_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    return in_order(
        (
            doc_id,
            len((content or "").encode()),
            len(
                reference_tokenizer.encode(content or "", add_special_tokens=False).ids
            ),
        )
        for doc_id, content in rows
    )


def test_counts_match_reference_on_edge_case_rows(spark, any_tokenizer):
    rows = make_edge_case_rows()
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), any_tokenizer, 50)
    ) == compute_expected_counts(rows, any_tokenizer)


@pytest.mark.parametrize("common", [0, 100_000])
def test_counts_are_independent_of_common_pre_token_limit(
    spark, tokenizer, as_if_large, common
):
    rows = [(doc_id, text(doc_id, 40, vocabulary=300)) for doc_id in range(50)]
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), tokenizer, common)
    ) == compute_expected_counts(rows, tokenizer)


def test_each_distinct_pre_token_is_listed_once(spark, tokenizer):
    docs_df = documents(spark, [(1, "The cat, the CAT"), (2, "the<|endoftext|>")])
    assert collect_sorted_rows(
        pre_token_vocabulary(docs_df, share_tokenizer(spark, tokenizer))
    ) == [
        (",", 1, 1),
        ("<|endoftext|>", 1, 1),
        ("cat", 2, 1),
        ("the", 3, 1),
    ]


def test_empty_input_returns_no_counts(spark, tokenizer):
    assert collect_sorted_rows(count_tokens(documents(spark, []), tokenizer)) == []


def test_wordwise_token_ids_match_full_text_encoding(any_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    reference_tokenizer = Tokenizer.from_file(any_tokenizer)
    wordwise_tokenizer = WordwiseTokenizer(Path(any_tokenizer).read_text("utf-8"))
    edge_case_strings = [
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "\x85",
        "'s",
        "Σ",
        "́",
        "a",
        "7",
        "<|endoftext|>",
        ".",
    ]
    text_strategy = st.lists(
        st.sampled_from(edge_case_strings) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_encodings_match(texts):
        expected_ids = [
            reference_tokenizer.encode(content, add_special_tokens=False).ids
            for content in texts
        ]
        assert wordwise_tokenizer.ids(pa.array(texts)).to_pylist() == expected_ids
        pre_tokens = wordwise_tokenizer.pre_tokens(pa.array(texts)).to_pylist()
        assert [
            sum(map(wordwise_tokenizer.count_pieces, doc_pre_tokens))
            for doc_pre_tokens in pre_tokens
        ] == [len(ids) for ids in expected_ids]

    assert_encodings_match()


def test_missing_or_unsupported_tokenizer_raises(spark, tmp_path):
    path = str(tmp_path / "whole.json")
    with pytest.raises(MissingInputError):
        share_tokenizer(spark, path)
    Tokenizer(models.BPE({"a": 0, " ": 1}, [])).save(path)
    with pytest.raises(ModelError):
        share_tokenizer(spark, path)
