"""Count the tokens in each document without generating token ids.

A tokenizer splits each pre-token into subwords independently, so a document's token count is the sum of frequency
times subword count over its pre-tokens. Subword counts are computed once per distinct pre-token in the corpus.

Common pre-tokens would be hot keys in the join, so a bounded number of them are joined map-side and only the
remaining pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline

from bidyard.functions.formulas import aliased_columns
from bidyard.llm.corpus import TEXT
from bidyard.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    split_batches,
    flatten_list_array,
)
from bidyard.llm.storage import keep, with_row_id
from bidyard.llm.tokenizing import SharedTokenizer, share_tokenizer

COMMON_PRE_TOKENS = 200_000
# Together with COMMON_PRE_TOKENS, this caps the lookup table sent to each task at 15 MB.
_MAX_COMMON_PRE_TOKEN_BYTES = 64
_FREQUENCY_SCHEMA = "n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: long>>"


def count_tokens(
    documents: DataFrame, tokenizer: str, max_common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``documents``.

    ``tokenizer`` is the local path of a ``tokenizers`` file. ``max_common_pre_tokens`` affects the query plan but not
    the result.

    A null text is treated as empty and has no tokens, and long texts are not truncated. Every input row produces one
    output row, including duplicate rows and rows with a null or duplicate id. Empty input returns no rows.
    """
    texts = documents.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT))
    shared_tokenizer = share_tokenizer(documents.sparkSession, tokenizer)
    vocabulary = keep(pre_token_vocabulary(texts, shared_tokenizer))
    short_pre_tokens = vocabulary.filter(
        f"octet_length(pre_token) <= {_MAX_COMMON_PRE_TOKEN_BYTES}"
    )
    common_lookup = (
        short_pre_tokens.orderBy(desc("occurrences"), "pre_token")
        .limit(max_common_pre_tokens)
        .drop("occurrences")
        .toArrow()
    )

    frequencies = texts.mapInArrow(
        partial(_compute_frequencies, shared_tokenizer, common_lookup),
        f"doc_id long, {_FREQUENCY_SCHEMA}",
    )
    doc_stats = keep(with_row_id(frequencies, "row_no"))
    rare_pre_tokens = doc_stats.select("row_no", inline("rare")).join(
        vocabulary, "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row_no").agg(
        *aliased_columns(rare_tokens="sum(frequency * pieces)")
    )
    total_tokens = aliased_columns(n_tokens="common_tokens + coalesce(rare_tokens, 0)")
    return doc_stats.join(rare_counts, "row_no", "left").select(
        "doc_id", "n_bytes", *total_tokens
    )


def pre_token_vocabulary(documents: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and subword count (``pieces``)."""
    schema = "pre_token string, occurrences long"
    partial_counts = documents.select(*aliased_columns(text=TEXT)).mapInArrow(
        partial(_count_pre_tokens, tokenizer), schema
    )
    counts = partial_counts.groupBy("pre_token").agg(
        *aliased_columns(occurrences="sum(occurrences)")
    )
    return counts.mapInArrow(
        partial(_with_subword_counts, tokenizer), f"{schema}, pieces long"
    )


def _count_pre_tokens(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = tokenizer.get().pre_tokens(batch["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])


def _with_subword_counts(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subword_counts = map(
            tokenizer.get().count_pieces,
            batch["pre_token"].to_numpy(zero_copy_only=False),
        )
        yield batch.append_column("pieces", pa.array(subword_counts, pa.int64()))


def _compute_frequencies(
    tokenizer: SharedTokenizer, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, compute the token count of its common pre-tokens and the frequency of each rare pre-token."""
    for batch in split_batches(batches):
        pre_tokens, offsets = flatten_list_array(
            tokenizer.get().pre_tokens(batch["text"])
        )
        encoded = pre_tokens.dictionary_encode()
        packed_keys, frequencies = np.unique(
            parent_indices(offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        row_idx = packed_keys >> 32
        dict_idx = packed_keys & 0xFFFFFFFF
        dict_subword_counts = common["pieces"].take(
            pc.index_in(encoded.dictionary, common["pre_token"])
        )
        subword_counts = dict_subword_counts.fill_null(0).to_numpy()[dict_idx]
        is_rare = subword_counts == 0
        rare_fields = [
            encoded.dictionary.take(dict_idx[is_rare]),
            pa.array(frequencies[is_rare]),
        ]
        rare_offsets = lengths_to_offsets(
            np.bincount(row_idx[is_rare], minlength=batch.num_rows)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_tokens": np.bincount(
                    row_idx, frequencies * subword_counts, batch.num_rows
                ).astype(np.int64),
                "rare": to_list_array(
                    pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"]),
                    rare_offsets,
                ),
            }
        )
