"""Ragged array helpers for vectorised word splitting and hashing inside Spark tasks.

The values of all rows are stored in one flat array; row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process text in batches of about this size to bound task memory regardless of Spark's input batch size.
TARGET_BATCH_BYTES = 2 * 2**20
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``TARGET_BATCH_BYTES`` of text, or one oversized text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[text_column]).to_numpy())
        split_indices = (
            np.flatnonzero(np.diff(cumulative_bytes // TARGET_BATCH_BYTES)) + 1
        )
        for start, stop in pairwise([0, *split_indices, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row offsets of a list array. Null lists are treated as empty."""
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words and row offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return flatten_list_array(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    return hash_distinct(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_distinct(words: pa.Array) -> np.ndarray:
    """Return the same hashes as ``hash_words``, skipping dictionary encoding for words known to be distinct."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``ngram_size`` consecutive hashes, indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + n_ngrams]
        combined *= _HASH_MULTIPLIER
    return combined ^ (combined >> np.uint64(32))
