"""Build per-text shingle sets, filtered to shingles shared with other texts, and their prefix signatures.

Document frequencies are computed without exploding to one row per shingle. Texts are hash-partitioned into slices and
the shingle hash space into ranges; the number of each scales with the corpus size. Each slice emits one block of
partial counts per range, and each range returns one block per slice with the global counts greater than one.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidyard.functions.formulas import aliased_columns
from bidyard.llm.ragged import (
    TARGET_BATCH_BYTES,
    lengths_to_offsets,
    hash_ngrams,
    hash_words,
    to_list_array,
    run_starts,
    split_words,
    flatten_list_array,
)
from bidyard.llm.signatures import PrefixScheme
from bidyard.runtime import shuffle_partitions

# This much text yields about two million shingles, the number one range holds in memory.
_BYTES_PER_RANGE = 12 * 2**20
_COUNT_BLOCK_SCHEMA = "slice long, range long, cells array<int>, counts array<int>"
_SHINGLE_SET_SCHEMA = "text_no long, size long, shared array<long>, signature array<long>, reach array<long>"


def build_shingle_sets(
    texts_df: DataFrame, total_bytes: int, ngram_size: int, scheme: PrefixScheme
) -> DataFrame:
    """Return the shingle set ``size``, ``shared`` shingles and signatures for each (``text_no``, ``text``) row.

    Texts with too few shared shingles to meet the similarity threshold get a null ``shared`` and no signatures.
    """
    num_partitions = shuffle_partitions(texts_df.sparkSession)
    num_slices = max(math.ceil(total_bytes / TARGET_BATCH_BYTES), num_partitions)
    num_ranges = max(math.ceil(total_bytes / _BYTES_PER_RANGE), num_partitions)

    def assign_slices() -> DataFrame:
        """Assign slices with fresh column aliases, as the cogroup requires; Spark still shuffles the texts once."""
        return texts_df.select(
            *aliased_columns(
                slice=f"pmod(xxhash64(text_no), {num_slices})",
                text_no="text_no",
                text="text",
            )
        )

    def count_shingles(slice_table: pa.Table) -> pa.Table:
        return _partial_counts(slice_table, ngram_size, num_ranges)

    def build_slice_sets(slice_table: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_sets_with_signatures(
            slice_table, global_counts, ngram_size, num_ranges, scheme
        )

    partial_counts_df = (
        assign_slices()
        .groupBy("slice")
        .applyInArrow(count_shingles, _COUNT_BLOCK_SCHEMA)
    )
    global_counts_df = partial_counts_df.groupBy("range").applyInArrow(
        _sum_shared_counts, _COUNT_BLOCK_SCHEMA
    )
    return (
        assign_slices()
        .groupBy("slice")
        .cogroup(global_counts_df.groupBy("slice"))
        .applyInArrow(build_slice_sets, _SHINGLE_SET_SCHEMA)
    )


def hashed_shingles(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with offsets. ASCII letters are lowercased.

    A text shorter than ``ngram_size`` words yields a single shingle of all its words; a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= ngram_size:
            sorted_hashes = np.sort(ngram_hashes[start : stop - ngram_size + 1])
            shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:stop], max(stop - start, 1)).view(
                    np.int64
                )
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _hash_buckets(shingles: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each shingle to a bucket ID: its range in the high 32 bits, followed by the low 32 bits of its hash.

    Collisions only inflate frequencies, equally for all texts, so they cause no missed or false matches.
    """
    return (shingles >> 32) % num_ranges << 32 | shingles & 0xFFFFFFFF


def _partial_counts(
    slice_table: pa.Table, ngram_size: int, num_ranges: int
) -> pa.Table:
    shingles, _ = hashed_shingles(slice_table["text"].combine_chunks(), ngram_size)
    buckets, counts = np.unique(_hash_buckets(shingles, num_ranges), return_counts=True)
    range_starts = run_starts(buckets >> 32)
    offsets = np.append(range_starts, len(buckets))
    return pa.table(
        {
            "slice": np.full(len(range_starts), slice_table["slice"][0].as_py()),
            "range": buckets[range_starts] >> 32,
            "cells": to_list_array(buckets.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _sum_shared_counts(blocks: pa.Table) -> pa.Table:
    buckets, offsets = flatten_list_array(blocks["cells"].combine_chunks())
    bucket_indices = buckets.dictionary_encode().indices.to_numpy()
    global_counts = np.bincount(
        bucket_indices, pc.list_flatten(blocks["counts"]).to_numpy()
    )[bucket_indices]
    is_shared = global_counts > 1
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    output_columns = {
        "slice": blocks["slice"],
        "range": blocks["range"],
        "cells": to_list_array(buckets.filter(is_shared), shared_offsets),
        "counts": to_list_array(
            np.minimum(global_counts[is_shared], np.iinfo(np.int32).max).astype(
                np.int32
            ),
            shared_offsets,
        ),
    }
    return pa.table(output_columns).filter(np.diff(shared_offsets) > 0)


def _lookup_frequencies(buckets: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Return each bucket's document frequency, defaulting to 1 for buckets missing from ``global_counts``."""
    low_bits, offsets = flatten_list_array(global_counts["cells"].combine_chunks())
    shared_buckets = np.repeat(
        global_counts["range"].to_numpy(), np.diff(offsets)
    ) << 32 | low_bits.to_numpy().view(np.uint32)
    counts = pc.list_flatten(global_counts["counts"]).combine_chunks()
    return (
        counts.take(pc.index_in(buckets, pa.array(shared_buckets)))
        .fill_null(1)
        .to_numpy()
    )


def _build_sets_with_signatures(
    slice_table: pa.Table,
    global_counts: pa.Table,
    ngram_size: int,
    num_ranges: int,
    scheme: PrefixScheme,
) -> pa.Table:
    shingles, offsets = hashed_shingles(
        slice_table["text"].combine_chunks(), ngram_size
    )
    frequencies = _lookup_frequencies(
        _hash_buckets(shingles, num_ranges), global_counts
    )
    is_shared = frequencies > 1
    shingles = shingles[is_shared]
    frequencies = frequencies[is_shared]
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    shared_shingles, signature_maps = [], []
    for size, (start, stop) in zip(
        np.diff(offsets).tolist(), pairwise(shared_offsets.tolist()), strict=True
    ):
        meets_min_overlap = stop - start >= scheme.least_overlap(size) > 0
        shared_shingles.append(shingles[start:stop] if meets_min_overlap else None)
        signature_maps.append(
            scheme.signatures(size, shingles[start:stop], frequencies[start:stop])
            if meets_min_overlap
            else {}
        )
    int64_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "text_no": slice_table["text_no"],
            "size": np.diff(offsets),
            "shared": pa.array(shared_shingles, int64_list_type),
            "signature": pa.array(
                [list(signature_map) for signature_map in signature_maps],
                int64_list_type,
            ),
            "reach": pa.array(
                [list(signature_map.values()) for signature_map in signature_maps],
                int64_list_type,
            ),
        }
    )
