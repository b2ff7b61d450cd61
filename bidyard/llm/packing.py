"""Pack tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Best-fit decreasing bin packing runs on the histogram of chunk lengths, whose size is bounded by the capacity regardless
of corpus size. The plan allocates slots to each length, and chunks are assigned to them by rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from bidyard.errors import ConstraintError
from bidyard.functions.formulas import aliased_columns
from bidyard.llm.corpus import TEXT
from bidyard.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    split_batches,
    concat_ranges,
    flatten_list_array,
)
from bidyard.llm.storage import keep, with_row_id
from bidyard.llm.tokenizing import SharedTokenizer, share_tokenizer
from bidyard.operators.ranking import with_partitioned_running_total
from bidyard.runtime import create_local_dataframe, shuffle_partitions

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
_ID_BYTES = 4


class SlotAllocation(NamedTuple):
    """Slots for consecutively ranked chunks of one length, ``per_sequence`` in each of a range of sequences."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """A range of consecutive sequences with the same slot layout."""

    free: int
    first_sequence: int
    sequences: int


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the ids into chunks of ``capacity``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). ``tokenizer`` is the local path of a ``tokenizers`` file.

    A null or empty text produces one chunk containing only ``end_id``. Rows with a null or duplicate id, and duplicate
    rows, each produce their own chunks.
    """
    shared_tokenizer = share_tokenizer(documents.sparkSession, tokenizer)
    texts = documents.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_chunk_batches, shared_tokenizer, capacity, end_id), schema
    )


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows of ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are replaced; all others are preserved. Chunks of equal length are ranked by
    a hash of ``doc_id`` and ``piece``, so the result does not depend on partitioning; rows that still tie get adjacent
    ranks. Raises ``ConstraintError`` if a length is null or outside 1 to ``capacity``. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    stored = keep(with_row_id(rows, "row_no"))
    lengths = stored.select(
        "row_no",
        *aliased_columns(
            length="bigint(row.length)", draw="xxhash64(row.doc_id, row.piece)"
        ),
    )
    by_length = lengths.groupBy(
        expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    )
    histogram = dict(by_length.count().collect())
    if None in histogram:
        raise ConstraintError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    slots = create_local_dataframe(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} long" for name in SlotAllocation._fields),
    )
    ranked = with_partitioned_running_total(
        lengths, "rank", "1L", ["draw", "row_no"], ["length"], shuffle_partitions(spark)
    )
    matched = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    slot_columns = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    assignments = matched.select("row_no", *slot_columns).hint("shuffle_hash")
    return stored.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, and its chunks' ``doc_ids`` and ``lengths`` in order."""
    aggregates = aliased_columns(
        parts="array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concatenated_ids = (
        "aggregate(parts.ids, binary(''), (so_far, next) -> concat(so_far, next))"
    )
    columns = aliased_columns(
        ids=concatenated_ids, doc_ids="parts.doc_id", lengths="parts.length"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*aggregates)
        .select("sequence_id", *columns)
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for ``histogram[length]`` chunks of each length using best-fit decreasing. Ranks start at 1.

    The best-fit sequence for a chunk remains the best fit for that length until it runs out of space, so whole groups
    of sequences are filled at once. Each length adds at most three groups, and filling a group at least halves its
    free space, so the plan has O(``capacity * log2(capacity)``) entries.
    """
    plan: list[SlotAllocation] = []
    # Start with one empty sequence per chunk. These have the most free space, so they are used only when no other fits.
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_allocated = 0
        while n_allocated < count:
            group = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(group.free // length, count - n_allocated)
            n_sequences = min(group.sequences, (count - n_allocated) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_allocated + 1,
                    n_sequences * per_sequence,
                    per_sequence,
                    group.first_sequence,
                    capacity - group.free,
                )
            )
            n_allocated += n_sequences * per_sequence
            insort(
                groups,
                _SequenceGroup(
                    group.free - per_sequence * length,
                    group.first_sequence,
                    n_sequences,
                ),
            )
            if n_sequences < group.sequences:
                insort(
                    groups,
                    _SequenceGroup(
                        group.free,
                        group.first_sequence + n_sequences,
                        group.sequences - n_sequences,
                    ),
                )
    return plan


def _chunk_batches(
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, doc_offsets = flatten_list_array(tokenizer.get().ids(batch["text"]))
        ids_with_eos = np.insert(ids.to_numpy(), doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        row_idx = parent_indices(lengths_to_offsets(chunk_counts))
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * capacity, capacity
        )
        byte_offsets = (_ID_BYTES * lengths_to_offsets(chunk_lengths)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": chunk_lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_idx),
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
                ),
            }
        )
