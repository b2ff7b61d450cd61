"""Remove long passages that already occur in an earlier document, using seed-and-extend matching.

Seed: in every window of ``min_words`` words, the n-gram of ``anchor_words`` words with the minimum hash is selected as
the anchor, so identical windows have the same anchor (winnowing). A seed is one occurrence of an anchor, and its
context (the ``stretch`` column) is the text covered by the windows that select that occurrence.

Extend: an anchor's seeds are compared with its seed in the earliest document, never pairwise, and each match is
extended word by word in both directions. Two later documents may match where the earliest differs, so windows not
covered by a match ("open" windows) are deduplicated separately, by anchor and 64-bit fingerprint. Overlapping or
adjacent matches are then merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, inline, posexplode

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.llm.corpus import DOC_ORDER, TEXT, TEXT_DIGEST, words_of
from bidyard.llm.ragged import (
    lengths_to_offsets,
    hash_ngrams,
    hash_words,
    to_list_array,
    parent_indices,
    split_batches,
    concat_ranges,
    run_starts,
    split_words,
    flatten_list_array,
)
from bidyard.llm.storage import Workspace, keep, with_row_id, workspace
from bidyard.operators.joins import prepare_for_skew_join
from bidyard.runtime import shuffle_split_count

MIN_WORDS = 50
ANCHOR_WORDS = 12
# The seeds of a hot anchor are salted into groups of about this size, with the earliest seed replicated to each group.
_SEEDS_PER_GROUP = 128
_DOCUMENT_KEYS = ["doc_order", "digest"]
_SEED_CONTEXT_SCHEMA = "anchor long, seeds long, leads boolean, doc_order long, text_no long, lead_in int, stretch string"
_MATCH_SCHEMA = (
    "anchor long, doc_order long, text_no long, starts array<int>, match_start int, match_words int, "
    "open array<struct<shift: int, fingerprint: long>>"
)


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_words``, ``n_removed``, the removed spans as ``repeats`` (zero-based word offsets
    ``start`` and ``end``, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Duplicates are
    detected on the original input. ``anchor_words`` affects performance but not the result.

    A null text has no words, and long texts are not truncated. Duplicates within a document are retained, as are those
    between rows with the same id, including duplicate rows. Null ids sort last. Empty input returns no rows.
    """
    winnowing = _Winnowing(min_words, min(anchor_words, min_words))
    texts = documents.select(
        "doc_id", *aliased_columns(doc_order=DOC_ORDER, digest=TEXT_DIGEST, text=TEXT)
    )
    with workspace(documents.sparkSession) as scratch:
        duplicate_spans = keep(_find_repeats(texts.drop("doc_id"), winnowing, scratch))
    joined = texts.join(duplicate_spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    with_words = with_expressions(
        joined,
        words=words_of("text"),
        start="coalesce(start, array())",
        end="coalesce(end, array())",
    )
    slice_lambda = "(since, upto) -> slice(words, since + 1, upto - since)"
    retained_segments = (
        f"zip_with(array(0) || end, start || array(size(words)), {slice_lambda})"
    )
    columns = aliased_columns(
        n_words="bigint(size(words))",
        n_removed="aggregate(arrays_zip(start, end), 0L, (total, span) -> total + span.end - span.start)",
        repeats="arrays_zip(start, end)",
        kept_text=f"array_join(IF(size(start) = 0, words, flatten({retained_segments})), ' ')",
    )
    return with_words.select("doc_id", *columns)


def _find_repeats(
    texts: DataFrame, winnowing: _Winnowing, scratch: Workspace
) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of the maximal duplicate spans for each document that has any."""
    schema = "doc_order long, digest binary, n_words int, anchors array<long>"
    sketches = scratch.store(
        with_row_id(
            texts.mapInArrow(partial(_extract_anchors, winnowing), schema), "text_no"
        )
    )
    dedup_aggs = aliased_columns(
        doc_order="min(doc_order)", text_no="min(text_no)", anchors="any_value(anchors)"
    )
    unique_sketches = scratch.store(sketches.groupBy("digest").agg(*dedup_aggs))
    first_orders = unique_sketches.select(
        "digest", *aliased_columns(first_order="doc_order")
    )
    doc_lengths = sketches.select(*_DOCUMENT_KEYS, "n_words").distinct()
    exact_duplicates = scratch.store(
        doc_lengths.join(first_orders, "digest").filter("doc_order > first_order")
    )
    full_text_spans = exact_duplicates.select(
        *_DOCUMENT_KEYS, *aliased_columns(start="array(0)", end="array(n_words)")
    )

    doc_keys = unique_sketches.select("text_no", *_DOCUMENT_KEYS)
    shared_seeds = scratch.store(
        _find_shared_seeds(unique_sketches).join(doc_keys, "text_no")
    )
    matches = scratch.store(
        _extend_seed_matches(
            texts.join(shared_seeds.hint("shuffle_hash"), _DOCUMENT_KEYS), winnowing
        )
    )
    merged_spans = _merge_spans(
        _matches_to_spans(matches).unionByName(
            _resolve_open_windows(matches, winnowing.min_words)
        )
    )
    return (
        merged_spans.join(doc_keys, "text_no")
        .drop("text_no")
        .unionByName(full_text_spans)
    )


def _find_shared_seeds(unique_sketches: DataFrame) -> DataFrame:
    """For each text, collect the seeds whose anchor occurs in at least two documents."""
    seeds = unique_sketches.select(
        "doc_order", "text_no", posexplode("anchors").alias("seed_no", "anchor")
    )
    anchor_aggs = aliased_columns(
        seeds="count(*)", first_order="min(doc_order)", last_order="max(doc_order)"
    )
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(*anchor_aggs)
        .filter("first_order < last_order")
        .drop("last_order")
    )
    joined = seeds.join(
        prepare_for_skew_join(shared_anchors).hint("shuffle_hash"), "anchor"
    )
    seed_struct = "named_struct('seed_no', seed_no, 'seeds', seeds, 'leads', doc_order = first_order)"
    return joined.groupBy("text_no").agg(
        *aliased_columns(shared=f"collect_list({seed_struct})")
    )


def _extend_seed_matches(seeded_texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    contexts = seeded_texts.mapInArrow(
        partial(_extract_seed_contexts, winnowing),
        f"{_SEED_CONTEXT_SCHEMA}, starts array<int>",
    )
    n_groups = f"least(ceil(seeds / {_SEEDS_PER_GROUP}), {shuffle_split_count(seeded_texts.sparkSession)})"
    salt = f"explode(IF(leads, sequence(0L, {n_groups} - 1), array(pmod(xxhash64(text_no), {n_groups}))))"
    partitioned = (
        with_expressions(contexts, group=salt)
        .repartition("anchor", "group")
        .drop("group", "leads")
    )
    ordered = partitioned.sortWithinPartitions(
        "anchor", "doc_order", "text_no", array_min("starts")
    )
    return ordered.mapInArrow(
        partial(_extend_batches, winnowing.min_words), _MATCH_SCHEMA
    )


def _matches_to_spans(matches: DataFrame) -> DataFrame:
    occurrences = with_expressions(
        matches.filter("match_words > 0"), place="explode(starts)"
    )
    return occurrences.select(
        "text_no",
        *aliased_columns(
            start="place + match_start", end="place + match_start + match_words"
        ),
    )


def _resolve_open_windows(matches: DataFrame, min_words: int) -> DataFrame:
    """Return the open windows that also occur in an earlier document. Any duplicate of an open window is also open."""
    occurrences = with_expressions(matches, place="explode(starts)").select(
        "*", inline("open")
    )
    windows = occurrences.select(
        "fingerprint",
        "anchor",
        "doc_order",
        "text_no",
        *aliased_columns(start="place + shift"),
    )
    order_aggs = aliased_columns(
        first_order="min(doc_order)", last_order="max(doc_order)"
    )
    shared_windows = (
        windows.groupBy("fingerprint", "anchor")
        .agg(*order_aggs)
        .filter("first_order < last_order")
    )
    joined = windows.join(
        prepare_for_skew_join(shared_windows).hint("shuffle_hash"),
        ["fingerprint", "anchor"],
    )
    return joined.filter("doc_order > first_order").select(
        "text_no", "start", *aliased_columns(end=f"start + {min_words}")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent spans of each text.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    endpoint_aggs = aliased_columns(
        starts="sort_array(collect_list(start))", ends="sort_array(collect_list(end))"
    )
    merged_columns = aliased_columns(
        start="filter(starts, (start, place) -> place = 0 OR start > ends[place - 1])",
        end="filter(ends, (stop, place) -> place = size(ends) - 1 OR starts[place + 1] > stop)",
    )
    return (
        spans.groupBy("text_no").agg(*endpoint_aggs).select("text_no", *merged_columns)
    )


class _Seeds(NamedTuple):
    """The seeds of a batch in word order. The ``*_place`` fields index into the batch's flattened word array."""

    row: np.ndarray
    anchor: np.ndarray
    anchor_place: np.ndarray
    stretch_place: np.ndarray
    stretch_words: np.ndarray


@dataclass(frozen=True)
class _Winnowing:
    min_words: int
    anchor_words: int

    def seeds(self, words: pa.Array, offsets: np.ndarray) -> _Seeds:
        ngram_hashes = hash_ngrams(hash_words(words), self.anchor_words)
        # Pack the n-gram's position into the low 32 bits so that ties resolve to the leftmost n-gram.
        sort_keys = (ngram_hashes >> np.uint64(32) << np.uint64(32)) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        n_covered = 1
        n_candidates = self.min_words - self.anchor_words + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
            n_covered = n_covered + step
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.min_words + 1, 0)
        )
        selected_pos = sort_keys[window_starts].astype(np.uint32).astype(np.int64)
        first_windows = run_starts(selected_pos)
        anchor_pos = selected_pos[first_windows]
        context_lengths = (
            np.diff(first_windows, append=len(window_starts)) + self.min_words - 1
        )
        row_idx = np.searchsorted(offsets, anchor_pos, side="right") - 1
        return _Seeds(
            row_idx,
            ngram_hashes[anchor_pos].view(np.int64),
            anchor_pos,
            window_starts[first_windows],
            context_lengths,
        )


def _extract_anchors(
    winnowing: _Winnowing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of each text that is at least one window long."""
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        seeds = winnowing.seeds(words, offsets)
        seed_counts = np.bincount(seeds.row, minlength=batch.num_rows)
        doc_lengths = batch.select(_DOCUMENT_KEYS).append_column(
            "n_words", pa.array(np.diff(offsets), pa.int32())
        )
        yield doc_lengths.append_column(
            "anchors", to_list_array(seeds.anchor, lengths_to_offsets(seed_counts))
        ).filter(seed_counts > 0)


def _extract_seed_contexts(
    winnowing: _Winnowing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the context of each shared seed. A context repeated within a text is emitted once, with all its ``starts``."""
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        all_seeds = winnowing.seeds(words, offsets)
        shared_seeds, shared_offsets = flatten_list_array(batch["shared"])
        seed_idx = (
            np.searchsorted(all_seeds.row, parent_indices(shared_offsets))
            + shared_seeds.field("seed_no").to_numpy()
        )
        seeds = _Seeds(*(column[seed_idx] for column in all_seeds))
        contexts = to_list_array(
            words.take(concat_ranges(seeds.stretch_place, seeds.stretch_words)),
            lengths_to_offsets(seeds.stretch_words),
        )
        columns = {
            "anchor": seeds.anchor,
            "seeds": shared_seeds.field("seeds"),
            "leads": shared_seeds.field("leads"),
            "doc_order": batch["doc_order"].take(seeds.row),
            "text_no": batch["text_no"].take(seeds.row),
            "lead_in": (seeds.anchor_place - seeds.stretch_place).astype(np.int32),
            "stretch": pc.binary_join(contexts, " "),
        }
        occurrences = pa.table(
            {
                **columns,
                "start": (seeds.stretch_place - offsets[seeds.row]).astype(np.int32),
            }
        )
        deduplicated = occurrences.group_by(list(columns), use_threads=False).aggregate(
            [("start", "list")]
        )
        yield from deduplicated.rename_columns({"start_list": "starts"}).to_batches()


def _extend_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each context against the first context of its anchor, carrying that reference across batch boundaries."""
    carryover: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, "stretch"):
        batch = pa.concat_batches([*carryover, chunk])
        group_starts = run_starts(batch["anchor"].to_numpy())
        reference_idx = group_starts[
            parent_indices(np.append(group_starts, batch.num_rows))
        ]
        matches = _match_batch(batch, reference_idx, min_words).slice(len(carryover))
        carryover = [batch.take(group_starts[-1:])]
        yield matches.filter(
            pc.greater(
                pc.add(matches["match_words"], matches["open"].value_lengths()), 0
            )
        )


def _match_batch(
    batch: pa.RecordBatch, reference_idx: np.ndarray, min_words: int
) -> pa.RecordBatch:
    words, offsets = split_words(batch["stretch"])
    hashes = hash_words(words)
    n_before = batch["lead_in"].to_numpy()
    doc_order = batch["doc_order"].to_numpy()
    anchor_pos = offsets[:-1] + n_before
    n_after = np.diff(offsets) - n_before
    left_len = _count_matching_words(
        hashes,
        anchor_pos - 1,
        anchor_pos[reference_idx] - 1,
        np.minimum(n_before, n_before[reference_idx]),
        -1,
    )
    right_len = _count_matching_words(
        hashes,
        anchor_pos,
        anchor_pos[reference_idx],
        np.minimum(n_after, n_after[reference_idx]),
        1,
    )

    # Skip open windows for anchors with only two seeds, since no third document can contain them.
    window_counts = np.where(
        batch["seeds"].to_numpy() > 2, np.diff(offsets) - min_words + 1, 0
    )
    row_idx = parent_indices(lengths_to_offsets(window_counts))
    shift = concat_ranges(np.zeros_like(window_counts), window_counts)
    is_open = (shift < (n_before - left_len)[row_idx]) | (
        shift + min_words > (n_before + right_len)[row_idx]
    )
    row_idx, shift = row_idx[is_open], shift[is_open]
    fingerprint = hash_ngrams(hashes, min_words)[offsets[row_idx] + shift].view(
        np.int64
    )
    open_windows = pa.StructArray.from_arrays(
        [shift.astype(np.int32), fingerprint], ["shift", "fingerprint"]
    )
    is_duplicate = (left_len + right_len >= min_words) & (
        doc_order > doc_order[reference_idx]
    )
    return pa.record_batch(
        {
            **{
                name: batch[name]
                for name in ("anchor", "doc_order", "text_no", "starts")
            },
            "match_start": (n_before - left_len).astype(np.int32),
            "match_words": np.where(is_duplicate, left_len + right_len, 0).astype(
                np.int32
            ),
            "open": to_list_array(
                open_windows,
                lengths_to_offsets(np.bincount(row_idx, minlength=batch.num_rows)),
            ),
        }
    )


def _count_matching_words(
    hashes: np.ndarray,
    starts: np.ndarray,
    reference_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count the consecutive matching words from each pair of start positions, moving in the direction of ``step``."""
    match_lengths = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while active.size:
        offset = step * match_lengths[active]
        active = active[
            hashes[starts[active] + offset] == hashes[reference_starts[active] + offset]
        ]
        match_lengths[active] += 1
        active = active[match_lengths[active] < max_lengths[active]]
    return match_lengths
