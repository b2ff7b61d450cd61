"""Detect exact or lightly edited benchmark items in documents, to keep evaluation data out of the training set.

A window of an item's size slides over each document one word at a time. The window leaks the item if their SimHash
fingerprints are within a Hamming radius and their weighted Jaccard similarity reaches a threshold. Shingles shared by
many items are down-weighted, so boilerplate such as a common question prefix is not evidence of a leak.

Windows with too few benchmark shingles cannot reach the threshold regardless of their fingerprint, so they are pruned
before fingerprinting. Pruning is lossless: the result is the same as fingerprinting every window. Only built-in
Spark SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, inline, posexplode_outer

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.llm.corpus import DOC_KEY, TEXT, let, exclude_documents
from bidyard.llm.sieve import bloom_prefilter
from bidyard.llm.simhash import fingerprint, hamming_join
from bidyard.llm.storage import keep, with_row_id, workspace
from bidyard.operators.joins import Lookup, join_lookups

# Weight of a shingle found in at most one item. A shingle found in n items gets 1/n of this, rounded up.
FULL_WEIGHT = 8
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection settings. The number of ``blocks`` affects performance only, not the result."""

    shingle_words: int = 3
    min_similarity_percent: int = 60
    radius: int = 17
    blocks: int = 6


DEFAULT_CONTAMINATION_CONFIG = ContaminationConfig()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Return each document's best-matching window for every ``benchmark`` item (``item_id``, ``text``) it leaks.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``distance`` in bits, the window's ``start`` and ``n_words``, and
    ``doc_key``. Words are lower-cased runs of letters and digits, so matching ignores case and punctuation.

    A document or item whose text is null or shorter than a shingle matches nothing. A document shorter than an item is
    a single window; long documents are searched in full. The threshold is inclusive, and ties go to the earliest
    window. Duplicate rows in either input count once, and null or duplicate ids are preserved. If either input is
    empty, no rows are returned.
    """
    if not 0 < config.min_similarity_percent <= 100:
        raise ValueError("The least similarity must be from 1 to 100 percent.")
    shingles = shingle_hashes(TEXT, config.shingle_words)
    with workspace(documents.sparkSession) as ws:
        shingled = (
            benchmark.select("item_id", *aliased_columns(shingles=shingles))
            .distinct()
            .filter("size(shingles) > 0")
        )
        items = ws.store(with_row_id(_deduplicate_shingles(shingled), "item_no"))
        weights = _shingle_weights(items)
        by_item = _with_shingle_weights(items, "item_no", weights).groupBy(
            "item_no", "size"
        )
        weighted_shingles = "collect_list(struct(weight, shingle))"
        item_fingerprints = ws.store(
            by_item.agg(
                *_signature_aggregates(), *aliased_columns(weighted=weighted_shingles)
            )
        )

        prefilter = _build_prefilter(
            items, item_fingerprints, config.min_similarity_percent
        )
        windows = ws.store(
            with_row_id(_prefilter_windows(documents, shingles, prefilter), "window_no")
        )
        window_fingerprints = (
            _with_shingle_weights(windows, "window_no", weights)
            .groupBy("window_no", "size")
            .agg(*_signature_aggregates())
        )
        targets = item_fingerprints.select("item_no", "size", "fingerprint")
        candidates = hamming_join(
            window_fingerprints, targets, "size", config.radius, config.blocks
        )

        scored = _with_similarity(
            candidates.join(windows.drop("size"), "window_no"), items, item_fingerprints
        )
        leaks = scored.filter(
            f"100 * common >= {config.min_similarity_percent} * either"
        )
        n_words = f"n_shingles + {config.shingle_words - 1}"
        window = f"struct(common / either AS similarity, distance, start, {n_words} AS n_words)"
        aggregates = aliased_columns(
            best=f"max_by({window}, struct(common / either, -start))"
        )
        best_matches = leaks.groupBy("doc_key", "item_id").agg(*aggregates)
        return keep(
            best_matches.select("doc_key.doc_id", "item_id", "best.*", "doc_key")
        )


def flag_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Return per row: ``contaminated``, the ``n_items`` leaked, and the best match's ``item_id`` and ``similarity``."""
    best_item_id = "min(struct(-similarity AS gap, item_id)).item_id"
    aggregates = aliased_columns(
        n_items="count(*)", item_id=best_item_id, similarity="max(similarity)"
    )
    leak_summary = (
        find_leaks(documents, benchmark, config).groupBy("doc_key").agg(*aggregates)
    )
    doc_keys = documents.select("doc_id", *aliased_columns(doc_key=DOC_KEY))
    joined = doc_keys.join(
        Lookup.store(leak_summary, ["doc_key"]).for_join(), "doc_key", "left"
    )
    flags = aliased_columns(
        contaminated="n_items IS NOT NULL", n_items="coalesce(n_items, 0)"
    )
    return joined.select(
        "doc_id",
        *flags,
        "item_id",
        *aliased_columns(similarity="coalesce(similarity, 0)"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))


def shingle_hashes(text: str, width: int) -> str:
    """Return a SQL expression for the 64-bit hash of every shingle of ``width`` words, in text order."""
    words = ", ".join(f"words[place + {offset}]" for offset in range(width))
    starts = f"slice(words, 1, greatest(size(words) - {width - 1}, 0))"
    hashes = f"transform({starts}, (ignored, place) -> xxhash64({words}))"
    return let(
        "words", f"regexp_extract_all(lower({text}), {literal(_WORD)}, 0)", hashes
    )


def _deduplicate_shingles(items: DataFrame) -> DataFrame:
    return with_expressions(
        items, size="size(shingles)", shingles="array_distinct(shingles)"
    )


def _shingle_weights(items: DataFrame) -> Lookup:
    """Build a lookup of reduced weights for shingles shared by several items. Items with the same words count once."""
    exploded = (
        items.select("shingles").distinct().select(explode("shingles").alias("shingle"))
    )
    shared = exploded.groupBy("shingle").count().filter("count > 1")
    return Lookup.store(
        shared.select(
            "shingle", *aliased_columns(weight=f"ceil({FULL_WEIGHT} / count)")
        ),
        ["shingle"],
    )


def _with_shingle_weights(sets: DataFrame, id_col: str, weights: Lookup) -> DataFrame:
    exploded = sets.select(id_col, "size", explode("shingles").alias("shingle"))
    return with_expressions(
        join_lookups(exploded, weights, row_id=id_col),
        weight=f"coalesce(weight, {FULL_WEIGHT})",
    )


def _signature_aggregates() -> list[Column]:
    return aliased_columns(
        fingerprint=fingerprint("shingle", "weight"), total="sum(weight)"
    )


def _build_prefilter(
    items: DataFrame, item_fingerprints: DataFrame, min_percent: int
) -> Lookup:
    """Build a lookup of the shingles for each item size, with the minimum hits (``needed``) for a window to match."""
    min_hits = item_fingerprints.groupBy("size").agg(
        *aliased_columns(
            needed=f"ceil({min_percent} * min(total) / {100 * FULL_WEIGHT})"
        )
    )
    exploded = items.select(explode("shingles").alias("shingle"), "size").distinct()
    return Lookup.store(
        join_lookups(exploded, Lookup.store(min_hits, ["size"]), row_id="shingle"),
        ["shingle"],
    )


def _prefilter_windows(
    documents: DataFrame, shingles: str, prefilter: Lookup
) -> DataFrame:
    """Return the shingle set of each window that shares enough shingles with the benchmark items of its size."""
    texts = documents.select(*aliased_columns(doc_key=DOC_KEY, text="text"))
    positions = with_expressions(texts, all=shingles).select(
        "doc_key", posexplode_outer("all").alias("place", "shingle")
    )
    grouped = positions.join(prefilter.for_join(), "shingle").groupBy(
        "doc_key", "size", "needed"
    )
    hits = grouped.agg(*aliased_columns(hits="sort_array(collect_set(place))")).filter(
        "size(hits) >= needed"
    )
    # A window whose first hit is this one must start after the previous hit and extend to the last required hit.
    earliest = (
        "greatest(hits[int(at + needed - 1)] - size + 1, get(hits, at - 1) + 1, 0)"
    )
    starts_for_hit = (
        f"(hit, at) -> IF({earliest} <= hit, sequence({earliest}, hit), array())"
    )
    starts = f"flatten(transform(slice(hits, 1, int(size(hits) - needed + 1)), {starts_for_hit}))"
    plans = hits.groupBy("doc_key").agg(
        *aliased_columns(plans=f"collect_list(struct(size, {starts} AS starts))")
    )

    plan_lookup = Lookup.store(plans, ["doc_key"])
    candidates = (
        bloom_prefilter(texts, plan_lookup)
        .suspects.join(plan_lookup.for_join(), "doc_key")
        .dropDuplicates(["doc_key"])
    )
    starts_by_size = with_expressions(candidates, all=shingles).select(
        "doc_key", "all", inline("plans")
    )
    clamped_starts = "array_distinct(transform(starts, start -> least(start, greatest(size(all) - size, 0))))"
    windows = with_expressions(starts_by_size, starts=clamped_starts).select(
        "doc_key", "size", "all", explode("starts").alias("start")
    )
    columns = aliased_columns(
        n_shingles="least(size, size(all))",
        shingles="array_distinct(slice(all, start + 1, size))",
    )
    return windows.select("doc_key", "size", "start", *columns)


def _with_similarity(
    candidates: DataFrame, items: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Add the weights of the intersection (``common``) and union (``either``) of the window's and item's shingles."""
    weight_group = "weight -> struct(weight, filter(weighted, one -> one.weight = weight).shingle AS shingles)"
    weight_columns = aliased_columns(
        item_total="total",
        layers=f"transform(array_distinct(weighted.weight), {weight_group})",
    )
    weighted_items = item_fingerprints.join(items, "item_no").select(
        "item_no", "item_id", *weight_columns
    )
    pairs = candidates.join(
        Lookup.store(weighted_items, ["item_no"]).for_join(), "item_no"
    )
    merge_fn = "(so_far, layer) -> so_far + layer.weight * size(array_intersect(layer.shingles, shingles))"
    return with_expressions(
        with_expressions(pairs, common=f"aggregate(layers, 0L, {merge_fn})"),
        either="total + item_total - common",
    )
