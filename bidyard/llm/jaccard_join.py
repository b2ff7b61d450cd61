"""Cluster documents by exact Jaccard similarity of their word shingles, using a join on token-combination prefixes.

Texts are deduplicated first. Texts that share a signature form a bucket, and no bucket is expanded into all its pairs.
Instead, members are verified against the most representative one, which connects a cluster of near-duplicates in
linear time. Only members still outside the bucket's largest component are then compared with the rest: pairwise in
small buckets and in tiles in large ones. A pair is skipped only if it is already connected or cannot reach the
threshold, so the components are the same as with an all-pairs comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, xxhash64

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.llm.components import connected_components
from bidyard.llm.corpus import DOC_KEY, DOC_ORDER, TEXT, TEXT_DIGEST, pack_rows_with_key
from bidyard.llm.shingle_sets import build_shingle_sets
from bidyard.llm.signatures import CLASS_LIMITS, PrefixScheme
from bidyard.llm.storage import Workspace, keep, with_row_id, workspace
from bidyard.llm.tiles import link_in_tiles
from bidyard.operators.joins import prepare_for_skew_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Buckets with more members than this are compared in tiles rather than pairwise.
_MAX_SMALL_BUCKET_SIZE = 32


def group_similar(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``threshold`` and label each with its connected component.

    Returns, per row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``component_rows``, ``is_first`` (whether the document is the component's representative) and ``doc_key``.
    Shingles are compared by 64-bit hashes of their words, with A to Z lower-cased.

    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has no words has no
    shingles and matches nothing. Long texts are not truncated. The threshold is inclusive. Rows that share an id are
    matched by text like any others, and duplicate rows each get the same result. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(10_000), class_limits)
    keyed_docs = documents.select(
        "doc_id",
        *aliased_columns(
            doc_key=DOC_KEY, doc_order=DOC_ORDER, digest=TEXT_DIGEST, text=TEXT
        ),
    )
    with workspace(documents.sparkSession) as ws:
        groups = keep(_group_texts(keyed_docs, shingle_words, scheme, ws))
    columns = aliased_columns(
        component_id="IF(n_shingles > 0, first_key.doc_id, doc_id)",
        component_rows="IF(n_shingles > 0, component_rows, 1)",
        is_first="n_shingles = 0 OR doc_key = first_key",
    )
    return (
        keyed_docs.drop("text")
        .join(groups, "digest")
        .select("doc_id", "n_shingles", *columns, "doc_key")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_similar`` component, preserving all columns.

    Rows with the same id and text are deduplicated to one row, even if they have no words.
    """
    representatives = (
        group_similar(documents, shingle_words, threshold)
        .filter("is_first")
        .select("doc_key")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = (
        pack_rows_with_key(documents)
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.join(
        representatives.hint("shuffle_hash"), "doc_key", "left_semi"
    ).select("row.*")


def _group_texts(
    keyed_docs: DataFrame, shingle_words: int, scheme: PrefixScheme, ws: Workspace
) -> DataFrame:
    """Return, per text ``digest``, its ``n_shingles`` and its component's row count and representative document key."""
    text_aggregates = aliased_columns(
        text="any_value(text)",
        copies="count(*)",
        first="min(struct(doc_order, doc_key))",
    )
    deduplicated = with_row_id(
        keyed_docs.groupBy("digest").agg(*text_aggregates), "text_no"
    )
    texts, metrics = ws.measure(
        deduplicated, size="coalesce(sum(octet_length(text)), 0)"
    )
    sets = ws.store(build_shingle_sets(texts, metrics["size"], shingle_words, scheme))
    roots = _cluster_similar_sets(
        sets.filter("shared IS NOT NULL"), scheme.threshold, ws
    )

    with_counts = texts.drop("text").join(
        sets.select("text_no", *aliased_columns(n_shingles="size")), "text_no"
    )
    labelled = ws.store(_with_component(with_counts, roots))
    component_aggregates = aliased_columns(
        component_rows="sum(copies)", first_key="min(first).doc_key"
    )
    components = prepare_for_skew_join(
        labelled.groupBy("component").agg(*component_aggregates)
    )
    return labelled.join(components, "component").select(
        "digest", "n_shingles", "component_rows", "first_key"
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, ws: Workspace
) -> DataFrame:
    """Return the connected components of the similarity graph over ``sets``."""
    entries = ws.store(_build_bucket_entries(sets, threshold))
    non_leaders = entries.filter("text_no != leader.text_no")
    candidates = non_leaders.filter(
        _meets_threshold("least(reach, leader.reach)", "size + leader.size", threshold)
    )
    leader_pairs = candidates.select(
        *aliased_columns(one="text_no", other="leader.text_no")
    )
    roots = connected_components(_verify_pairs(leader_pairs, sets, threshold), ws)

    members = non_leaders.filter("members > 2").select(
        "signature", "text_no", "size", "reach"
    )
    unresolved = _find_multi_component_buckets(
        ws.store(_with_component(members, roots))
    )
    unresolved, bucket_metrics = ws.measure(unresolved, crowded="count(crowd)")
    edges = _verify_pairs(
        _cross_component_pairs(unresolved.filter("crowd IS NULL"), threshold),
        sets,
        threshold,
    )
    if bucket_metrics["crowded"]:
        large_buckets = unresolved.filter("crowd IS NOT NULL").select(
            "crowd", "text_no", "size", "component", "is_stray"
        )
        edges = edges.union(
            ws.store(link_in_tiles(large_buckets.distinct(), sets, threshold, ws))
        )
    edges, edge_metrics = ws.measure(edges, links="count(*)")
    return (
        connected_components(edges.union(roots), ws) if edge_metrics["links"] else roots
    )


def _build_bucket_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the signatures on which each set could match, with their bucket's ``leader`` and count of ``members``.

    The leader is the set with the fewest rarer shingles before this signature, i.e. the least edited one.
    """
    postings = sets.select("text_no", "size", inline(arrays_zip("signature", "reach")))
    leader = "min(struct(size - reach AS rarer, text_no, size, reach))"
    buckets = postings.groupBy("signature").agg(
        *aliased_columns(members="count(*)", smallest="min(size)", leader=leader)
    )
    joined = postings.join(
        prepare_for_skew_join(buckets.filter("members > 1")), "signature"
    )
    return joined.filter(_meets_threshold("reach", "size + smallest", threshold)).drop(
        "smallest"
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, flagging those outside the largest as ``is_stray``.

    A cluster of near-duplicates produces many similar buckets, so large buckets with the same largest component and
    the same first member are merged under one ``crowd`` key.
    """
    component_sizes = members.groupBy("signature", "component").agg(
        *aliased_columns(share="count(*)", first="min(text_no)")
    )
    largest_component = "max(struct(share, component)).component"
    group_key = f"IF(sum(share) > {_MAX_SMALL_BUCKET_SIZE}, xxhash64({largest_component}, min(first)), NULL)"
    buckets = component_sizes.groupBy("signature").agg(
        *aliased_columns(components="count(*)", main=largest_component, crowd=group_key)
    )
    joined = members.join(
        prepare_for_skew_join(buckets.filter("components > 1")), "signature"
    )
    return with_expressions(joined, is_stray="component != main").drop(
        "components", "main"
    )


def _cross_component_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each member outside a small bucket's largest component with the bucket's members in other components."""
    is_canonical_pair = "(NOT mate.is_stray OR stray.component < mate.component)"
    can_match = _meets_threshold(
        "least(stray.reach, mate.reach)", "stray.size + mate.size", threshold
    )
    joined = (
        members.filter("is_stray")
        .alias("stray")
        .join(members.alias("mate"), "signature")
    )
    pairs = joined.filter(f"{is_canonical_pair} AND {can_match}")
    return pairs.select(*aliased_columns(one="stray.text_no", other="mate.text_no"))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (``one``, ``other``) pairs whose Jaccard similarity is at least ``threshold``."""

    def select_side(name: str) -> DataFrame:
        return sets.select(
            *aliased_columns(
                **{name: "text_no", f"{name}_size": "size", f"{name}_shared": "shared"}
            )
        )

    joined = (
        pairs.distinct()
        .join(select_side("one"), "one")
        .join(select_side("other"), "other")
    )
    overlap = "size(array_intersect(one_shared, other_shared))"
    return joined.filter(
        _meets_threshold(overlap, "one_size + other_size", threshold)
    ).select("one", "other")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "text_no"), "text_no", "left")
    return with_expressions(joined, component="coalesce(root, text_no)").drop("root")


def _meets_threshold(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Return an integer-only SQL predicate for whether two sets with this overlap meet the Jaccard threshold."""
    return f"{threshold.numerator + threshold.denominator}L * {overlap} >= {threshold.numerator}L * ({size_sum})"
