"""Tests that the Jaccard similarity join finds the same components as an all-pairs comparison."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from bidyard.llm import tiles
from bidyard.llm.jaccard_join import drop_near_duplicates, group_similar
from bidyard.llm.signatures import PrefixScheme
from bidyard.llm.storage import workspace
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    in_order,
    find_connected_components,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
    text,
    tokenize_words,
)


def shingles(content, width):
    words = tokenize_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_expected_components(rows, width, threshold):
    rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    shingle_sets = [shingles(content, width) for _, content in rows]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(range(len(rows)), 2)
    roots = find_connected_components(
        [
            (a, b)
            for a, b in pairs
            if 0
            < len(shingle_sets[a] & shingle_sets[b])
            >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
        ]
    )
    return in_order(
        (doc_id, len(shingle_sets[i]), rows[roots.get(i, i)][0])
        for i, (doc_id, _) in enumerate(rows)
    )


def assert_matches_reference(spark, rows, width, threshold, **options):
    groups_df = group_similar(documents(spark, rows), width, threshold, **options)
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == compute_expected_components(rows, width, threshold)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
@pytest.mark.parametrize("class_limits", [(), (1,), (3, 12), (1, 2, 20)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    threshold, class_limits
):
    rng = random.Random(threshold)
    scheme = PrefixScheme(Fraction(threshold), class_limits)
    universe = [rng.randrange(-(2**63), 2**63) for _ in range(120)]
    bases = [rng.sample(universe, size) for size in (1, 2, 3, 5, 8, 9, 16, 18, 33, 70)]
    token_sets = [
        {*rng.sample(base, max(len(base) - n % 3, 1)), *rng.sample(universe, n % 2)}
        for base in bases
        for n in range(14)
    ]
    frequencies = Counter(token for tokens in token_sets for token in tokens)
    signatures = []
    for tokens in token_sets:
        shared_tokens = sorted(token for token in tokens if frequencies[token] > 1)
        signatures.append(
            scheme.signatures(
                len(tokens),
                np.array(shared_tokens),
                np.array([frequencies[token] for token in shared_tokens]),
            )
        )
    for (left, left_signatures), (right, right_signatures) in combinations(
        zip(token_sets, signatures, strict=True), 2
    ):
        min_overlap = (
            scheme.threshold / (1 + scheme.threshold) * (len(left) + len(right))
        )
        if len(left & right) >= min_overlap:
            assert any(
                min(left_signatures[signature], right_signatures[signature])
                >= min_overlap
                for signature in left_signatures.keys() & right_signatures.keys()
            )


def test_frequent_tokens_produce_only_a_bounded_number_of_composite_signatures():
    tokens = np.sort(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    signatures = PrefixScheme(Fraction(9, 10)).signatures(
        len(tokens), tokens, np.full(len(tokens), 10**6)
    )
    assert 2000 < len(signatures) < len(tokens) and not signatures.keys() & set(
        tokens.tolist()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "class_limits"),
    [(3, 0.9, (32, 1024)), (5, 0.8, (2, 6)), (1, 0.6, (1, 3))],
)
def test_matches_reference_on_near_duplicate_clusters_and_chains(
    spark, width, threshold, class_limits
):
    texts = []
    for cluster, length in enumerate([4, 9, 30, 64, 70, 130, 260]):
        base = mutated = generate_words(cluster, length, 400)
        for member in range(20):
            mutated = (
                apply_random_edits(mutated, 100 * cluster + member, 1, 400) or base
            )
            texts += [mutated, apply_random_edits(base, member, member % 4, 400)]
    random.Random(0).shuffle(texts)
    assert_matches_reference(
        spark,
        list(enumerate(map(" ".join, texts))),
        width,
        threshold,
        class_limits=class_limits,
    )


def test_matches_reference_on_large_group_near_threshold(spark, as_if_large):
    base = generate_words("base", 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(base, doc_id, doc_id % 5, vocabulary=2)))
        for doc_id in range(600)
    ]
    assert_matches_reference(spark, rows, 3, 0.9)


def test_tiled_join_links_large_bucket_without_central_document(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_SHINGLES_PER_PRODUCT", 64)
    rng = random.Random(0)
    base = generate_words("base", 200)
    rows = []
    for doc_id in range(400):
        replaced_positions = rng.sample(range(5, 195), rng.choice([2, 3, 3, 3]))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}" if i in replaced_positions else word
                    for i, word in enumerate(base)
                ),
            )
        )
    assert (
        20
        < len(
            {component for *_, component in compute_expected_components(rows, 3, 0.9)}
        )
        < 350
    )
    assert_matches_reference(spark, rows, 3, 0.9)


def test_tiles_with_empty_side_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SIDE_WEIGHTS", (1, 1))
    chain = [(0, i, 4, i, i % 2 == 1, list(range(i, i + 4))) for i in range(8)]
    schema = "crowd long, text_no long, size long, component long, is_stray boolean, shared array<long>"
    chain_df = create_local_dataframe(spark, chain, schema)
    with workspace(spark) as ws:
        edges = tiles.link_in_tiles(
            chain_df.drop("shared"), chain_df, Fraction(3, 5), ws
        ).collect()
    assert find_connected_components(edges) == dict.fromkeys(range(8), 0)


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11])),
        (3, " ".join(words[2:])),
        (4, "TWO\nwords"),
        (5, ""),
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            *rows,
            (6, "École"),
            (7, "école"),
            (8, text("long", 30_000) + " more"),
        ],
        3,
        0.9,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = text("base", 200)
    other_text = text("other", 50)
    rows = [
        (5, base_text),
        (3, base_text + " more"),
        (3, base_text + " more"),
        (None, base_text),
        (3, other_text),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == in_order(
        [(3, base_text + " more"), (3, other_text), (8, None), (9, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert_matches_reference(spark, [], 3, 0.9)
