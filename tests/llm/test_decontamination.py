"""Tests that leak detection matches a brute-force search of all windows and preserves clean documents."""

import math
import random
from collections import Counter

import pytest

from bidyard.functions.formulas import aliased_columns
from bidyard.llm.corpus import TEXT
from bidyard.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_documents,
    shingle_hashes,
)
from bidyard.llm.simhash import hamming_join
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    in_order,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
    text,
)

ITEM_SCHEMA = "item_id long, text string"


def collect_shingle_hashes(df, id_column):
    return [
        tuple(row)
        for row in df.select(
            id_column, *aliased_columns(shingles=shingle_hashes(TEXT, 3))
        ).collect()
    ]


def find_leaks_brute_force(docs, items, config):
    frequencies = Counter(
        shingle
        for hashes in {tuple(hashes) for _, hashes in items}
        for shingle in set(hashes)
    )

    def total_weight(shingles):
        return sum(math.ceil(8 / max(frequencies[shingle], 1)) for shingle in shingles)

    def simhash(shingles):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * total_weight(s for s in shingles if s >> bit & 1)
            > total_weight(shingles)
        )

    for doc_id, doc_shingles in docs:
        for item_id, item_shingles in items:
            candidates = []
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window = set(doc_shingles[start : start + len(item_shingles)])
                intersection_weight = total_weight(window & set(item_shingles))
                union_weight = total_weight(window | set(item_shingles))
                if (
                    intersection_weight
                    and 100 * intersection_weight
                    >= config.min_similarity_percent * union_weight
                ):
                    candidates.append(
                        (
                            intersection_weight / union_weight,
                            -start,
                            (simhash(window) ^ simhash(set(item_shingles))).bit_count(),
                        )
                    )
            if matches := [
                candidate for candidate in candidates if candidate[2] <= config.radius
            ]:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1], max(matches)[
                    2
                ]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6), (9, 5)])
def test_hamming_join_finds_all_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 3 - 1))
        for n in range(600)
    ]
    probes = [targets[i % 20] ^ mask for i, mask in enumerate(flip_masks)]

    def make_fingerprint_df(id_column, fingerprints):
        rows = [(i, 0, value - 2**63) for i, value in enumerate(fingerprints)]
        return create_local_dataframe(
            spark, rows, f"{id_column} long, size int, fingerprint long"
        )

    matches_df = hamming_join(
        make_fingerprint_df("probe", probes),
        make_fingerprint_df("target", targets),
        "size",
        radius,
        blocks,
    )
    all_pairs = [
        (p, t, (probe ^ target).bit_count())
        for p, probe in enumerate(probes)
        for t, target in enumerate(targets)
    ]
    assert collect_sorted_rows(matches_df, "probe", "target", "distance") == in_order(
        pair for pair in all_pairs if pair[2] <= radius
    )


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(min_similarity_percent=35, radius=13, blocks=7),
    ],
)
def test_find_leaks_matches_brute_force(spark, search):
    template = generate_words("template", 6)
    items = [
        [
            *template[: 6 * (item_id % 2)],
            *generate_words(item_id, 10 + 4 * (item_id % 5)),
        ]
        for item_id in range(10)
    ]
    leaks = [apply_random_edits(items[n % 10], n, n % 6) for n in range(90)]
    rows = [
        (
            n,
            [
                *generate_words(-n, n % 4 * 9),
                *leak,
                *generate_words(n + 0.5, n % 3 * 7),
            ],
        )
        for n, leak in enumerate(leaks)
    ]
    rows += [
        (100, items[4][3:]),
        (101, items[0] * 3 + items[1]),
        (102, template + generate_words("other", 12)),
    ]
    docs_df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    benchmark_df = documents(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    expected = in_order(
        find_leaks_brute_force(
            collect_shingle_hashes(docs_df, "doc_id"),
            collect_shingle_hashes(benchmark_df, "item_id"),
            search,
        )
    )
    leaks_df = find_leaks(docs_df, benchmark_df, search)
    assert (
        collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "similarity", "start", "distance"
        )
        == expected
    )
    assert 40 < len(expected) < len(rows) and 102 not in {leak[0] for leak in expected}


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_large):
    question = text("question", 25)
    reformatted_question = "\n".join(f"{word.upper()}!" for word in question.split())
    contaminated_rows = [
        (1, f"{text('long', 30_000)} {question}"),
        (2, reformatted_question),
        (2, reformatted_question),
        (None, question),
        (960, question),
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    items = [
        (7, question),
        (7, question),
        (None, question),
        (8, None),
        (9, ""),
        (10, "two words"),
    ]
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    flags = collect_sorted_rows(
        flag_documents(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "similarity",
    )
    assert flags == in_order(
        [
            *((i, False, 0, 0.0) for i, _ in make_edge_case_rows()),
            *((i, True, 2, 1.0) for i, _ in contaminated_rows),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == in_order(make_edge_case_rows())


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, text(1, 30))]
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, []), documents(spark, rows, ITEM_SCHEMA))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, rows), documents(spark, [], ITEM_SCHEMA))
        )
        == []
    )
