"""Tests comparing DataFrame operators with NumPy and plain Python on the small- and large-table code paths."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from bidyard.operators.distributions import (
    HistogramSpec,
    correlations,
    compute_histograms,
    estimate_kernel_density,
)
from bidyard.operators.grouping import dense_codes, first_per_key, compute_group_modes
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.quantiles import (
    Quantile,
    collect_global_quantiles,
    compute_quantiles,
)
from bidyard.operators.ranking import with_rank, with_running_total
from bidyard.operators.sampling import exact_sample, with_split
from bidyard.runtime import BROADCAST_BYTES, create_local_dataframe
from tests.support import get_physical_plan

QUANTILES = (0, 0.005, 0.25, 0.5, 0.995, 1)


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_dataframe(spark, rows, "k string, v double")


def make_listings_df(spark, count, *columns):
    return spark.range(count).selectExpr(
        "concat('L', id) AS listing_id", "id", *columns
    )


def test_quantiles_are_exact_across_distributions(spark, either_size):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(10, 2, 3001),
        "signed": np.append(rng.normal(0, 1, 500), [0.0, -0.0]),
        "crowded": 1e6 + np.arange(2000) * 1e-9,
        "tied": rng.choice([5.0, 5.01, 7.0], 1000),
        "extreme": [-1e308, -5e-324, 5e-324, 1.0, 1e308],
        "single": [4.0],
    }
    df = make_grouped_df(spark, {**groups, "no values": [None], None: [1.0]})
    specs = {f"q{i}": Quantile("v", fraction) for i, fraction in enumerate(QUANTILES)}
    actual = {
        key: quantiles
        for key, *quantiles in compute_quantiles(df, ["k"], specs).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, QUANTILES), rel=1e-15, abs=1e-15
        )


def test_quantile_search_handles_resolved_and_unresolved_columns_together(
    spark, either_size
):
    df = make_listings_df(
        spark, 1000, "id % 2 AS flag", "1e6 + id AS crowded", "double(NULL) AS unknown"
    )
    actual = collect_global_quantiles(
        df, {name: Quantile(name) for name in ("flag", "unknown", "crowded")}
    )
    assert actual == {"flag": 0.5, "unknown": None, "crowded": 1e6 + 499.5}


def test_quantile_weights_act_as_frequencies(spark, either_size):
    df = create_local_dataframe(
        spark, [(1.0, 100), (1.001, 1), (3.0, 101), (None, 50)], "v double, w bigint"
    )
    assert collect_global_quantiles(df, {"median": Quantile("v")}, weight="w") == {
        "median": pytest.approx(2.0005)
    }


def test_running_totals_and_ranks_continue_across_partitions(spark, either_size):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randrange(5))
        for position in range(300)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "k string, place int, amount int"
    )
    totals_df = with_running_total(df, "total", "amount", ["place"], keys=["k"])
    for key, position, _, total, rank in with_rank(
        totals_df, "rank", [desc("place")]
    ).collect():
        assert total == sum(
            amount
            for row_key, row_position, amount in rows
            if row_key == key and row_position <= position
        )
        assert rank == len(rows) - position


def test_lookup_join_keeps_each_row_exactly_once(spark, either_size):
    df = make_listings_df(
        spark, 900, "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup = Lookup.store(spark.range(500).selectExpr("id AS k", "-id AS found"), ["k"])
    joined_rows = join_lookups(df, lookup).collect()
    assert sorted(row.id for row in joined_rows) == list(range(900))
    assert all(
        row.found == (-row.k if row.k is not None and row.k < 500 else None)
        for row in joined_rows
    )


def test_shuffle_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    df = make_listings_df(spark, 24000, "IF(id % 4 = 0, id, 0) AS k")
    lookup = Lookup.store(
        spark.range(24000).selectExpr("id AS k", "id AS found"), ["k"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in join_lookups(df, lookup)
            .select(spark_partition_id(), "found")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 0.3 * 24000


def test_lookup_is_broadcast_only_below_size_threshold(spark, capsys):
    df = make_listings_df(spark, 10, "id AS k")
    lookup = Lookup.store(
        spark.range(10).selectExpr("id AS k", "repeat('x', 1000) AS text"), ["k"]
    )
    assert "SortMergeJoin" not in get_physical_plan(join_lookups(df, lookup), capsys)
    spark.conf.set(BROADCAST_BYTES, "5000")
    try:
        assert "SortMergeJoin" in get_physical_plan(join_lookups(df, lookup), capsys)
    finally:
        spark.conf.unset(BROADCAST_BYTES)


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("a", 9, "late"), ("a", 2, None), ("b", 5, "only")],
        "k string, at int, text string",
    )
    assert sorted(map(tuple, first_per_key(df, ["k"], "at").collect())) == [
        ("a", 2, None),
        ("b", 5, "only"),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = make_grouped_df(spark, {"a": [3.0, 3.0, 2.0, 2.0, 1.0, None, None, None]})
    assert compute_group_modes(df, ["k"], "v", "mode").table.first().mode == 2.0


def test_dense_codes_follow_code_point_order(spark, either_size):
    words = ["", " ", "Z", "a", "é", "ｚ", "𝒵", *(f"w{i}" for i in range(100))]
    df = create_local_dataframe(
        spark, [(word,) for word in [*words, *words, None]], "word string"
    )
    assert dict(dense_codes(df, "word", "code").table.collect()) == {
        word: i for i, word in enumerate(sorted(words))
    }


def test_split_sizes_are_within_one_row_for_every_stratum_size(spark, either_size):
    df = make_listings_df(
        spark, 200 * 201 // 2, "int(sqrt(2 * id + 0.25D) + 0.5D) AS size"
    )
    counts = Counter((row.size, row.split) for row in with_split(df, "size").collect())
    for size in range(1, 201):
        for split, fraction in (("train", 0.7), ("validation", 0.15), ("test", 0.15)):
            assert abs(counts[size, split] - fraction * size) <= 1


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    df = make_listings_df(spark, 10000)

    def get_train_ids(input_df, seed):
        return {
            row.id
            for row in with_split(input_df, "0", seed)
            .where("split = 'train'")
            .collect()
        }

    train_ids = get_train_ids(df, 42)
    assert train_ids == get_train_ids(df.repartition(7), 42) != get_train_ids(df, 43)
    assert all(
        abs(count - 700) < 5 * 14.5
        for count in Counter(row_id // 1000 for row_id in train_ids).values()
    )


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = make_listings_df(spark, 50000)
    sampled_ids = {row.id for row in exact_sample(df, 1000).collect()}
    assert len(sampled_ids) == 1000
    assert sampled_ids == {
        row.id for row in exact_sample(df.repartition(5), 1000).collect()
    }
    assert all(
        abs(count - 100) < 5 * 9.5
        for count in Counter(row_id // 5000 for row_id in sampled_ids).values()
    )
    assert exact_sample(make_listings_df(spark, 30), 1000).count() == 30


@pytest.mark.parametrize("values", [[0.0, 1.0, 2.0, 2.0, 7.9, 8.0], [3.0, 3.0]])
def test_histograms_match_numpy(spark, values):
    df = make_grouped_df(spark, {"a": [*values, None]})
    actual = (
        compute_histograms(df, {"v": HistogramSpec("v", 8)}, "size")
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(values, 8)
    assert [row.size for row in actual] == counts.tolist()
    assert [row.bin_start for row in actual] == pytest.approx(edges[:-1])


def test_density_estimates_match_exact_kde(spark, either_size):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": rng.lognormal(10, 1, 4000),
        "two": np.array([1.0, 5.0]),
        "lumpy": rng.choice(3, 999) * 1.0,
    }
    df = make_grouped_df(spark, {**groups, "constant": [2.0, 2.0]})
    actual = (
        estimate_kernel_density(df, "k", "v", 200, row_id="v")
        .toPandas()
        .sort_values("point")
    )
    assert set(actual.k) == set(groups)
    for key, values in groups.items():
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 200
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        assert actual[actual.k == key].position.to_numpy() == pytest.approx(grid)
        assert actual[actual.k == key].density.to_numpy() == pytest.approx(
            expected, abs=2e-4 * expected.max()
        )


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(3, 400))
    pdf = pd.DataFrame(
        {"a": noise[0], "b": 1e8 + noise[0] + noise[1], "c": noise[2], "flat": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = create_local_dataframe(
        spark,
        pdf.replace(np.nan, None).values,
        "a double, b double, c double, flat double",
    )
    actual = {
        row[:2]: row[2:]
        for row in correlations(df, [("a", "b"), ("c", "b"), ("a", "flat")]).collect()
    }
    for x, y in [("a", "b"), ("c", "b")]:
        assert actual[x, y] == (
            len(pdf[[x, y]].dropna()),
            pytest.approx(pdf[x].corr(pdf[y]), abs=1e-9),
        )
    assert actual["a", "flat"][1] is None
