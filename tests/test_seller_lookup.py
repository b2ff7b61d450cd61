"""Physical plan tests for building a large seller lookup table and joining it to listings."""

import math
from collections import Counter

from bidyard.operators import joins
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.plans import features
from bidyard.runtime import BROADCAST_BYTES, session_setting, shuffle_partitions
from tests.support import get_physical_plan


def test_large_lookup_join_bounds_partition_size_without_sorting(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_BYTES_PER_SHARE", 1000)
    df = spark.range(3000).selectExpr(
        "id AS listing_id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup = Lookup.store(
        spark.range(500).selectExpr("nullif(id, 0) AS k", "-id AS found"), ["k"]
    )
    with session_setting(spark, BROADCAST_BYTES, "5000"):
        joined = join_lookups(df, lookup).select("listing_id", "found")
    assert "Sort" not in get_physical_plan(joined, capsys)
    assert (
        joined.rdd.getNumPartitions()
        == math.ceil(lookup.size_bytes / 1000)
        > shuffle_partitions(spark)
    )
    expected = [
        (listing_id, -key if key and key < 500 else None)
        for listing_id, key in df.collect()
    ]
    assert sorted(map(tuple, joined.collect())) == expected


def test_collected_quarter_lists_are_not_shuffled(spark, capsys):
    df = spark.range(100).selectExpr("id % 3 AS seller_id", "id % 7 AS _quarter")
    activity = features._aggregate_quarterly_activity(
        df, {"seller_listings": "count(*)"}
    )
    _, plan_between_aggregates, *_ = get_physical_plan(activity, capsys).split(
        "ObjectHashAggregate"
    )
    assert "Exchange" not in plan_between_aggregates
    expected = {
        seller_id: Counter(i % 7 for i in range(seller_id, 100, 3))
        for seller_id in range(3)
    }
    assert {
        row.seller_id: row.seller_quarters for row in activity.collect()
    } == expected
