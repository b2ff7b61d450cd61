"""Tests that resharding preserves all rows, balances shards, and minimizes data movement and rewrites."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidyard.errors import ConstraintError
from bidyard.llm.resharding import Shards, equal_capacities, reshard
from bidyard.llm.transfers import plan_transfers
from tests.llm.corpora import (
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    text,
    write_parquet,
)


def load_shards(spark, input_dir, rows_by_file):
    for file_index, rows in enumerate(rows_by_file):
        write_parquet(input_dir / f"part {file_index}.parquet", rows)
    return Shards.of_files(spark.read.parquet(str(input_dir)))


def collect_shard_rows(shards):
    """Return each shard's (doc_id, size) pairs in slot order, asserting that slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for shard, slot, doc_id, content in sorted(
        collect_sorted_rows(shards.read(), "shard", "slot", "row.doc_id", "row.text")
    ):
        assert slot == len(rows_by_shard[shard])
        rows_by_shard[shard].append((doc_id, len((content or "").encode()) + 16))
    return rows_by_shard


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), max_size=9),
    st.integers(1, 9),
    st.lists(st.sampled_from("abc"), min_size=9),
)
def test_transfers_minimize_total_and_cross_zone_bytes(
    source_sizes, num_shards, zone_names
):
    sizes = dict(enumerate(source_sizes))
    zones = dict(enumerate(zone_names))
    capacities = equal_capacities(sum(source_sizes), num_shards)
    transfers = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    surplus_by_zone = Counter()
    for source_shard, target_shard, size in transfers:
        sent[source_shard] += size
        received[target_shard] += size
    for shard, zone in zones.items():
        surplus_by_zone[zone] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert (sent, received) == (Counter(sizes), Counter(capacities))
    assert (
        sum(size for source, target, size in transfers if source != target)
        == (Counter(sizes) - Counter(capacities)).total()
    )
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == (+surplus_by_zone).total()
    )


def test_transfer_count_is_linear_in_shard_count():
    sizes = {shard: 1000 + shard % 97 for shard in range(20_000)}
    assert (
        len(plan_transfers(sizes, equal_capacities(sum(sizes.values()), 25_000)))
        <= 45_000
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ConstraintError):
        plan_transfers({0: 10}, {0: 4, 1: 5})


def test_adding_shards_rebalances_and_moves_only_surplus_rows(
    spark, tmp_path, either_size
):
    rows_by_file = [
        [(100 * file_index + n, text(n, 5 + n % 20)) for n in range(num_rows)]
        for file_index, num_rows in enumerate([90, 60, 6])
    ]
    old_shards = load_shards(spark, tmp_path / "in", rows_by_file)
    new_shards = reshard(old_shards, 5, str(tmp_path / "out"))
    before = collect_shard_rows(old_shards)
    after = collect_shard_rows(new_shards)
    sizes = [size for rows in before.values() for _, size in rows]
    assert sorted(after) == [0, 1, 2, 3, 4]
    assert all(
        abs(sum(size for _, size in rows) - sum(sizes) / 5) <= 2 * max(sizes)
        for rows in after.values()
    )
    assert all(
        sorted(after[shard]) == before[shard][: len(after[shard])] for shard in (0, 1)
    )
    assert old_shards.manifest[2] in new_shards.manifest and not {
        *old_shards.manifest[:2]
    } & {*new_shards.manifest}
    assert collect_sorted_rows(new_shards.read(), "row.*") == collect_sorted_rows(
        old_shards.read(), "row.*"
    )


def test_resharding_and_reloading_preserve_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "out")
    expanded_shards = reshard(
        load_shards(spark, tmp_path / "in", [rows[:6], [], rows[6:]]), 7, output_dir
    )
    assert Shards.load(spark, output_dir) == expanded_shards
    merged_shards = reshard(expanded_shards, 2, output_dir)
    assert set(collect_shard_rows(merged_shards)) <= {0, 1}
    assert collect_sorted_rows(
        Shards.load(spark, output_dir).read(), "row.doc_id", "row.text"
    ) == in_order(rows)


def test_shards_within_capacity_are_not_rewritten(spark, tmp_path):
    shards = load_shards(spark, tmp_path / "in", [[(1, "a")], [(2, "bb"), (3, None)]])
    assert reshard(shards, {0: 100, 1: 100, 2: 100}, str(tmp_path / "out")) == shards


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    shards = reshard(
        load_shards(spark, tmp_path / "in", [[]]), 4, str(tmp_path / "out")
    )
    assert (
        shards.manifest == () and collect_sorted_rows(shards.read(), "row.doc_id") == []
    )
