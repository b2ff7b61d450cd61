"""Check that streaming output is unaffected by batch boundaries, duplicate deliveries, failures and restarts."""

import os
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bidyard.operators.grouping import summarize
from bidyard.plans.feed import filter_rejected_lines
from bidyard.runtime import session_setting
from bidyard.sources.tables import read_input, read_table
from bidyard.streaming.alerts import PriceAlerts
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.feed import read_feed
from bidyard.streaming.ingest import ListingIngest
from bidyard.streaming.retraining import RetrainTriggers
from bidyard.streaming.seller_activity import SellerActivity
from bidyard.streaming.velocity import CategoryVelocity
from tests import markets
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    rows_scanned,
    run_sql,
)

SHUFFLED_LINES = markets.make_edge_case_market()["raw_listings"]
ORDERED_LINES = sorted(SHUFFLED_LINES, key=lambda line: line["line_no"])


class Inbox:
    """A streaming source directory where each delivered file of feed lines becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        folder.mkdir()
        self.opened = folder.stat().st_mtime

    def deliver(self, *batches):
        for lines in batches:
            self.deliveries += 1
            path = self.folder / f"{self.deliveries}.parquet"
            pq.write_table(markets.table("raw_listings", lines), path)
            os.utime(path, (self.opened + self.deliveries,) * 2)
        return read_feed(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def run_with_crash_and_redelivery(job, inbox, lines):
    """Crash the job between writing and committing its second batch, then restart it and redeliver the first batch."""
    store_batch = job.store_batch

    def store_then_crash(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    job.store_batch = store_then_crash
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(inbox.deliver(lines[:90], lines[90:200]))
    job.store_batch = store_batch
    return job.catch_up(inbox.deliver(lines[200:], lines[:90]))


def test_ingestion_keeps_first_line_per_listing_and_quarantines_exactly_once(
    spark, odd_dir, inbox, tmp_path
):
    job = ListingIngest(spark, str(tmp_path / "job"))
    job.listings = replace(job.listings, snapshot_every=2)
    assert_matches_sql(
        run_with_crash_and_redelivery(job, inbox, SHUFFLED_LINES),
        "stream_ingest_listings",
        odd_dir,
    )
    rejected = filter_rejected_lines(read_input(spark, odd_dir, "raw_listings")).drop(
        "received_at"
    )
    assert_same_rows(job.quarantine.read().toArrow(), rejected.toArrow())


def test_category_velocity_does_not_double_count(spark, odd_dir, inbox, tmp_path):
    job = CategoryVelocity(spark, str(tmp_path / "job"))
    assert_matches_sql(
        run_with_crash_and_redelivery(job, inbox, SHUFFLED_LINES),
        "stream_category_velocity",
        odd_dir,
    )


def test_seller_metrics_reflect_listing_updates(spark, odd_dir, inbox, tmp_path):
    job = SellerActivity(spark, str(tmp_path / "job"))
    job.sums = replace(job.sums, snapshot_every=3)
    assert_matches_sql(
        run_with_crash_and_redelivery(job, inbox, SHUFFLED_LINES),
        "stream_seller_activity",
        odd_dir,
    )


def test_retracting_extreme_price_does_not_lose_precision(spark, inbox, tmp_path):
    def make_line(line_no, listing_id, seller_id, price):
        return {
            "line_no": line_no,
            "listing_id": listing_id,
            "seller_id": seller_id,
            "asking_price": price,
        }

    first_batch = [
        make_line(1, "A", "S1", "1e300"),
        make_line(2, "B", "S1", "100"),
        make_line(3, "C", "S2", "5"),
    ]
    feed = inbox.deliver(
        first_batch, [make_line(4, "A", "S1", "300"), make_line(5, "C", "S1", "200")]
    )
    assert SellerActivity(spark, str(tmp_path / "job")).catch_up(feed).collect() == [
        ("S1", 3, 200.0, 0.0)
    ]


def test_price_alerts_are_not_duplicated(spark, odd_dir, inbox, tmp_path):
    job = PriceAlerts(
        spark, str(tmp_path / "job"), read_input(spark, odd_dir, "listings")
    )
    assert_matches_sql(
        run_with_crash_and_redelivery(job, inbox, ORDERED_LINES),
        "stream_price_alerts",
        odd_dir,
    )


def test_retrain_triggers_fire_once_and_carry_over_remainder(
    spark, odd_dir, inbox, tmp_path
):
    job = RetrainTriggers(
        spark,
        str(tmp_path / "job"),
        read_input(spark, odd_dir, "listings"),
        group_size=16,
    )
    groups = run_with_crash_and_redelivery(job, inbox, ORDERED_LINES)
    assert_same_rows(
        groups.toArrow(),
        run_sql(
            REFERENCE_SQL["stream_retrain_triggers"].replace("1000", "16"), odd_dir
        ),
    )
    assert_same_rows(
        job.fired.read().toArrow(), groups.filter("fired").drop("fired").toArrow()
    )


def test_read_skips_batches_covered_by_snapshot(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id bigint", lambda df: summarize(df, [], id="sum(id)"), 2
    )
    for batch_id in (0, 1, 1, 2):
        table.write(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert [
        table.read(before_batch_id).first().id for before_batch_id in (1, 2, None)
    ] == [1, 11, 111]
    assert len(table.read().inputFiles()) == 2


def test_snapshot_compacts_only_similarly_sized_parts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", snapshot_every=2)
    for batch_id in range(7):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    row_counts = [
        read_table(spark, str(path)).count()
        for path in sorted((tmp_path / "snapshots").iterdir())
    ]
    assert row_counts == [2, 4, 2] and sorted(
        row.id for row in table.read().collect()
    ) == list(range(7))


def make_feed_line(line_no, listing_id):
    defaults = {
        "seller_id": "S1",
        "category": "Cranes",
        "condition": "Good",
        "asking_price": "9e9",
        "sold": "0",
    }
    return {"line_no": line_no, "listing_id": listing_id, **defaults}


def test_listing_state_is_bucketed_and_recovered_after_restart(spark, inbox, tmp_path):
    initial_job = SellerActivity(spark, str(tmp_path / "job"), buckets=2)
    query = initial_job.start(
        inbox.deliver([make_feed_line(30_000 + i, f"N{i}") for i in range(25_000)])
    )
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 2
    )
    updates = [
        make_feed_line(60_000 + i, f"N{i}") | {"seller_id": "S2", "sold": "1"}
        for i in range(40)
    ]
    late_lines = [make_feed_line(i, f"N{i}") | {"seller_id": "S3"} for i in range(100)]
    result = SellerActivity(spark, str(tmp_path / "job"), buckets=7).catch_up(
        inbox.deliver(updates + late_lines)
    )
    assert sorted(result.collect()) == [("S1", 24_960, 9e9, 0.0), ("S2", 40, 9e9, 1.0)]


@pytest.mark.parametrize("late_listing", ["B", "C"])
@pytest.mark.parametrize("kind", [PriceAlerts, RetrainTriggers])
def test_new_out_of_order_line_fails_job(
    spark, odd_dir, inbox, tmp_path, kind, late_listing
):
    job = kind(spark, str(tmp_path / "job"), read_input(spark, odd_dir, "listings"))
    rows_before_failure = job.catch_up(
        inbox.deliver([make_feed_line(9, "B"), make_feed_line(1, "A")])
    ).collect()
    with pytest.raises(StreamingQueryException, match="got line 5 after line 9"):
        job.catch_up(inbox.deliver([make_feed_line(5, late_listing)]))
    assert sorted(job.result().collect()) == sorted(rows_before_failure)


@pytest.mark.parametrize("kind", [ListingIngest, SellerActivity, RetrainTriggers])
def test_rows_scanned_per_regular_batch_do_not_grow_with_history(
    spark, odd_dir, inbox, tmp_path, kind
):
    static_inputs = (
        [read_input(spark, odd_dir, "listings")] if kind is RetrainTriggers else []
    )
    job = kind(spark, str(tmp_path / "job"), *static_inputs)
    deliveries = [
        [make_feed_line(i, f"N{i // 2}") for i in range(start, start + 50)]
        for start in range(1, 2001, 50)
    ]

    def count_rows_read(*batches):
        with rows_scanned(spark) as scan_counts, session_setting(
            spark, "spark.sql.shuffle.partitions", "1"
        ):
            job.start(inbox.deliver(*batches)).awaitTermination()
        return sum(scan_counts)

    _, batch_2_rows, _, batch_40_rows = (
        count_rows_read(*deliveries[start:stop])
        for start, stop in pairwise([0, 1, 2, 39, 40])
    )
    assert 0 < batch_40_rows <= batch_2_rows
