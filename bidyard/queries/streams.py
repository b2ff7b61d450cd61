"""Run streaming jobs over all pending feed lines. Rerunning a job with the same ``out_dir`` resumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.jobs import layout
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import input_path, read_input
from bidyard.streaming.alerts import PriceAlerts
from bidyard.streaming.feed import FILES_PER_BATCH, FeedJob
from bidyard.streaming.ingest import ListingIngest
from bidyard.streaming.ordered import OrderedFeedJob
from bidyard.streaming.retraining import RetrainTriggers
from bidyard.streaming.seller_activity import SellerActivity
from bidyard.streaming.velocity import CategoryVelocity


def stream_ingest_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into a typed table with one row per listing, and quarantine invalid lines."""
    return _run_feed_job(ListingIngest, spark, data_dir, out_dir)


def stream_category_velocity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running listing count per category and quarter, including late data but not duplicates."""
    return _run_feed_job(CategoryVelocity, spark, data_dir, out_dir)


def stream_seller_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each seller's listing count, mean price and sold rate as listings are updated."""
    return _run_feed_job(SellerActivity, spark, data_dir, out_dir)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag incoming listings that are underpriced or overpriced relative to stored ones, once per listing and label."""
    return _run_feed_job(
        PriceAlerts,
        spark,
        data_dir,
        out_dir,
        listings=read_input(spark, data_dir, "listings"),
    )


def stream_retrain_triggers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a model retraining trigger for every 1000 new listings."""
    return _run_feed_job(
        RetrainTriggers,
        spark,
        data_dir,
        out_dir,
        listings=read_input(spark, data_dir, "listings"),
    )


def _run_feed_job(
    kind: type[FeedJob],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    **tables: DataFrame,
) -> DataFrame:
    job = kind(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/{layout.STREAMS}/{kind.name}",
        **tables,
    )
    # A table's files are unordered, so jobs that depend on line order read them all in one micro-batch.
    files_per_batch = None if issubclass(kind, OrderedFeedJob) else FILES_PER_BATCH
    return job.catch_up(job.read(input_path(data_dir, "raw_listings"), files_per_batch))
