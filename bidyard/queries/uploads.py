"""Ingest uploaded files and the raw feed into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.jobs import merging
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import read_input


def read_listing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded listing files into typed rows, and quarantine malformed lines."""
    return merging.ingest_listing_files(
        read_input(spark, data_dir, "listing_csv"), resolve_output_dir(spark, out_dir)
    )


def upsert_seller_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded seller files into a copy of the sellers table, and quarantine invalid lines."""
    lines = read_input(spark, data_dir, "seller_csv")
    sellers = read_input(spark, data_dir, "sellers")
    return merging.merge_seller_files(
        lines, sellers, resolve_output_dir(spark, out_dir)
    )


def upsert_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw feed into a copy of the listings table, and quarantine invalid lines."""
    feed = read_input(spark, data_dir, "raw_listings")
    listings = read_input(spark, data_dir, "listings")
    return merging.merge_feed(feed, listings, resolve_output_dir(spark, out_dir))
