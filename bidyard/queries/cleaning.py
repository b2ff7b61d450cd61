"""Entry points for the cleaning job, its individual steps and input validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.listing import BASE_YEAR
from bidyard.jobs import cleaning as cleaning_job
from bidyard.operators.joins import join_lookups
from bidyard.plans import cleaning, feed
from bidyard.plans.quality import check_feed
from bidyard.plans.sellers import PROFILE_COLUMNS, build_seller_profiles
from bidyard.runtime import resolve_output_dir
from bidyard.sources.schemas import FEED_LINE_SCHEMA
from bidyard.sources.tables import read_input


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and cast the raw feed, impute nulls, cap outliers, normalize labels and join seller profiles."""
    return cleaning_job.run(
        spark,
        cleaning_job.RawInputs.in_folder(data_dir),
        resolve_output_dir(spark, out_dir),
    )


def validate_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule, to decide whether a feed is fit for cleaning."""
    return check_feed(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "sellers"),
    )


def coerce_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's string columns to numbers and dates; invalid values become null or 0 instead of raising."""
    return feed.cast_listing_columns(
        read_input(spark, data_dir, "raw_listings")
    ).select(*FEED_LINE_SCHEMA)


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first line of each listing in the feed, and count its duplicates."""
    return feed.first_lines(read_input(spark, data_dir, "raw_listings"))


def normalize_listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the feed's labels, so case and whitespace variants map to the same value."""
    return feed.normalize_labels(
        read_input(spark, data_dir, "raw_listings").select(
            "line_no", *feed.LABEL_COLUMNS
        )
    )


def impute_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing makes, years and hours with peer group modes and medians."""
    listings = read_input(spark, data_dir, "listings")
    return (
        cleaning.GapFills.learn(listings)
        .apply(listings)
        .select("listing_id", "make", "year", "hours_used")
    )


def cap_listing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip price outliers within each category, and cap hours and days on market."""
    listings = read_input(spark, data_dir, "listings")
    capped = cleaning.cap_outliers(listings, cleaning.price_limits(listings))
    return capped.select(
        "listing_id",
        "asking_price",
        "price_floor",
        "price_cap",
        "hours_used",
        "days_on_market",
    )


def derive_age_band_calendar(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Derive equipment age, price band and calendar fields for each listing."""
    derived = cleaning.with_age_band_calendar(
        read_input(spark, data_dir, "listings"), base_year
    )
    return derived.select("listing_id", *cleaning.DERIVED_COLUMNS)


def attach_seller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join seller profiles to listings, with defaults for missing values; log the unmatched listing count."""
    listings = read_input(spark, data_dir, "listings")
    profiles = build_seller_profiles(listings, read_input(spark, data_dir, "sellers"))
    return join_lookups(listings, profiles.lookup).select(
        "listing_id", "seller_id", *PROFILE_COLUMNS
    )
