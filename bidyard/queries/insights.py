"""Business insight queries: underpriced listings, pricing alerts, trends and regional expansion priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.plans import pricing, trends
from bidyard.sources.tables import read_input


def value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unsold, underpriced listings, ranked within each category by discount to the peer median."""
    return pricing.value_picks(_load_labelled_listings(spark, data_dir))


def overpriced_seller_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one pricing alert for each seller who has unsold, overpriced listings."""
    return pricing.overpriced_seller_alerts(_load_labelled_listings(spark, data_dir))


def price_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sold rate, days on market and sale-to-asking price ratio by category and price label."""
    return pricing.label_outcomes(_load_labelled_listings(spark, data_dir))


def price_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and balanced training weight of each price class."""
    return pricing.class_balance(_load_labelled_listings(spark, data_dir))


def verified_seller_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sold rate and days to sale between verified and unverified sellers of each type."""
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return trends.verified_seller_conversion(listings, sellers)


def weekly_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listing count and median price per category."""
    return trends.compute_weekly_trend(read_input(spark, data_dir, "listings"))


def seasonal_price_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing volume and a condition-adjusted price index by category and calendar month."""
    return trends.compute_seasonal_pattern(_load_labelled_listings(spark, data_dir))


def region_expansion_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total buyer engagement to prioritise seller acquisition."""
    return trends.compute_expansion_priorities(read_input(spark, data_dir, "listings"))


def _load_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.with_price_labels(read_input(spark, data_dir, "listings"))
