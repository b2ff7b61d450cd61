"""Queries for the exploratory analysis job, its chart data, and approximate statistics for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.jobs import cleaning
from bidyard.jobs import exploration as exploration_job
from bidyard.plans import estimates, exploration
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import read_input


def explore_clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw feed, write the data for each exploratory chart, and return a one-row overview."""
    out_dir = resolve_output_dir(spark, out_dir)
    listings = cleaning.run(spark, cleaning.RawInputs.in_folder(data_dir), out_dir)
    return exploration_job.explore_listings(listings, out_dir)["overview"]


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each listing column that contains nulls."""
    return exploration.missing_values(read_input(spark, data_dir, "listings"))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the main numeric columns."""
    return exploration.describe(read_input(spark, data_dir, "listings"))


def listing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of listing price, log price, views, bids and inquiries."""
    return exploration.listing_histograms(read_input(spark, data_dir, "listings"))


def seller_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of per-seller listing count and sold rate."""
    return exploration.seller_histograms(read_input(spark, data_dir, "listings"))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by listing count, with mean price, median price and sold rate."""
    return exploration.category_statistics(read_input(spark, data_dir, "listings"))


def condition_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sold rate and price box-plot statistics for each condition."""
    return exploration.condition_price_boxes(read_input(spark, data_dir, "listings"))


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by listing count, with mean price, sold rate and mean views."""
    return exploration.region_statistics(read_input(spark, data_dir, "listings"))


def top_sellers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top sellers by listing count, with their sold rate and mean price."""
    return exploration.top_sellers(read_input(spark, data_dir, "listings"), count)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, age, hours used, engagement, days on market and sold status."""
    return exploration.correlation_matrix(read_input(spark, data_dir, "listings"))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of ten model features with the price label."""
    return exploration.target_correlations(read_input(spark, data_dir, "listings"))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of engagement with condition, price, age and seller features."""
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return exploration.engagement_correlations(listings, sellers)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price capping bounds and quartiles per category and condition in a single pass."""
    return estimates.estimate_peer_price_quantiles(
        read_input(spark, data_dir, "listings")
    )


def approx_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign price labels using an approximate peer median, which takes one less pass than exact labelling."""
    labelled = estimates.with_estimated_price_labels(
        read_input(spark, data_dir, "listings")
    )
    return labelled.select("listing_id", "asking_price", "peer_median", "price_label")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sellers and makes, overall and per category, region and quarter."""
    return estimates.estimate_distinct_sellers_and_makes(
        read_input(spark, data_dir, "listings")
    )
