"""Queries for the feature table, individual feature groups, feature matrices and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import aliased_columns
from bidyard.functions.pricing import TARGET, default_to_fair
from bidyard.jobs import cleaning, features, layout
from bidyard.operators.sampling import SEED, exact_sample, with_split
from bidyard.plans.feature_catalog import ENCODED_COLUMNS
from bidyard.plans.features import with_features
from bidyard.plans.matrices import (
    Scaler,
    build_price_model_features,
    build_segment_features,
)
from bidyard.plans.pricing import PEER_COLUMNS, with_price_labels
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import read_input


def build_listing_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw feed and build the full feature table used to train models and load the store."""
    out_dir = resolve_output_dir(spark, out_dir)
    cleaning.run(spark, cleaning.RawInputs.in_folder(data_dir), out_dir)
    return features.run(spark, out_dir)


def validate_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table and count violations of each validation rule for training and serving."""
    out_dir = resolve_output_dir(spark, out_dir)
    build_listing_features(spark, data_dir, out_dir)
    return features.validate(
        spark,
        f"{out_dir}/{layout.FEATURE_TABLE}",
        f"{out_dir}/{layout.FEATURE_DESCRIPTIONS}",
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's condition score and price features relative to its category and peer group."""
    return _select_features(
        read_input(spark, data_dir, "listings"),
        "price_vs_cat_median",
        "price_vs_cond_median",
        "price_per_year",
        "log_asking_price",
        "price_zscore_cat",
        "condition_score",
        "condition_price_interaction",
    )


def lifecycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equipment age, listing age and usage features."""
    return _select_features(
        read_input(spark, data_dir, "listings"),
        "age_bucket",
        "is_vintage",
        "listing_age_days",
        "hours_per_year",
        "hours_vs_cat_median",
        "log_hours_used",
    )


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an engagement score, rates and a global z-score from views, bids and inquiries."""
    listings = read_input(spark, data_dir, "listings")
    return _select_features(
        listings,
        "total_engagement",
        "bid_rate",
        "inquiry_rate",
        "engagement_zscore",
        "log_views",
    )


def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller volume, mean price, sold rate and verification features for each listing."""
    return _select_features(
        read_input(spark, data_dir, "listings"),
        "seller_listing_count",
        "seller_avg_price",
        "seller_sold_rate",
        "is_high_vol_seller",
        "seller_verified_flag",
        sellers=read_input(spark, data_dir, "sellers"),
    )


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category and region frequency, regional demand and quarterly listing velocity features."""
    return _select_features(
        read_input(spark, data_dir, "listings"),
        "category_freq",
        "region_demand_proxy",
        "region_freq",
        "list_period",
        "seller_listing_velocity",
        "category_velocity",
    )


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing underpriced, fair or overpriced relative to the median for its category and condition."""
    return _select_features(read_input(spark, data_dir, "listings"), *PEER_COLUMNS)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode category, make, region, condition and seller type as consecutive integers."""
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return _select_features(
        listings, *(f"{column}_enc" for column in ENCODED_COLUMNS), sellers=sellers
    )


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, standardised feature matrix used to train and evaluate the segment model."""
    segment_features = build_segment_features(read_input(spark, data_dir, "listings"))
    matrix = segment_features.matrix()
    return Scaler.learn(matrix, segment_features.features).apply(matrix)


def price_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed feature matrix and price class used for price model training and scoring."""
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return build_price_model_features(listings, sellers).labelled_matrix()


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create a deterministic 70/15/15 split of the listings, stratified by price class."""
    labelled = with_price_labels(read_input(spark, data_dir, "listings"))
    return with_split(
        labelled.select(
            "listing_id", *aliased_columns(**{TARGET: default_to_fair(TARGET)})
        ),
        TARGET,
        seed,
    )


def sample_listings(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` listings."""
    listings = read_input(spark, data_dir, "listings")
    return exact_sample(
        listings.select(
            "listing_id", "seller_id", "category", "asking_price", "list_date"
        ),
        size,
        seed,
    )


def _select_features(
    listings: DataFrame, *feature_names: str, sellers: DataFrame | None = None
) -> DataFrame:
    return with_features(listings, feature_names, sellers).select(
        "listing_id", *feature_names
    )
