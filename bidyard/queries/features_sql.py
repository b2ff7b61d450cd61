"""DuckDB reference SQL for the feature queries, using standard window functions."""

from __future__ import annotations

from collections.abc import Sequence

from bidyard.plans.feature_catalog import PRICE_MODEL_FEATURES, SEGMENT_FEATURES
from bidyard.queries.cleaning_sql import (
    CLEAN_LISTINGS,
    derive_columns_sql,
    join_profiles_sql,
)


def _log1p_sql(column: str) -> str:
    return f"ln(CASE WHEN {column} > -1 THEN 1 + {column}::DOUBLE END)"


def _code(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END::INTEGER"


def add_price_labels_sql(relation: str) -> str:
    """Build SQL that adds the peer median, price-to-median ratio, price label and engagement score."""
    return f"""
    SELECT *, views + 3 * bids::BIGINT + 2 * inquiries::BIGINT AS engagement,
        asking_price / nullif(peer_median, 0) AS ratio,
        CASE WHEN ratio <= 0.8 THEN 0 WHEN ratio <= 1.2 THEN 1 WHEN ratio > 1.2 THEN 2 END AS class_no,
        ['underpriced', 'fair_priced', 'overpriced'][class_no + 1] AS class_name
    FROM (
        SELECT *, CASE WHEN condition IS NOT NULL
            THEN median(asking_price) OVER (PARTITION BY category, condition) END AS peer_median
        FROM {relation})"""


def add_features_sql(relation: str) -> str:
    """Build SQL that adds all features. ``relation`` must include ``age_years`` and the seller profile columns."""
    clamped_age = "CASE WHEN age_years < 1 THEN 1 ELSE age_years END"
    return f"""
    SELECT * EXCLUDE (peer_median, engagement, ratio, class_no, class_name, volume, score, period),
        asking_price / nullif(median(asking_price) OVER kind, 0) AS price_vs_cat_median,
        ratio AS price_vs_cond_median,
        asking_price / {clamped_age} AS price_per_year,
        {_log1p_sql("asking_price")} AS log_asking_price,
        (asking_price - avg(asking_price) OVER kind) / (stddev_samp(asking_price) OVER kind + 1e-9) AS price_zscore_cat,
        CASE WHEN age_years <= -1 THEN NULL WHEN age_years <= 3 THEN '0-3yr' WHEN age_years <= 7 THEN '4-7yr'
            WHEN age_years <= 12 THEN '8-12yr' WHEN age_years <= 18 THEN '13-18yr'
            WHEN age_years <= 100 THEN '18+yr' END AS age_bucket,
        coalesce(age_years >= 20, false)::INTEGER AS is_vintage,
        (max(list_date) OVER () - list_date)::INTEGER AS listing_age_days,
        hours_used / {clamped_age} AS hours_per_year,
        hours_used / nullif(median(hours_used) OVER kind + 1, 0) AS hours_vs_cat_median,
        {_log1p_sql("hours_used")} AS log_hours_used,
        engagement AS total_engagement,
        bids / nullif(views::DOUBLE + 1, 0) AS bid_rate,
        inquiries / nullif(views::DOUBLE + 1, 0) AS inquiry_rate,
        (engagement - avg(engagement) OVER ()) / (stddev_samp(engagement) OVER () + 1e-9) AS engagement_zscore,
        {_log1p_sql("views")} AS log_views,
        volume AS seller_listing_count,
        avg(asking_price) OVER seller AS seller_avg_price,
        avg(sold::INTEGER) OVER seller AS seller_sold_rate,
        (volume >= quantile_cont(volume, 0.75) OVER ())::INTEGER AS is_high_vol_seller,
        seller_verified::INTEGER AS seller_verified_flag,
        count(*) OVER kind / count(*) OVER () AS category_freq,
        CASE WHEN region IS NOT NULL THEN avg(engagement) OVER place END AS region_demand_proxy,
        CASE WHEN region IS NOT NULL THEN count(*) OVER place / count(region) OVER () END AS region_freq,
        score AS condition_score,
        score * (asking_price / nullif(median(asking_price) OVER kind, 0)) AS condition_price_interaction,
        period AS list_period,
        count(*) OVER (PARTITION BY seller_id, period) AS seller_listing_velocity,
        count(*) OVER (PARTITION BY category, period) AS category_velocity,
        class_name AS price_label,
        class_no AS price_label_enc,
        {_code("category")} AS category_enc,
        {_code("make")} AS make_enc,
        {_code("region")} AS region_enc,
        {_code("condition")} AS condition_enc,
        {_code("seller_seller_type")} AS seller_seller_type_enc
    FROM (
        SELECT *, count(*) OVER (PARTITION BY seller_id) AS volume,
            CASE condition WHEN 'Poor' THEN 0 WHEN 'Good' THEN 2 WHEN 'Excellent' THEN 3 ELSE 1 END AS score,
            year(list_date) || 'Q' || quarter(list_date) AS period
        FROM ({add_price_labels_sql(relation)}))
    WINDOW kind AS (PARTITION BY category), seller AS (PARTITION BY seller_id), place AS (PARTITION BY region)"""


def filled(features: Sequence[str]) -> str:
    """Build a SELECT list that imputes nulls with each feature's median, or 0 if all its values are null."""
    return ", ".join(
        f"coalesce({name}, median({name}::DOUBLE) OVER (), 0)::DOUBLE AS {name}"
        for name in features
    )


def _standardise_sql(name: str) -> str:
    z_score = f"({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()"
    return f"CASE WHEN min({name}) OVER () < max({name}) OVER () THEN {z_score} ELSE 0 END AS {name}"


LABELLED_LISTINGS = add_price_labels_sql("listings")

STORED_FEATURES = f"""
    WITH aged AS ({derive_columns_sql("listings")}), profiled AS ({join_profiles_sql("aged")}) {add_features_sql("profiled")}"""

BUILD_LISTING_FEATURES = add_features_sql(f"({CLEAN_LISTINGS})")

VALIDATE_FEATURE_TABLE = f"""
    WITH counted AS (
        SELECT count(*) AS rows_checked,
            count(*) - count(DISTINCT listing_id) AS unique_listing_id,
            count(*) - count(asking_price) AS price_present,
            count(*) - count(*) FILTER (sold IN (0, 1)) AS sold_binary,
            count(*) - count(*) FILTER (price_label IN ('underpriced', 'fair_priced', 'overpriced')) AS label_allowed,
            count(*) - count(*) FILTER (log_asking_price >= 0) AS log_price_non_negative,
            count(*) - count(*) FILTER (condition_score BETWEEN 0 AND 3) AS condition_score_range,
            count(*) FILTER (NOT isfinite(list_sum([asking_price, price_vs_cat_median, price_vs_cond_median,
                price_zscore_cat, hours_vs_cat_median, engagement_zscore, seller_avg_price]))) AS finite_values
        FROM ({BUILD_LISTING_FEATURES}))
    SELECT rule, violations, rows_checked, violations = 0 AS passed
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE violations)"""

PRICE_FEATURES = f"""
    SELECT listing_id, price_vs_cat_median, price_vs_cond_median, price_per_year, log_asking_price, price_zscore_cat,
        condition_score, condition_price_interaction
    FROM ({STORED_FEATURES})"""

LIFECYCLE_FEATURES = f"""
    SELECT listing_id, age_bucket, is_vintage, listing_age_days, hours_per_year, hours_vs_cat_median, log_hours_used
    FROM ({STORED_FEATURES})"""

ENGAGEMENT_FEATURES = f"""
    SELECT listing_id, total_engagement, bid_rate, inquiry_rate, engagement_zscore, log_views
    FROM ({STORED_FEATURES})"""

SELLER_FEATURES = f"""
    SELECT listing_id, seller_listing_count, seller_avg_price, seller_sold_rate, is_high_vol_seller,
        seller_verified_flag
    FROM ({STORED_FEATURES})"""

MARKET_FEATURES = f"""
    SELECT listing_id, category_freq, region_demand_proxy, region_freq, list_period, seller_listing_velocity,
        category_velocity
    FROM ({STORED_FEATURES})"""

PRICE_LABELS = f"""
    SELECT listing_id, peer_median, ratio AS price_vs_cond_median, class_name AS price_label,
        class_no AS price_label_enc
    FROM ({LABELLED_LISTINGS})"""

ENCODE_CATEGORICALS = f"""
    SELECT listing_id, category_enc, make_enc, region_enc, condition_enc, seller_seller_type_enc
    FROM ({STORED_FEATURES})"""

SEGMENT_MATRIX = f"""
    SELECT listing_id, {", ".join(map(_standardise_sql, SEGMENT_FEATURES))}
    FROM (SELECT listing_id, {filled(SEGMENT_FEATURES)} FROM ({STORED_FEATURES}))"""

PRICE_MODEL_MATRIX = f"""
    SELECT listing_id, {filled(PRICE_MODEL_FEATURES)}, coalesce(price_label_enc, 1) AS price_label_enc
    FROM ({STORED_FEATURES})"""
