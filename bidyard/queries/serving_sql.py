"""DuckDB SQL equivalents of the serving queries."""

from __future__ import annotations

from bidyard.plans.feature_catalog import PRICE_MODEL_FEATURES
from bidyard.queries.features_sql import (
    BUILD_LISTING_FEATURES,
    LABELLED_LISTINGS,
    filled,
)
from bidyard.queries.models_sql import (
    CLASS_NAMES,
    COMPLETE_SCORES,
    RULE_BASED_PRICE_SCORES,
    score_trees_sql,
)
from bidyard.queries.segments_sql import SEGMENTED_LISTINGS, assign_segments_sql

_SERVING_LISTINGS = assign_segments_sql(BUILD_LISTING_FEATURES)
_INTERPRETATION = """
    CASE predicted
        WHEN 0 THEN 'This listing appears underpriced relative to comparable equipment. Strong buy signal.'
        WHEN 1 THEN 'This listing is priced in line with market comparables.'
        WHEN 2 THEN 'This listing appears overpriced relative to comparable equipment. Negotiate or wait.'
        ELSE 'Approximate label from rule-based heuristic (model probabilities unavailable).'
    END"""

LOAD_SERVING_TABLES = f"""
    SELECT listing_id, seller_id, category, asking_price, sold != 0 AS sold, price_band, price_vs_cat_median,
        price_vs_cond_median, price_zscore_cat, log_asking_price, hours_per_year, hours_vs_cat_median, total_engagement,
        bid_rate, inquiry_rate, condition_score, seller_listing_count, seller_sold_rate, category_freq,
        region_demand_proxy, price_label, segment_kmeans, segment_label,
        coalesce(price_label, 'fair_priced') AS price_label_pred,
        if(price_label_pred = 'fair_priced', 78.9, 10.5)::DOUBLE AS price_score,
        count(*) OVER (PARTITION BY segment_kmeans) AS segment_size
    FROM ({_SERVING_LISTINGS})"""

MARKETPLACE_REPORT = f"""
    SELECT 'total' AS section, 1 AS position, NULL::VARCHAR AS name, count(*) AS listing_count,
        avg(asking_price) AS avg_price, avg(sold::INTEGER) AS sold_rate, NULL::DOUBLE AS avg_engagement
    FROM listings
    UNION ALL
    SELECT 'category', row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER, category, count(*),
        avg(asking_price), avg(sold::INTEGER), NULL
    FROM listings GROUP BY category
    UNION ALL
    SELECT 'region', row_number() OVER (ORDER BY count(*) DESC, region NULLS FIRST)::INTEGER,
        coalesce(nullif(region, ''), 'Unknown'), count(*), avg(asking_price), NULL, avg(views)
    FROM listings GROUP BY region
    UNION ALL
    SELECT 'segment', row_number() OVER (ORDER BY segment_kmeans)::INTEGER, segment_label, count(*),
        avg(asking_price), avg(sold::INTEGER), avg(total_engagement)
    FROM ({SEGMENTED_LISTINGS}) GROUP BY segment_kmeans, segment_label"""

SEGMENT_SUMMARY_REPORT = f"""
    SELECT segment_kmeans AS segment_id, segment_label AS segment_name, count(*) AS listing_count,
        avg(asking_price) AS avg_asking_price, median(asking_price) AS median_asking_price,
        avg(age_years) AS avg_age_years, avg(condition_score) AS avg_condition_score,
        avg(total_engagement) AS avg_engagement, avg(sold::INTEGER) AS avg_sold_rate,
        avg(days_on_market) AS avg_days_on_market, (sum(count(*)) OVER ())::BIGINT AS total_listings,
        (count(*) OVER ())::INTEGER AS num_segments
    FROM ({SEGMENTED_LISTINGS}) GROUP BY 1, 2"""

LOOKUP_LISTING_SEGMENTS = f"""
    SELECT DISTINCT request_id, listing_id, if(asking_price IS NULL, 404, 200) AS status, segment_kmeans AS segment_id,
        segment_label AS segment_name, asking_price, category, condition, region
    FROM lookup_requests LEFT JOIN ({SEGMENTED_LISTINGS}) USING (listing_id) WHERE endpoint = 'segment'"""

LOOKUP_PRICE_SCORES = f"""
    WITH latest AS (
        SELECT * FROM ({COMPLETE_SCORES})
        QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY score_id DESC) = 1),
    answers AS (
        SELECT listing_id, asking_price,
            coalesce({CLASS_NAMES}[predicted + 1], class_name, 'fair_priced') AS price_label,
            100 * prob_fair_priced AS price_score, prob_underpriced, prob_fair_priced, prob_overpriced,
            {_INTERPRETATION} AS interpretation
        FROM ({LABELLED_LISTINGS}) LEFT JOIN latest USING (listing_id))
    SELECT DISTINCT request_id, listing_id, if(asking_price IS NULL, 404, 200) AS status, answers.* EXCLUDE (listing_id)
    FROM lookup_requests LEFT JOIN answers USING (listing_id) WHERE endpoint = 'price-score'"""

STORE_HEALTH_CHECK = f"""
    SELECT (SELECT count(*) FROM listings) AS records_loaded,
        (SELECT count(*) FROM sellers) AS sellers_loaded,
        (SELECT count(*) FROM listings ANTI JOIN sellers USING (seller_id)) AS listings_without_seller,
        (SELECT count(DISTINCT seller_id) FROM listings ANTI JOIN sellers USING (seller_id)) AS missing_sellers,
        (SELECT count(*) FROM listings ANTI JOIN ({COMPLETE_SCORES}) USING (listing_id)) AS listings_without_prediction,
        (SELECT count(DISTINCT score_id) FROM score_log ANTI JOIN listings USING (listing_id))
            AS predictions_without_listing,
        'connected' AS database"""

ANSWER_REQUESTS_FROM_STORE = f"""
    WITH asked AS (SELECT DISTINCT request_id, endpoint, listing_id FROM lookup_requests),
    answers AS (
        SELECT 'segment' AS endpoint, listing_id, asking_price, segment_kmeans AS segment_id,
            segment_label AS segment_name, category, condition, region
        FROM ({SEGMENTED_LISTINGS})
        UNION ALL BY NAME
        SELECT 'price-score' AS endpoint, listing_id, asking_price, price_label_pred AS price_label, price_score,
            prob_underpriced, prob_fair_priced, prob_overpriced, {_INTERPRETATION} AS interpretation
        FROM (SELECT *, price_label_enc_pred AS predicted FROM ({RULE_BASED_PRICE_SCORES}))
        JOIN listings USING (listing_id))
    SELECT asked.*, if(asking_price IS NULL, 404, 200) AS status, answers.* EXCLUDE (endpoint, listing_id)
    FROM asked LEFT JOIN answers USING (endpoint, listing_id)"""

PUBLISH_STORE_REPORTS = f"""
    WITH loaded AS MATERIALIZED (SELECT * REPLACE ((sold != 0)::INTEGER AS sold) FROM ({_SERVING_LISTINGS}))
    SELECT 'total' AS section, 1 AS position, NULL::VARCHAR AS name, count(*) AS listing_count,
        coalesce(avg(asking_price), 0) AS avg_price, coalesce(avg(sold), 0) AS sold_rate
    FROM loaded
    UNION ALL BY NAME
    SELECT 'category' AS section, row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS position,
        category AS name, count(*) AS listing_count, avg(asking_price) AS avg_price, avg(sold) AS sold_rate
    FROM loaded GROUP BY category
    UNION ALL BY NAME
    SELECT 'region' AS section, row_number() OVER (ORDER BY count(*) DESC, region NULLS FIRST)::INTEGER AS position,
        coalesce(nullif(region, ''), 'Unknown') AS name, count(*) AS listing_count, avg(asking_price) AS avg_price,
        avg(views) AS avg_engagement
    FROM loaded GROUP BY region
    UNION ALL BY NAME
    SELECT 'segment' AS section, row_number() OVER (ORDER BY segment_kmeans)::INTEGER AS position,
        segment_label AS name, count(*) AS listing_count, avg(asking_price) AS avg_price, avg(sold) AS sold_rate,
        avg(total_engagement) AS avg_engagement, segment_kmeans AS segment_id,
        median(asking_price) AS median_asking_price, avg(age_years) AS avg_age_years,
        avg(condition_score) AS avg_condition_score, avg(days_on_market) AS avg_days_on_market
    FROM loaded GROUP BY segment_kmeans, segment_label"""

_SERVING_FEATURE_MATRIX = (
    f"SELECT listing_id, {filled(PRICE_MODEL_FEATURES)} FROM ({BUILD_LISTING_FEATURES})"
)

PROMOTE_MODEL_PREDICTIONS = f"""
    SELECT listing_id, segment_kmeans, predicted.* EXCLUDE (listing_id),
        coalesce(price_label, 'fair_priced') AS rule_label, price_label_pred != rule_label AS label_changed
    FROM ({_SERVING_LISTINGS}) JOIN ({score_trees_sql(_SERVING_FEATURE_MATRIX, "listing_id", "_pred")}) predicted USING (listing_id)"""
