"""DuckDB SQL equivalents of the queries on saved segments."""

from __future__ import annotations

from bidyard.plans.feature_catalog import SEGMENT_FEATURES
from bidyard.plans.segments import PROFILE_MEASURES
from bidyard.queries.features_sql import SEGMENT_MATRIX, STORED_FEATURES, filled

_UNPIVOT_FEATURES_CLAUSE = (
    "ON COLUMNS(* EXCLUDE (listing_id)) INTO NAME feature VALUE x"
)


def assign_segments_sql(features_query: str) -> str:
    """Build SQL that assigns each row of ``features_query`` to the segment with the nearest saved centroid."""
    squared_distances = ", ".join(
        f"coalesce(sum(pow(z - centre_{k}, 2)), 0)" for k in range(5)
    )
    return f"""
    WITH described AS MATERIALIZED ({features_query}),
    standard AS (
        SELECT *, (x - scaler_mean) / coalesce(nullif(scaler_scale, 0), 1) AS z
        FROM (UNPIVOT (SELECT listing_id, {filled(SEGMENT_FEATURES)} FROM described) {_UNPIVOT_FEATURES_CLAUSE})
        LEFT JOIN segment_model USING (feature)),
    measured AS (SELECT listing_id, [{squared_distances}] AS squares FROM standard GROUP BY listing_id)
    SELECT described.*, list_position(squares, list_min(squares)) - 1 AS segment_kmeans,
        ['Premium High-Demand', 'Aging Low-Engagement', 'Value Fleet Inventory', 'Hot Fast-Moving Deals',
            'Niche Specialty Equipment'][segment_kmeans + 1] AS segment_label,
        sqrt(list_min(squares)) AS distance
    FROM described JOIN measured USING (listing_id)"""


SEGMENTED_LISTINGS = assign_segments_sql(STORED_FEATURES)

ASSIGN_SAVED_SEGMENTS = f"SELECT listing_id, segment_kmeans, segment_label, distance FROM ({SEGMENTED_LISTINGS})"

SEGMENT_SIZES = f"""
    SELECT segment_kmeans, segment_label, count(*) AS listing_count, count(*) / sum(count(*)) OVER () AS share
    FROM ({SEGMENTED_LISTINGS}) GROUP BY 1, 2"""

_PROFILE_AGGREGATES = ", ".join(
    f"avg({name}::DOUBLE) AS {name}_mean, median({name}::DOUBLE) AS {name}_median"
    for name in PROFILE_MEASURES
)

SEGMENT_PROFILES = f"""
    SELECT segment_kmeans, segment_label AS segment_name, count(*) AS listing_count, {_PROFILE_AGGREGATES}
    FROM ({SEGMENTED_LISTINGS}) GROUP BY 1, 2"""

SEGMENT_DAVIES_BOULDIN = f"""
    WITH cells AS (
        SELECT listing_id, segment_kmeans, feature, x
        FROM (UNPIVOT ({SEGMENT_MATRIX}) {_UNPIVOT_FEATURES_CLAUSE}) JOIN ({ASSIGN_SAVED_SEGMENTS}) USING (listing_id)),
    centroids AS (SELECT segment_kmeans, feature, avg(x) AS centre FROM cells GROUP BY ALL),
    scatters AS (
        SELECT segment_kmeans, count(*) AS listing_count, avg(gap) AS scatter FROM (
            SELECT segment_kmeans, sqrt(sum(pow(x - centre, 2))) AS gap
            FROM cells JOIN centroids USING (segment_kmeans, feature) GROUP BY listing_id, segment_kmeans)
        GROUP BY segment_kmeans),
    spread AS (SELECT * FROM centroids JOIN scatters USING (segment_kmeans)),
    worst AS (
        SELECT own.segment_kmeans, rival.segment_kmeans AS worst_segment,
            coalesce(min(own.scatter + rival.scatter) / nullif(sqrt(sum(pow(own.centre - rival.centre, 2))), 0), 0)
                AS worst_ratio
        FROM spread own JOIN spread rival ON own.feature = rival.feature AND own.segment_kmeans != rival.segment_kmeans
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY own.segment_kmeans ORDER BY worst_ratio DESC, worst_segment) = 1)
    SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM scatters LEFT JOIN worst USING (segment_kmeans)"""

STALE_LISTINGS_TO_REENGAGE = f"""
    SELECT listing_id, seller_id, days_on_market, asking_price, total_engagement, price_label,
        count(*) OVER (PARTITION BY seller_id) AS seller_stale_count
    FROM ({SEGMENTED_LISTINGS}) WHERE segment_kmeans = 1 AND NOT sold AND days_on_market > 14"""

FEATURED_FAST_MOVING_DEALS = f"""
    SELECT listing_id, category, asking_price, total_engagement, price_vs_cond_median AS price_ratio,
        row_number() OVER (PARTITION BY category ORDER BY total_engagement DESC, listing_id) AS placement
    FROM ({SEGMENTED_LISTINGS}) WHERE segment_kmeans = 3 AND NOT sold"""
