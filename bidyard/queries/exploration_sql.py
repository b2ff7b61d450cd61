"""DuckDB reference SQL for the exact exploration queries."""

from __future__ import annotations

from bidyard.plans.exploration import (
    CORRELATED_COLUMNS,
    DESCRIBED_COLUMNS,
    ENGAGEMENT_CORRELATES,
    TARGET_CORRELATES,
)
from bidyard.queries.cleaning_sql import CLEAN_LISTINGS
from bidyard.queries.features_sql import STORED_FEATURES

_LISTINGS_WITH_AGE = "(SELECT *, 2024 - year::DOUBLE AS age_years FROM listings)"


def _histogram_sql(
    measure: str, values_sql: str, num_bins: int, count_alias: str
) -> str:
    return f"""(
    WITH known AS (SELECT x::DOUBLE AS x FROM ({values_sql}) WHERE x IS NOT NULL),
    axis AS (
        SELECT min(x) - (min(x) = max(x))::INTEGER / 2 AS lo, max(x) + (min(x) = max(x))::INTEGER / 2 AS hi
        FROM known HAVING count(*) > 0),
    counts AS (
        SELECT least(floor({num_bins} * (x - (SELECT lo FROM axis)) / (SELECT hi - lo FROM axis)), {num_bins - 1}) AS bin,
            count(*) AS size
        FROM known GROUP BY bin)
    SELECT '{measure}' AS measure, bin::INTEGER AS bin, lo + bin * (hi - lo) / {num_bins} AS bin_start,
        lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_end, coalesce(size, 0) AS {count_alias}
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM axis) LEFT JOIN counts USING (bin))"""


def _engagement_histogram_sql(column: str) -> str:
    values_sql = f"SELECT least({column}, quantile_cont({column}::DOUBLE, 0.99) OVER ()) AS x FROM listings"
    return _histogram_sql(column, values_sql, 40, "listing_count")


def _correlation_sql(x: str, y: str, relation: str) -> str:
    return f"""
    SELECT '{x}' AS variable_x, '{y}' AS variable_y, count(*) AS pair_count,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}::DOUBLE, {y}::DOUBLE) END AS correlation
    FROM {relation} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


EXPLORE_CLEAN_LISTINGS = f"""
    WITH clean AS ({CLEAN_LISTINGS}), gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM clean)
    SELECT count(*) AS listing_count, count(DISTINCT seller_id) AS seller_count,
        count(DISTINCT category) AS category_count, count(DISTINCT region) AS region_count, avg(sold) AS sold_rate,
        min(asking_price) AS min_price, max(asking_price) AS max_price, avg(asking_price) AS avg_price,
        (SELECT list_sum([*COLUMNS(*)]) FROM gaps)::BIGINT AS null_cells
    FROM clean"""

MISSING_VALUE_COUNTS = """
    SELECT column_name, null_count, null_count / (SELECT count(*) FROM listings) AS null_share,
        (sum(null_count) OVER ())::BIGINT AS total_nulls
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM listings)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    WHERE null_count > 0"""

DESCRIBE_NUMERIC_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (SELECT {column}::DOUBLE AS x FROM {_LISTINGS_WITH_AGE})"""
    for column in DESCRIBED_COLUMNS
)

_LOG_PRICES = "SELECT ln(1 + asking_price) AS x FROM listings WHERE asking_price > -1"

LISTING_HISTOGRAMS = f"""
    {_histogram_sql("asking_price", "SELECT asking_price AS x FROM listings", 60, "listing_count")}
    UNION ALL {_histogram_sql("log_asking_price", _LOG_PRICES, 60, "listing_count")}
    UNION ALL {_engagement_histogram_sql("views")}
    UNION ALL {_engagement_histogram_sql("bids")}
    UNION ALL {_engagement_histogram_sql("inquiries")}"""

_PER_SELLER = "AS x FROM listings GROUP BY seller_id"

SELLER_HISTOGRAMS = f"""
    {_histogram_sql("listings", f"SELECT least(count(*), 50) {_PER_SELLER}", 30, "seller_count")}
    UNION ALL {_histogram_sql("sold_rate", f"SELECT sum(sold::INTEGER) / count(*) {_PER_SELLER}", 30, "seller_count")}"""

CATEGORY_STATS = """
    SELECT category, row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank, count(*) AS listing_count,
        avg(asking_price) AS avg_price, median(asking_price) AS median_price, avg(sold::INTEGER) AS sold_rate
    FROM listings GROUP BY category"""

CONDITION_PRICE_BOXES = """
    WITH boxes AS (
        SELECT condition, quantile_cont(asking_price, 0.25) AS q1, median(asking_price) AS median_price,
            quantile_cont(asking_price, 0.75) AS q3
        FROM listings GROUP BY condition)
    SELECT condition, count(*) AS listing_count, avg(sold::INTEGER) AS sold_rate, q1, median_price, q3,
        least(q1, min(asking_price) FILTER (asking_price >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(asking_price) FILTER (asking_price <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
        count(*) FILTER (asking_price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outlier_count
    FROM listings JOIN boxes USING (condition) GROUP BY condition, q1, median_price, q3"""

REGION_STATS = """
    SELECT region, row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS rank, count(*) AS listing_count,
        avg(asking_price) AS avg_price, avg(sold::INTEGER) AS sold_rate, avg(views) AS avg_views
    FROM listings WHERE region IS NOT NULL GROUP BY region"""

TOP_SELLERS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, seller_id)::INTEGER AS rank, seller_id, count(*) AS listing_count,
        avg(sold::INTEGER) AS sold_rate, avg(asking_price) AS avg_price, count(*) OVER () AS total_sellers
    FROM listings GROUP BY seller_id ORDER BY rank LIMIT 10"""

CORRELATION_MATRIX = " UNION ALL ".join(
    _correlation_sql(x, y, _LISTINGS_WITH_AGE)
    for index, x in enumerate(CORRELATED_COLUMNS)
    for y in CORRELATED_COLUMNS[:index]
)


def _outcome_correlations_sql(outcome: str, features: tuple[str, ...]) -> str:
    return f"""
    WITH features AS MATERIALIZED ({STORED_FEATURES})
    SELECT variable_x AS feature, pair_count, correlation
    FROM ({" UNION ALL ".join(_correlation_sql(feature, outcome, "features") for feature in features)})"""


TARGET_CORRELATIONS = _outcome_correlations_sql("price_label_enc", TARGET_CORRELATES)

ENGAGEMENT_CORRELATIONS = _outcome_correlations_sql(
    "total_engagement", ENGAGEMENT_CORRELATES
)
