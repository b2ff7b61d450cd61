"""DuckDB reference SQL for the insight queries."""

from __future__ import annotations

from bidyard.queries.features_sql import LABELLED_LISTINGS

VALUE_PICKS = f"""
    SELECT listing_id, category, asking_price, peer_median, ratio AS price_ratio, peer_median - asking_price AS saving,
        row_number() OVER (PARTITION BY category ORDER BY ratio, listing_id) AS category_rank
    FROM ({LABELLED_LISTINGS}) WHERE NOT sold AND ratio <= 0.8"""

OVERPRICED_SELLER_ALERTS = f"""
    SELECT seller_id, count(*) AS unsold_count, count(*) FILTER (ratio > 1.2) AS overpriced_count,
        sum(asking_price - peer_median) FILTER (ratio > 1.2) AS excess_price,
        first(listing_id ORDER BY ratio DESC NULLS LAST, listing_id) AS worst_listing_id, max(ratio) AS worst_ratio
    FROM ({LABELLED_LISTINGS}) WHERE NOT sold GROUP BY seller_id HAVING max(ratio) > 1.2"""

PRICE_LABEL_OUTCOMES = f"""
    SELECT category, class_name AS price_label, count(*) AS listing_count,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share, avg(sold::INTEGER) AS sold_rate,
        avg(days_on_market) AS avg_days_on_market, median(days_on_market::DOUBLE) AS median_days_on_market,
        sum(final_price) FILTER (paid) / sum(asking_price) FILTER (paid) AS paid_ratio
    FROM (SELECT *, sold AND final_price IS NOT NULL AND asking_price > 0 AS paid FROM ({LABELLED_LISTINGS}))
    WHERE class_name IS NOT NULL GROUP BY category, class_name"""

PRICE_CLASS_BALANCE = f"""
    WITH labels AS ({LABELLED_LISTINGS}),
    sizes AS (
        SELECT *, (SELECT count(*) FROM labels WHERE class_no = price_label_enc) AS labelled_count,
            (SELECT count(*) FROM labels WHERE coalesce(class_no, 1) = price_label_enc) AS target_count
        FROM (VALUES (0, 'underpriced'), (1, 'fair_priced'), (2, 'overpriced')) classes(price_label_enc, price_label))
    SELECT price_label_enc, price_label, labelled_count,
        labelled_count / nullif(sum(labelled_count) OVER (), 0) AS labelled_share, target_count,
        sum(target_count) OVER () / nullif(sum(sign(target_count)) OVER () * target_count, 0) AS class_weight
    FROM sizes"""

VERIFIED_SELLER_CONVERSION = """
    WITH kinds AS (
        SELECT coalesce(seller_type, 'unknown') AS seller_type, coalesce(verified, false) AS verified,
            count(DISTINCT seller_id) AS seller_count, count(*) AS listing_count, avg(sold::INTEGER) AS sold_rate,
            avg(days_on_market) FILTER (sold) AS avg_days_to_sale
        FROM listings LEFT JOIN sellers USING (seller_id) GROUP BY 1, 2)
    SELECT own.*, own.sold_rate / nullif(plain.sold_rate, 0) AS sold_rate_lift
    FROM kinds own LEFT JOIN kinds plain ON own.seller_type = plain.seller_type AND own.verified > plain.verified"""

WEEKLY_LISTING_TREND = """
    WITH weeks AS (
        SELECT category, date_trunc('week', list_date)::DATE AS week_start, count(*) AS listing_count,
            median(asking_price) AS median_price, avg(sold::INTEGER) AS sold_rate
        FROM listings WHERE list_date IS NOT NULL GROUP BY 1, 2)
    SELECT this.*, this.listing_count - coalesce(earlier.listing_count, 0) AS count_change
    FROM weeks this
    LEFT JOIN weeks earlier ON this.category = earlier.category AND this.week_start - 7 = earlier.week_start"""

SEASONAL_PRICE_PATTERN = f"""
    SELECT category, month(list_date)::INTEGER AS list_month, count(*) AS listing_count,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS volume_share, median(ratio) AS price_index
    FROM ({LABELLED_LISTINGS}) WHERE list_date IS NOT NULL GROUP BY 1, 2"""

REGION_EXPANSION_PRIORITIES = f"""
    SELECT region, count(*) AS listing_count, count(DISTINCT seller_id) AS seller_count,
        avg(sold::INTEGER) AS sold_rate, sum(engagement) / nullif(sum(sum(engagement)) OVER (), 0) AS demand_share,
        demand_share / (count(*) / sum(count(*)) OVER ()) AS demand_index,
        row_number() OVER (ORDER BY sum(engagement) DESC, region) AS priority
    FROM ({LABELLED_LISTINGS}) WHERE region != '' GROUP BY region"""
