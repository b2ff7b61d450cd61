"""DuckDB SQL equivalents of the streaming jobs' results after the entire feed has been processed."""

from __future__ import annotations

from bidyard.queries.uploads_sql import NORMALIZED_LINES, VALID_LINES

STREAM_INGEST_LISTINGS = f"""
    SELECT * FROM ({VALID_LINES}) QUALIFY line_no = min(line_no) OVER (PARTITION BY listing_id)"""

STREAM_CATEGORY_VELOCITY = f"""
    SELECT category, year(list_date) || 'Q' || quarter(list_date) AS list_period,
        count(DISTINCT listing_id) AS category_velocity
    FROM ({NORMALIZED_LINES}) WHERE listing_id IS NOT NULL AND category IS NOT NULL AND list_date IS NOT NULL GROUP BY 1, 2"""

STREAM_SELLER_ACTIVITY = f"""
    SELECT seller_id, count(*) AS seller_listing_count, avg(asking_price) AS seller_avg_price,
        avg((sold != 0)::INTEGER) AS seller_sold_rate
    FROM (
        SELECT * FROM ({NORMALIZED_LINES}) WHERE listing_id IS NOT NULL AND seller_id IS NOT NULL AND asking_price IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY listing_id))
    GROUP BY seller_id"""

STREAM_PRICE_ALERTS = f"""
    SELECT * FROM (
        SELECT listing_id,
            CASE WHEN asking_price / peer_median <= 0.8 THEN 'underpriced'
                WHEN asking_price / peer_median > 1.2 THEN 'overpriced' END AS price_label,
            line_no, seller_id, asking_price, peer_median
        FROM ({NORMALIZED_LINES})
        JOIN (SELECT category, condition, median(asking_price) AS peer_median FROM listings GROUP BY ALL)
            USING (category, condition)
        WHERE listing_id IS NOT NULL AND sold = 0 AND peer_median != 0)
    WHERE price_label IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY listing_id, price_label)"""

STREAM_RETRAIN_TRIGGERS = """
    SELECT trigger_no, count(*) AS new_listings, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
        count(*) = 1000 AS fired
    FROM (
        SELECT min(line_no) AS line_no, (row_number() OVER (ORDER BY min(line_no)) - 1) // 1000 + 1 AS trigger_no
        FROM raw_listings ANTI JOIN listings USING (listing_id) WHERE listing_id IS NOT NULL GROUP BY listing_id)
    GROUP BY trigger_no"""
