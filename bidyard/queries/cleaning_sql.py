"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

LISTING_COLUMNS = """listing_id, seller_id, category, make, year, condition, hours_used, asking_price, region,
    list_date, views, bids, inquiries, sold, days_on_market, final_price"""


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a string column as a finite number, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def parse_integer_sql(column: str) -> str:
    """Return SQL that parses a string column as an integer, truncating toward zero."""
    return f"TRY_CAST(trunc({parse_number_sql(column)}) AS INTEGER)"


def normalize_label_sql(column: str) -> str:
    """Return SQL that trims and title-cases a label."""
    whitespace = r"[\pZ\t-\r\x{85}]"
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all(regexp_replace({column}, '^{whitespace}+|{whitespace}+$', '', 'g'), '[{cased}]+|[^{cased}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({title_cased}, '') END"


def cast_columns_sql(table: str) -> str:
    """Return SQL that casts the numeric and date columns from strings."""
    return f"""
    SELECT * REPLACE (
        {parse_integer_sql("year")} AS year,
        {parse_number_sql("hours_used")} AS hours_used,
        {parse_number_sql("asking_price")} AS asking_price,
        CASE WHEN regexp_full_match(trim(list_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(trim(list_date, ' ') AS DATE) END AS list_date,
        coalesce({parse_integer_sql("views")}, 0) AS views,
        coalesce({parse_integer_sql("bids")}, 0) AS bids,
        coalesce({parse_integer_sql("inquiries")}, 0) AS inquiries,
        coalesce({parse_integer_sql("sold")}, 0) AS sold,
        {parse_integer_sql("days_on_market")} AS days_on_market,
        {parse_number_sql("final_price")} AS final_price)
    FROM {table}"""


def normalize_label_columns_sql(table: str) -> str:
    """Return SQL that normalizes the four label columns."""
    label_exprs = ", ".join(
        f"{normalize_label_sql(name)} AS {name}"
        for name in ("category", "make", "condition", "region")
    )
    return f"SELECT * REPLACE ({label_exprs}) FROM {table}"


def impute_mode_sql(table: str, column: str, default: str) -> str:
    """Return SQL that imputes nulls in ``column`` with the category mode, falling back to ``default``."""
    return f"""
    SELECT listed.* REPLACE (coalesce(listed.{column}, modes.{column}, {default}) AS {column})
    FROM {table} listed LEFT JOIN (
        SELECT category, {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY category, {column}
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, {column}) = 1
    ) modes USING (category)"""


def impute_hours_sql(table: str) -> str:
    """Return SQL that imputes missing hours with the median by category and year, then by category, then overall."""
    return f"""
    SELECT * REPLACE (coalesce(hours_used, median(hours_used) OVER ()) AS hours_used) FROM (
        SELECT * REPLACE (coalesce(hours_used, median(hours_used) OVER (PARTITION BY category)) AS hours_used) FROM (
            SELECT * REPLACE (coalesce(hours_used, CASE WHEN year IS NOT NULL
                THEN median(hours_used) OVER (PARTITION BY category, year) END) AS hours_used)
            FROM {table}))"""


def cap_outliers_sql(table: str) -> str:
    """Return SQL that adds per-category price limits and clips prices, hours and days on market."""
    return f"""
    SELECT * REPLACE (
        least(greatest(asking_price, price_floor), price_cap) AS asking_price,
        CASE WHEN hours_used > 30000 THEN 30000 ELSE hours_used END AS hours_used,
        CASE WHEN days_on_market > 365 THEN 365 ELSE days_on_market END AS days_on_market)
    FROM {table} JOIN (
        SELECT category, quantile_cont(asking_price, 0.005) AS price_floor,
            quantile_cont(asking_price, 0.995) AS price_cap
        FROM {table} GROUP BY category
    ) USING (category)"""


def derive_columns_sql(table: str) -> str:
    """Return SQL that adds age, price band and calendar fields."""
    return f"""
    SELECT *, 2024 - year::DOUBLE AS age_years,
        CASE WHEN asking_price <= 0 THEN NULL WHEN asking_price <= 10000 THEN '<$10K'
            WHEN asking_price <= 30000 THEN '$10K–$30K' WHEN asking_price <= 75000 THEN '$30K–$75K'
            WHEN asking_price <= 150000 THEN '$75K–$150K' WHEN asking_price <= 1000000 THEN '>$150K' END AS price_band,
        year(list_date)::INTEGER AS list_year, month(list_date)::INTEGER AS list_month,
        quarter(list_date)::INTEGER AS list_qtr
    FROM {table}"""


def join_profiles_sql(table: str) -> str:
    """Return SQL that left-joins seller profiles and imputes missing profile values."""
    return f"""
    SELECT listed.*, coalesce(seller_type, 'unknown') AS seller_seller_type,
        coalesce(tenure_years, median(tenure_years) OVER ()) AS seller_tenure_years,
        total_listings AS seller_total_listings,
        coalesce(avg_rating, median(avg_rating) OVER ()) AS seller_avg_rating,
        coalesce(verified, false) AS seller_verified
    FROM {table} listed LEFT JOIN sellers USING (seller_id)"""


COERCE_LISTING_TYPES = (
    f"SELECT line_no, {LISTING_COLUMNS} FROM ({cast_columns_sql('raw_listings')})"
)

DEDUPE_LISTINGS = """
    SELECT listing_id, * EXCLUDE (listing_id, received_at), count(*) OVER (PARTITION BY listing_id) - 1 AS removed
    FROM raw_listings WHERE listing_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY listing_id)"""

NORMALIZE_LISTING_LABELS = f"SELECT line_no, category, make, condition, region FROM ({normalize_label_columns_sql('raw_listings')})"

IMPUTE_LISTING_GAPS = f"""
    WITH makes AS ({impute_mode_sql("listings", "make", "'Unknown'")}), hours AS ({impute_hours_sql("makes")})
    SELECT listing_id, make, year, hours_used FROM ({impute_mode_sql("hours", "year", "2010")})"""

CAP_LISTING_OUTLIERS = f"""
    SELECT listing_id, asking_price, price_floor, price_cap, hours_used, days_on_market FROM ({cap_outliers_sql("listings")})"""

DERIVE_AGE_BAND_CALENDAR = f"""
    SELECT listing_id, age_years, price_band, list_year, list_month, list_qtr FROM ({derive_columns_sql("listings")})"""

ATTACH_SELLER_PROFILES = (
    f"SELECT listing_id, COLUMNS('^seller_') FROM ({join_profiles_sql('listings')})"
)

CLEAN_LISTINGS = f"""
    WITH first_lines AS (
        SELECT {LISTING_COLUMNS} FROM ({DEDUPE_LISTINGS}) WHERE seller_id IS NOT NULL AND category IS NOT NULL),
    parsed AS ({cast_columns_sql("first_lines")}),
    makes AS ({impute_mode_sql("parsed", "make", "'Unknown'")}),
    priced AS (SELECT * FROM ({impute_hours_sql("makes")}) WHERE asking_price IS NOT NULL),
    years AS ({impute_mode_sql("priced", "year", "2010")}),
    bounded AS (SELECT {LISTING_COLUMNS} FROM ({cap_outliers_sql("years")})),
    labels AS ({normalize_label_columns_sql("bounded")}),
    calendar AS ({derive_columns_sql("labels")})
    {join_profiles_sql("calendar")}"""

VALIDATE_RAW_LISTINGS = f"""
    WITH lines AS (SELECT *, {parse_number_sql("asking_price")} AS price, {parse_number_sql("sold")} AS flag FROM raw_listings)
    SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM (
        SELECT 'min_listings' AS rule, greatest(10000 - count(*), 0) AS violations FROM lines
        UNION ALL SELECT 'min_sellers', greatest(500 - count(*), 0) FROM sellers
        UNION ALL SELECT 'unique_listing_id', count(*) - count(DISTINCT listing_id) FROM lines
        UNION ALL SELECT 'price_present', count(*) FROM lines WHERE price IS NULL
        UNION ALL SELECT 'price_positive', count(*) FROM lines WHERE price <= 0
        UNION ALL SELECT 'sold_binary', count(*) FROM lines WHERE sold IS NOT NULL AND coalesce(flag, 2) NOT IN (0, 1)
        UNION ALL SELECT 'known_seller', count(*) FROM lines ANTI JOIN sellers USING (seller_id))"""
