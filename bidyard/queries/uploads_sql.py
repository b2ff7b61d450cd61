"""DuckDB SQL equivalents of the upload queries."""

from __future__ import annotations

from collections.abc import Sequence

from bidyard.queries.cleaning_sql import (
    LISTING_COLUMNS,
    parse_integer_sql,
    parse_number_sql,
    normalize_label_columns_sql,
    cast_columns_sql,
)
from bidyard.sources.schemas import LISTING_SCHEMA, SELLER_SCHEMA

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'


def _parse_csv_sql(source_table: str, columns: Sequence[str]) -> str:
    field_exprs = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, start=1)
    )
    return rf"""
    SELECT line_no, file_name, regexp_full_match(text, '(({_CSV_FIELD_PATTERN}),){{{len(columns)}}}') AS ok, {field_exprs} FROM (
        SELECT *, list_transform(regexp_extract_all(text, '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
        FROM (SELECT *, regexp_replace(line, '\r$', '') || ',' AS text FROM {source_table})
        WHERE text != ',' AND NOT starts_with(line, '{columns[0]},'))"""


def _upsert_sql(target_table: str, key: str) -> str:
    return f"""
    SELECT *, CASE WHEN {key} IN (SELECT {key} FROM {target_table}) THEN 'updated' ELSE 'inserted' END AS change FROM sent
    UNION ALL SELECT *, 'kept' FROM {target_table} ANTI JOIN sent USING ({key})"""


NORMALIZED_LINES = normalize_label_columns_sql(f"({cast_columns_sql('raw_listings')})")

VALID_LINES = f"""
    SELECT {LISTING_COLUMNS}, line_no FROM ({NORMALIZED_LINES})
    WHERE listing_id IS NOT NULL AND seller_id IS NOT NULL AND category IS NOT NULL AND asking_price IS NOT NULL"""

READ_LISTING_FILES = f"""
    WITH lines AS ({_parse_csv_sql("listing_csv", list(LISTING_SCHEMA))})
    SELECT line_no, file_name, 'ok' AS status, {LISTING_COLUMNS} FROM ({cast_columns_sql("lines")}) WHERE ok
    UNION ALL BY NAME SELECT line_no, file_name, 'malformed' AS status FROM lines WHERE NOT ok"""

UPSERT_SELLER_FILES = f"""
    WITH sent AS (
        SELECT seller_id, seller_type, {parse_number_sql("tenure_years")} AS tenure_years,
            {parse_integer_sql("total_listings")} AS total_listings, {parse_number_sql("avg_rating")} AS avg_rating,
            CASE lower(trim(verified, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS verified
        FROM ({_parse_csv_sql("seller_csv", list(SELLER_SCHEMA))}) WHERE ok AND seller_id IS NOT NULL AND seller_type IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY seller_id))
    {_upsert_sql("sellers", "seller_id")}"""

UPSERT_LISTINGS = f"""
    WITH sent AS (
        SELECT * EXCLUDE (line_no) REPLACE (sold != 0 AS sold) FROM ({VALID_LINES})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY listing_id))
    {_upsert_sql("listings", "listing_id")}"""
