"""Parse uploaded CSV files, separating valid lines from those to be quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions
from bidyard.operators.grouping import last_per_key
from bidyard.plans.feed import cast_listing_columns, cast_seller_columns
from bidyard.sources.csv_files import split_lines
from bidyard.sources.schemas import LISTING_SCHEMA, SELLER_SCHEMA

MALFORMED = "malformed"

# Reason an uploaded line fails seller profile validation; null for valid lines.
_SELLER_REJECTION_REASON = (
    f"CASE WHEN NOT well_formed THEN '{MALFORMED}'"
    " WHEN seller_id IS NULL THEN 'missing seller_id'"
    " WHEN seller_type IS NULL THEN 'missing seller_type' END"
)


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Add the typed listing columns and a ``well_formed`` flag."""
    return cast_listing_columns(split_lines(lines, list(LISTING_SCHEMA)))


def parse_seller_lines(lines: DataFrame) -> DataFrame:
    """Add the typed seller columns and a rejection ``reason``, which is null for valid lines."""
    return with_expressions(
        cast_seller_columns(split_lines(lines, list(SELLER_SCHEMA))),
        reason=_SELLER_REJECTION_REASON,
    ).drop("well_formed")


def get_latest_profiles(parsed: DataFrame) -> DataFrame:
    """Return the latest valid profile for each seller."""
    valid_profiles = parsed.filter("reason IS NULL").select("line_no", *SELLER_SCHEMA)
    return last_per_key(valid_profiles, ["seller_id"], "line_no").select(*SELLER_SCHEMA)
