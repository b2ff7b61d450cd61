"""Parse raw lines from the listing feed and uploads into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions
from bidyard.functions.listing import IS_SOLD
from bidyard.functions.parsing import to_date, to_flag, to_integer, to_number
from bidyard.functions.text import tidy_label
from bidyard.operators.grouping import first_per_key, last_per_key
from bidyard.sources.schemas import FEED_LINE_SCHEMA, LISTING_SCHEMA, SELLER_SCHEMA

LABEL_COLUMNS = ("category", "make", "condition", "region")
# Columns where missing or unparseable values default to 0.
COUNT_COLUMNS = ("views", "bids", "inquiries", "sold")

_PARSERS = {"int": to_integer, "double": to_number, "date": to_date, "boolean": to_flag}

# Reason a raw line fails listing validation; null for valid lines.
REJECTION_REASON = (
    "CASE WHEN listing_id IS NULL THEN 'missing listing_id'"
    " WHEN seller_id IS NULL THEN 'missing seller_id'"
    " WHEN category IS NULL THEN 'missing category'"
    " WHEN asking_price IS NULL THEN 'missing asking_price'"
    f" WHEN {to_number('asking_price')} IS NULL THEN 'unreadable asking_price' END"
)


def _build_parse_exprs(schema: Mapping[str, str]) -> dict[str, str]:
    return {
        name: _PARSERS[dtype](name)
        for name, dtype in schema.items()
        if dtype in _PARSERS
    }


def cast_listing_columns(lines: DataFrame) -> DataFrame:
    """Cast the numeric and date columns. ``sold`` stays an integer so invalid values can be reported."""
    parse_exprs = _build_parse_exprs({**LISTING_SCHEMA, "sold": "int"})
    count_exprs = {name: f"coalesce({parse_exprs[name]}, 0)" for name in COUNT_COLUMNS}
    return with_expressions(lines, **{**parse_exprs, **count_exprs})


def cast_seller_columns(lines: DataFrame) -> DataFrame:
    """Cast the numeric and boolean columns of seller profiles."""
    return with_expressions(lines, **_build_parse_exprs(SELLER_SCHEMA))


def normalize_labels(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Trim and title-case the label columns."""
    return with_expressions(df, **{name: tidy_label(name) for name in columns})


def first_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``listing_id``, keeping the first line and counting the duplicates in ``removed``."""
    lines_with_id = feed.select(*FEED_LINE_SCHEMA).filter("listing_id IS NOT NULL")
    return first_per_key(
        lines_with_id, ["listing_id"], "line_no", removed="count(*) - 1"
    )


def filter_valid_lines(feed: DataFrame) -> DataFrame:
    """Return lines with a listing ID, seller ID, category and parseable price, without casting them."""
    return feed.select(*FEED_LINE_SCHEMA).filter(f"{REJECTION_REASON} IS NULL")


def filter_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return lines that fail validation, with their original values and a rejection ``reason``."""
    return with_expressions(feed, reason=REJECTION_REASON).filter("reason IS NOT NULL")


def get_latest_listings(
    feed: DataFrame, label_columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return the latest valid line per listing, cast to the listing schema with ``label_columns`` normalized."""
    latest = last_per_key(filter_valid_lines(feed), ["listing_id"], "line_no")
    return with_expressions(
        normalize_labels(cast_listing_columns(latest), label_columns), sold=IS_SOLD
    ).select(*LISTING_SCHEMA, "line_no")
