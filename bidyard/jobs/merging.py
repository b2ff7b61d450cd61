"""Ingest uploads and feed lines: publish valid rows and quarantine the rest with a rejection reason.

A merge never modifies its input. It publishes a new version of a copy, so after an interruption readers
see either the complete old table or the complete new one. Later merges into the same folder build on that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, literal
from bidyard.jobs import layout
from bidyard.operators.joins import Lookup
from bidyard.operators.upsert import upsert
from bidyard.plans.feed import get_latest_listings, filter_rejected_lines
from bidyard.plans.uploads import (
    MALFORMED,
    get_latest_profiles,
    parse_listing_lines,
    parse_seller_lines,
)
from bidyard.runtime import run_concurrently, spread
from bidyard.sources.schemas import FEED_LINE_SCHEMA, LISTING_SCHEMA, SELLER_SCHEMA
from bidyard.sources.tables import is_published, publish, read_table, require_columns


def ingest_listing_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append parsed listing files to previous uploads and return every line with its ``status``.

    Re-uploading a file under the same name replaces its earlier lines.
    """
    parsed = parse_listing_lines(spread(lines))
    file_names = lines.select("file_name")
    valid_df, malformed_df = run_concurrently(
        lines.sparkSession,
        lambda: _upsert_rows(
            parsed.filter("well_formed").select(
                "line_no", "file_name", *LISTING_SCHEMA
            ),
            file_names,
            f"{out_dir}/{layout.UPLOADED_LISTINGS}",
        ),
        lambda: _upsert_rows(
            with_expressions(
                parsed.filter("NOT well_formed").select(*lines.columns),
                reason=literal(MALFORMED),
            ),
            file_names,
            f"{out_dir}/{layout.QUARANTINE}/listing_files",
        ),
    )
    rejected = malformed_df.selectExpr("line_no", "file_name", "reason AS status")
    status_df = with_expressions(valid_df, status="'ok'").unionByName(
        rejected, allowMissingColumns=True
    )
    return status_df.select("line_no", "file_name", "status", *LISTING_SCHEMA)


def merge_seller_files(lines: DataFrame, sellers: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the latest uploaded profile for each seller into the seller table."""
    parsed = parse_seller_lines(lines)
    rejected = parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason")
    merged, _ = run_concurrently(
        lines.sparkSession,
        lambda: _merge_changes(
            sellers.select(*SELLER_SCHEMA),
            get_latest_profiles(parsed),
            f"{out_dir}/{layout.MERGED_SELLERS}",
        ),
        lambda: _upsert_rows(
            rejected,
            lines.select("file_name"),
            f"{out_dir}/{layout.QUARANTINE}/seller_files",
        ),
    )
    return merged


def merge_feed(feed: DataFrame, listings: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the latest valid feed line for each listing into the listing table."""
    require_columns(feed, FEED_LINE_SCHEMA, "the listing feed")
    merged, _ = run_concurrently(
        feed.sparkSession,
        lambda: _merge_changes(
            listings.select(*LISTING_SCHEMA),
            get_latest_listings(feed),
            f"{out_dir}/{layout.MERGED_LISTINGS}",
        ),
        lambda: _upsert_rows(
            filter_rejected_lines(feed),
            feed.select("line_no"),
            f"{out_dir}/{layout.QUARANTINE}/feed",
        ),
    )
    return merged


def _upsert_rows(df: DataFrame, keys_df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` together with the existing rows whose keys are not in ``keys_df``."""
    spark = df.sparkSession
    if is_published(spark, path):
        lookup = Lookup.store(keys_df.distinct(), keys_df.columns).for_join()
        df = df.unionByName(
            read_table(spark, path).join(lookup, keys_df.columns, "left_anti"),
            allowMissingColumns=True,
        )
    return publish(df, path)


def _merge_changes(base_df: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Upsert ``changes`` into the published table (or ``base_df`` if there is none), keyed on the first column."""
    spark = base_df.sparkSession
    target_df = (
        read_table(spark, path).select(*base_df.columns)
        if is_published(spark, path)
        else base_df
    )
    return publish(upsert(target_df, changes, base_df.columns[0]), path)
