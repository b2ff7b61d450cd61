"""Continuous ingestion of the feed into a typed table with one row per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.operators.grouping import first_per_key
from bidyard.plans.feed import (
    filter_rejected_lines,
    normalize_labels,
    cast_listing_columns,
    filter_valid_lines,
)
from bidyard.runtime import run_concurrently
from bidyard.sources.schemas import FEED_LINE_SCHEMA, LISTING_SCHEMA, to_ddl
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.feed import FeedJob


class ListingIngest(FeedJob):
    """Keep the valid line with the lowest ``line_no`` per listing, even if it arrives late; quarantine invalid lines."""

    name = "ingest"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listings = BatchTable(
            spark,
            f"{folder}/listings",
            to_ddl({**LISTING_SCHEMA, "sold": "int", "line_no": "bigint"}),
            combine=_get_earliest_lines,
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            to_ddl({**FEED_LINE_SCHEMA, "reason": "string"}),
            combine=lambda df: df.distinct(),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Return the feed unchanged, since the output table is the only state."""
        return feed

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write valid lines to the listings table and rejected lines to the quarantine table."""
        accepted = normalize_labels(
            cast_listing_columns(_get_earliest_lines(filter_valid_lines(batch)))
        ).select(*LISTING_SCHEMA, "line_no")
        run_concurrently(
            self.spark,
            lambda: self.listings.write(accepted, batch_id, is_folded=True),
            lambda: self.quarantine.write(filter_rejected_lines(batch), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the listings with their source line numbers."""
        return self.listings.read()


def _get_earliest_lines(lines: DataFrame) -> DataFrame:
    return first_per_key(lines, ["listing_id"], "line_no")
