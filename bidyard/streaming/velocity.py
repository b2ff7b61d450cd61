"""Running counts of listings per category and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions
from bidyard.functions.listing import LIST_PERIOD
from bidyard.operators.grouping import summarize
from bidyard.plans.feed import normalize_labels, cast_listing_columns
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.feed import FeedJob, deduplicate_stream

_GROUP_KEYS = ["category", "list_period"]


class CategoryVelocity(FeedJob):
    """Count each listing once for every category and quarter in which it appears."""

    name = "velocity"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = BatchTable(
            spark,
            f"{folder}/category_velocity",
            "category string, list_period string, category_velocity bigint",
            combine=lambda df: summarize(
                df, _GROUP_KEYS, category_velocity="sum(category_velocity)"
            ),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Deduplicate the feed by category, quarter and listing id."""
        lines = with_expressions(
            normalize_labels(cast_listing_columns(feed), ["category"]),
            list_period=LIST_PERIOD,
        )
        keys = [*_GROUP_KEYS, "listing_id"]
        return deduplicate_stream(lines.select(*keys).dropna(), keys)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new listings to the counts."""
        self.counts.write(with_expressions(batch, category_velocity="1L"), batch_id)

    def result(self) -> DataFrame:
        """Return the listing count per category and quarter."""
        return self.counts.read()
