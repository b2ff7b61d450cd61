"""Signals that enough new listings have arrived to retrain the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.operators.grouping import summarize
from bidyard.operators.ranking import with_rank
from bidyard.runtime import checkpoint, create_local_dataframe
from bidyard.sources.tables import current_version_path, publish
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.ordered import OrderedFeedJob, get_earliest_line_per_key

LISTINGS_PER_TRIGGER = 1000

_GROUP_SCHEMA = (
    "trigger_no bigint, new_listings bigint, first_line_no bigint, last_line_no bigint"
)
# Stored listings seed the streaming state with this line number, which sorts before all others.
_LINE_NO_SENTINEL = f"({-(2**63) + 1}L - 1)"


class RetrainTriggers(OrderedFeedJob):
    """Count new listings in arrival order and fire a retraining trigger for every ``group_size`` of them."""

    name = "retraining"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        group_size: int = LISTINGS_PER_TRIGGER,
    ):
        super().__init__(spark, folder)
        self.listings = listings
        self.group_size = group_size
        self.fired = BatchTable(spark, f"{folder}/fired", _GROUP_SCHEMA)
        self.unfinished = BatchTable(spark, f"{folder}/unfinished", _GROUP_SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        """Return the earliest line of each listing that was not already stored when the job first started."""
        path = f"{self.folder}/stored_ids"
        if not current_version_path(self.spark, path):
            publish(
                self.listings.select(
                    "listing_id", *aliased_columns(line_no=_LINE_NO_SENTINEL)
                ),
                path,
            )
        lines = feed.select("listing_id", "line_no").filter("listing_id IS NOT NULL")
        # Use a second streaming source so that the stored ids are read only once, in the first batch.
        stored_ids = self.spark.readStream.schema(lines.schema).parquet(
            current_version_path(self.spark, path)
        )
        return get_earliest_line_per_key(
            lines.union(stored_ids), ["listing_id"]
        ).filter(f"line_no > {_LINE_NO_SENTINEL}")

    def store_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Group new listings, continuing from the previous batch's partial group, and append completed triggers."""
        partial_group = self.unfinished.read_batch(batch_id - 1).first() or (
            1,
            0,
            None,
            None,
        )
        previous_count = (partial_group[0] - 1) * self.group_size + partial_group[1]
        group_columns = aliased_columns(
            trigger_no=f"({previous_count} + place - 1) DIV {self.group_size} + 1",
            new_listings="1L",
            first_line_no="line_no",
            last_line_no="line_no",
        )
        ranked = with_rank(lines.select("line_no"), "place", ["line_no"]).select(
            *group_columns
        )
        # Ensure the next listing's group has a row, even if it is still empty.
        next_group = (
            (previous_count + lines.count()) // self.group_size + 1,
            0,
            None,
            None,
        )
        groups = checkpoint(
            _merge_groups(
                ranked.union(
                    create_local_dataframe(
                        self.spark, [partial_group, next_group], _GROUP_SCHEMA
                    )
                )
            )
        )
        self.fired.write(groups.filter(f"new_listings = {self.group_size}"), batch_id)
        self.unfinished.write(
            groups.filter(f"new_listings < {self.group_size}"), batch_id
        )

    def result(self) -> DataFrame:
        """Return all groups, including the partial one, with a ``fired`` flag."""
        last_batch_id = self.unfinished.last_batch()
        groups = self.fired.read(before=last_batch_id + 1).union(
            self.unfinished.read_batch(last_batch_id).filter("new_listings > 0")
        )
        return with_expressions(groups, fired=f"new_listings = {self.group_size}")


def _merge_groups(partial_groups: DataFrame) -> DataFrame:
    return summarize(
        partial_groups,
        ["trigger_no"],
        new_listings="sum(new_listings)",
        first_line_no="min(first_line_no)",
        last_line_no="max(last_line_no)",
    )
