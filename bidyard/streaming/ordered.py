"""Streaming jobs that require the feed in line order because their output is final once written."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidyard.errors import LineOrderError
from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.runtime import checkpoint_with_metrics
from bidyard.sources.tables import publish_records, read_json
from bidyard.streaming.feed import FeedJob


def get_earliest_line_per_key(
    stream: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Emit the lowest ``line_no`` per key, with that line's ``columns``, in the batch where the line first appears.

    Duplicate keys are combined map-side. A redelivered line has a later batch timestamp, so it is not emitted
    again. A late line with a lower ``line_no`` is emitted, and its number identifies it as out of order.
    """
    timestamped = with_expressions(stream, _batch_time="current_timestamp()")
    earliest_line_expr = (
        f"min(struct({', '.join(['line_no', '_batch_time', *columns])}))"
    )
    aggregated = timestamped.groupBy(*keys).agg(
        *aliased_columns(_line=earliest_line_expr, _now="max(_batch_time)")
    )
    return (
        aggregated.filter("_line._batch_time = _now")
        .select(*keys, "_line.*")
        .drop("_batch_time")
    )


class OrderedFeedJob(FeedJob):
    """A job that fails before writing a batch if a line that affects its output arrives out of order.

    Lines may be in any order within a batch, and entire deliveries may be replayed.
    """

    @abstractmethod
    def store_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Every ``line_no`` is greater than those in all earlier batches."""

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate the batch against the ``line_no`` high-water mark, write it, and save the new high-water mark."""
        lines, metrics = checkpoint_with_metrics(
            batch, first="min(line_no)", last="max(line_no)"
        )
        prev_max_line_no = (
            read_json(self.spark, self._mark(batch_id - 1), "line_no bigint")
            .first()
            .line_no
            if batch_id
            else None
        )
        if (
            None not in (prev_max_line_no, metrics["first"])
            and metrics["first"] <= prev_max_line_no
        ):
            raise LineOrderError(
                f"The {self.name} job needs the feed in line order, but got line {metrics['first']} after line {prev_max_line_no}."
                " Start it in a new folder, with the whole backlog as its first batch."
            )
        self.store_lines(lines, batch_id)
        max_line_no = prev_max_line_no if metrics["last"] is None else metrics["last"]
        publish_records(self.spark, [{"line_no": max_line_no}], self._mark(batch_id))

    def _mark(self, batch_id: int) -> str:
        return f"{self.folder}/last_line/{batch_id:012d}"
