"""Streaming source for the listing feed and the base class for jobs that consume it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.sources import files
from bidyard.sources.schemas import FEED_LINE_SCHEMA, to_ddl
from bidyard.sources.tables import resolve_data_path

FILES_PER_BATCH = 1000

# Use RocksDB because the state has one row per listing and would outgrow the heap. Changelog checkpointing saves
# only each batch's changes, and disabling row count tracking avoids a key lookup before every write.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, oldest first.

    By default a batch reads all available files, so a backlog may be stored in any order.
    """
    reader = spark.readStream.schema(to_ddl(FEED_LINE_SCHEMA))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = resolve_data_path(spark, path, "the listing feed")
    if not files.is_dir(spark, location):
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with ``aggregates`` over its rows in that batch.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an arbitrary row. An aggregation
    combines them map-side. In update mode it emits every key updated by a batch, and a key is new if all its rows
    have the same batch timestamp. There is no watermark because arbitrarily late data must be accepted.
    """
    timestamped = with_expressions(stream, _batch_time="current_timestamp()")
    aggregated = timestamped.groupBy(*keys).agg(
        *aliased_columns(_is_new="min(_batch_time) = max(_batch_time)", **aggregates)
    )
    return aggregated.filter("_is_new").drop("_is_new")


class FeedJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under ``folder``."""

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Build the streaming query plan."""

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def read(
        self, path: str, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the feed at ``path``. A backlog is split into batches so that a failure reprocesses only one."""
        return read_feed(self.spark, path, files_per_batch)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. '1 minute'. If omitted, process available data and stop."""
        writer = (
            self.transform(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _apply_state_settings(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available lines and return the result."""
        self.start(feed).awaitTermination()
        return self.result()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not set. A query copies them on start."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
