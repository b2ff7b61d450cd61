"""Seller metrics, maintained incrementally as listings are inserted and updated."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.functions.listing import IS_SOLD
from bidyard.operators.grouping import summarize
from bidyard.plans.feed import cast_listing_columns
from bidyard.sources.schemas import to_ddl
from bidyard.sources.tables import is_published, publish_records, read_json
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.feed import FeedJob

# Pickle this module by value so that its functions are shipped to executors with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each state key costs one Python call, so listings are hashed into a fixed number of buckets.
STATE_BUCKETS = 2048

_LINE_SCHEMA = pa.schema(
    {
        "listing_id": "string",
        "line_no": "int64",
        "seller_id": "string",
        "asking_price": "double",
        "sold": "bool",
    }
)
_CHANGE_SCHEMA = {
    "seller_id": "string",
    "asking_price": "double",
    "sold": "boolean",
    "sign": "bigint",
}
_SUM_COLUMNS = ("listings", "price_sum", "sales")


class SellerActivity(FeedJob):
    """Aggregate each listing's latest line (highest ``line_no``) by seller; an update retracts the previous line.

    Prices are summed per order of magnitude, so retracting an extreme outlier leaves no rounding error
    in the sum of typical prices.

    The latest lines are hashed into ``buckets`` by listing id, and a batch rewrites every bucket that it changes.
    Each bucket should hold at most about 100,000 listings. The bucket count is fixed when the job first starts.
    """

    name = "seller_activity"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = STATE_BUCKETS):
        super().__init__(spark, folder)
        self.buckets = buckets
        self.sums = BatchTable(
            spark,
            f"{folder}/seller_sums",
            "seller_id string, magnitude bigint, listings bigint, price_sum double, sales bigint",
            combine=_aggregate_deltas,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Convert the feed to a changelog. Keyed state holds each listing's latest line, so no history is read."""
        typed = cast_listing_columns(feed).select(
            "listing_id",
            "line_no",
            "seller_id",
            "asking_price",
            *aliased_columns(sold=IS_SOLD),
        )
        latest = typed.dropna().mapInArrow(_deduplicate_batches, typed.schema)
        by_bucket = with_expressions(
            latest, bucket=f"pmod(xxhash64(listing_id), {self._lasting_buckets()})"
        ).groupBy("bucket")
        return by_bucket.applyInPandasWithState(
            _update_bucket_state,
            to_ddl(_CHANGE_SCHEMA),
            "lines binary",
            "update",
            "NoTimeout",
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's net change to each seller's totals."""
        deltas = with_expressions(
            batch,
            magnitude="floor(log10(1 + abs(asking_price)))",
            listings="sign",
            price_sum="sign * asking_price",
            sales="sign * int(sold)",
        )
        self.sums.write(deltas, batch_id)

    def result(self) -> DataFrame:
        """Return metrics for each seller with at least one current listing."""
        return summarize(
            self.sums.read().where("listings > 0"),
            ["seller_id"],
            seller_listing_count="sum(listings)",
            seller_avg_price="sum(price_sum) / sum(listings)",
            seller_sold_rate="sum(sales) / sum(listings)",
        )

    def _lasting_buckets(self) -> int:
        """Return the bucket count saved on the first run. Changing it on restart would map listings to wrong buckets."""
        path = f"{self.folder}/state_layout"
        if is_published(self.spark, path):
            return read_json(self.spark, path, "buckets int").first().buckets
        publish_records(self.spark, [{"buckets": self.buckets}], path)
        return self.buckets


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate listings within each Arrow batch before the shuffle to the stateful operator."""
    for batch in batches:
        yield batch.filter(_is_latest(batch))


def _update_bucket_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert lines into a bucket's state, yielding new versions with sign 1 and superseded ones with sign -1."""
    stored = (
        pa.ipc.open_stream(state.get[0]).read_next_batch()
        if state.exists
        else pa.RecordBatch.from_pylist([], _LINE_SCHEMA)
    )
    incoming = stored.slice(0, 0)
    for batch in batches:
        arrow_batch = pa.record_batch(
            [batch[name].to_numpy() for name in _LINE_SCHEMA.names], schema=_LINE_SCHEMA
        )
        incoming = (
            pa.concat_batches([incoming.filter(_is_latest(incoming)), arrow_batch])
            if len(incoming)
            else arrow_batch
        )
    lines = pa.concat_batches([stored, incoming])
    is_current = _is_latest(lines)
    signs = is_current.astype(np.int64) - (np.arange(len(lines)) < len(stored))
    if signs.any():
        state.update((_serialize_lines(lines.filter(is_current)),))
        changes = lines.append_column("sign", pa.array(signs)).filter(signs != 0)
        yield pd.DataFrame(
            {
                name: changes[name].to_numpy(zero_copy_only=False)
                for name in _CHANGE_SCHEMA
            }
        )


def _is_latest(lines: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the row with the highest ``line_no`` per listing, keeping the first row on ties."""
    listing_codes = lines["listing_id"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((~lines["line_no"].to_numpy(), listing_codes))
    is_latest = np.empty(len(lines), bool)
    is_latest[order] = np.diff(listing_codes[order], prepend=-1) != 0
    return is_latest


def _serialize_lines(lines: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink,
        _LINE_SCHEMA,
        options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False),
    ) as writer:
        writer.write_batch(lines)
    return sink.getvalue().to_pybytes()


def _aggregate_deltas(rows: DataFrame) -> DataFrame:
    """Sum deltas by seller and magnitude. Drop only all-zero rows, since a batch may change just the price."""
    sums = summarize(
        rows,
        ["seller_id", "magnitude"],
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))
