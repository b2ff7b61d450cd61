"""Listings as standardised feature vectors, and single-pass aggregations over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from bidyard.errors import ModelError
from bidyard.functions.formulas import with_expressions
from bidyard.ml.kernels import as_matrix, nearest_centre_indices, unpack_blocks
from bidyard.plans.matrices import FeatureSet, Scaler
from bidyard.runtime import cached, session_setting

# Fewer points than this do not justify the overhead of a separate task in every iteration.
_LEAST_POINTS_PER_TASK = 25_000
# Up to this many tasks, partial sums (a few values per centre each) are added on the driver to avoid a shuffle.
_MOST_TOTALS_COLLECTED = 256
# Spark sizes batches by row count, but each block row is about a megabyte. Small batches are far cheaper to transfer.
_CACHE_BATCH = ("spark.sql.inMemoryColumnarStorage.batchSize", "4")
_ARROW_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * 2**20))


@dataclass(frozen=True)
class PointSet:
    """Rows with a ``point`` array column holding their imputed features, standardised by ``scaler``."""

    rows: DataFrame
    scaler: Scaler

    @classmethod
    def of(cls, features: FeatureSet, scaler: Scaler | None = None) -> PointSet:
        """Standardise a feature set, fitting a scaler on its rows if none is given.

        The rows are read repeatedly, so they should be materialized.
        """
        scaler = scaler or Scaler.learn(features.matrix(), features.features)
        coordinates = ", ".join(
            scaler.standardised(name, expr) for name, expr in features.filled().items()
        )
        return cls(
            with_expressions(features.rows, point=f"array({coordinates})"), scaler
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in coordinate order."""
        return tuple(self.scaler.means)

    @property
    def coordinates(self) -> list[str]:
        """The SQL expression for each coordinate."""
        return [f"point[{axis}]" for axis in range(len(self.features))]

    @cached_property
    def size(self) -> int:
        """The number of points."""
        return self.rows.count()

    def require_points(self) -> None:
        """Raise ``ModelError`` if there are no points to train on."""
        if not self.size:
            raise ModelError("There are no listings to learn from.")

    def probes(self, sample_size: int) -> np.ndarray:
        """Sample about ``sample_size`` points for estimating the cost of a pass."""
        sampled_rows = (
            self.rows.select("point")
            .sample(min(sample_size / self.size, 1.0), seed=0)
            .collect()
        )
        return np.array([row.point for row in sampled_rows]).reshape(
            -1, len(self.features)
        )

    def blocks(self) -> PointBlocks:
        """Pack the points into blocks for a single pass."""
        return PointBlocks.pack(
            self.rows.select("point", xxhash64("listing_id")), len(self.features)
        )

    @contextmanager
    def cached_blocks(self) -> Iterator[PointBlocks]:
        """Yield the points as blocks, partitioned across cores and cached for an iterative fit."""
        spark = self.rows.sparkSession
        blocks = self.blocks()
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = math.ceil(self.size / _LEAST_POINTS_PER_TASK)
        # Scanning only a few files leaves cores idle; a large table has enough splits and is not repartitioned.
        if 0 < num_tasks <= 4 * num_cores:
            blocks_df = blocks.table.repartition(min(num_tasks, num_cores))
            num_partitions = min(num_tasks, num_cores)
        else:
            blocks_df = blocks.table
            num_partitions = self.rows.rdd.getNumPartitions()
        with session_setting(spark, *_CACHE_BATCH), session_setting(
            spark, *_ARROW_BATCH
        ), cached(blocks_df) as cached_df:
            yield PointBlocks(
                cached_df,
                blocks.width,
                few_tasks=num_partitions <= _MOST_TOTALS_COLLECTED,
            )


@dataclass(frozen=True)
class PointBlocks:
    """Points packed into blocks of several thousand per row, to avoid per-point conversion on every pass."""

    table: DataFrame
    width: int
    few_tasks: bool = False

    @classmethod
    def pack(cls, points: DataFrame, num_features: int) -> PointBlocks:
        """Pack the two columns of ``points`` (coordinates, then id hashes) into binary blocks."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = as_matrix(batch.column(0), num_features)
                ids = batch.column(1).to_numpy()
                yield pa.record_batch(
                    {"block": [matrix.T.tobytes()], "ids": [ids.tobytes()]}
                )

        return cls(
            points.mapInArrow(pack_batches, "block binary, ids binary"), num_features
        )

    def total(self, reduce_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``reduce_block`` over all blocks, using a shuffle if there are many tasks."""
        num_features = self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                matrix
                for batch in batches
                for matrix in unpack_blocks(batch["block"], num_features)
            )
            yield pa.record_batch(
                {"amounts": [np.ravel(sum(map(reduce_block, matrices), 0.0))]}
            )

        return self._summed(
            self.table.select("block").mapInArrow(
                sum_partition, "amounts array<double>"
            )
        )

    @contextmanager
    def narrowed(
        self,
        predicate: Callable[[np.ndarray], np.ndarray],
        reduce_excluded: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[PointBlocks, np.ndarray]]:
        """Yield the cached points matching ``predicate`` and the sum of ``reduce_excluded`` over the rest, in one pass."""
        num_features = self.width

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {"block": "binary", "ids": "binary", "rest": pa.list_(pa.float64())}
            )
            excluded_sum = 0.0
            for batch in batches:
                for matrix, ids in zip(
                    unpack_blocks(batch["block"], num_features),
                    batch["ids"],
                    strict=True,
                ):
                    mask = predicate(matrix)
                    excluded_sum += reduce_excluded(matrix.T.compress(~mask, axis=1).T)
                    selected_arrays = (
                        matrix.T.compress(mask, axis=1),
                        np.frombuffer(ids.as_buffer(), np.uint64)[mask],
                    )
                    yield pa.record_batch(
                        [*([array.tobytes()] for array in selected_arrays), [None]],
                        schema=schema,
                    )
            yield pa.record_batch(
                [[b""], [b""], [np.ravel(excluded_sum)]], schema=schema
            )

        with cached(
            self.table.mapInArrow(
                split_blocks, "block binary, ids binary, rest array<double>"
            )
        ) as cached_df:
            excluded_total = self._summed(
                cached_df.selectExpr("rest AS amounts").dropna()
            )
            yield replace(
                self, table=cached_df.filter("length(ids) > 0").drop("rest")
            ), excluded_total

    def lowest(
        self, score_block: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the lowest-scoring point across all blocks for each row of scores from ``score_block(points, ids)``."""
        num_features = self.width

        def find_block_minima(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for matrix, ids in zip(
                    unpack_blocks(batch["block"], num_features),
                    batch["ids"],
                    strict=True,
                ):
                    scores = score_block(
                        matrix, np.frombuffer(ids.as_buffer(), np.uint64)
                    )
                    block_minima = {
                        "score": scores.min(axis=1),
                        "point": list(matrix[scores.argmin(axis=1)]),
                    }
                    yield pa.record_batch(
                        {"place": np.arange(len(scores)), **block_minima}
                    )

        candidates_df = self.table.mapInArrow(
            find_block_minima, "place bigint, score double, point array<double>"
        )
        minima_df = candidates_df.groupBy("place").agg(
            F.min(struct("score", "point")).point
        )
        return np.array([point for _, point in sorted(minima_df.collect())])

    def _summed(self, partial_sums: DataFrame) -> np.ndarray:
        """Sum the per-task ``amounts`` arrays element-wise. A task with no blocks contributes a single 0."""
        if self.few_tasks:
            return sum(
                (
                    partial_sum.values.to_numpy()
                    for partial_sum in partial_sums.toArrow()["amounts"]
                ),
                np.zeros(1),
            )
        exploded_df = partial_sums.selectExpr("posexplode(amounts) AS (place, amount)")
        return (
            exploded_df.groupBy("place")
            .sum("amount")
            .toArrow()
            .sort_by("place")
            .column(1)
            .to_numpy()
        )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``point``. Use when there are too many centres for a SQL expression."""

    def assign(points: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centre_indices(as_matrix(points, centres.shape[1]), centres),
            pa.int32(),
        )

    return arrow_udf(assign, "int")("point")
