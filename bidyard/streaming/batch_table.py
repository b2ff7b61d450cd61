"""An append-only table written one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidyard.runtime import create_local_dataframe
from bidyard.sources import files
from bidyard.sources.tables import current_version_path, publish

BATCHES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class BatchTable:
    """A table with idempotent writes: each batch is published under its id, so a retry overwrites its own output.

    ``combine`` merges rows from multiple batches into the table's rows; without it, batches are simply unioned.
    Every ``snapshot_every`` parts of the same span are compacted into one snapshot. Readers therefore open few
    parts, and the number of times a row is rewritten grows only logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = BATCHES_PER_SNAPSHOT

    def write(self, df: DataFrame, batch_id: int, is_folded: bool = False) -> DataFrame:
        """Write a batch and return the stored rows. Set ``is_folded`` to skip ``combine`` for already merged rows."""
        path = f"{self.path}/batches/{batch_id:012d}"
        stored = publish(df if is_folded else self._folded(df), path)
        if (span := self._span(batch_id)) > 1:
            part_paths = [
                current_version_path(self.spark, path),
                *self._parts(batch_id - span + 1, batch_id),
            ]
            publish(
                self._folded(self._scan(part_paths)),
                f"{self.path}/snapshots/{batch_id:012d}",
            )
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or only the batches with an id lower than ``before``."""
        part_paths = self._parts(0, self.last_batch() + 1 if before is None else before)
        return (
            self._folded(self._scan(part_paths))
            if len(part_paths) > 1
            else self._scan(part_paths)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, returning an empty DataFrame if it has not been written."""
        version_path = current_version_path(
            self.spark, f"{self.path}/batches/{batch_id:012d}"
        )
        return self._scan([version_path] if version_path else [])

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        batch_dirs = reversed(
            files.list_dir(self.spark, f"{self.path}/batches", "[0-9]*")
        )
        return next(
            (
                int(name)
                for name in batch_dirs
                if current_version_path(self.spark, f"{self.path}/batches/{name}")
            ),
            -1,
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.combine(df) if self.combine else df

    def _scan(self, part_paths: list[str]) -> DataFrame:
        if not part_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*part_paths)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the snapshot ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        return span

    def _parts(self, start: int, before: int) -> list[str]:
        """Return the fewest committed snapshot and batch paths that cover the batch range ``[start, before)``."""
        part_paths, batch_id = [], before - 1
        while batch_id >= start:
            snapshot_path = current_version_path(
                self.spark, f"{self.path}/snapshots/{batch_id:012d}"
            )
            if part_path := snapshot_path or current_version_path(
                self.spark, f"{self.path}/batches/{batch_id:012d}"
            ):
                part_paths.append(part_path)
            batch_id -= self._span(batch_id) if snapshot_path else 1
        return part_paths
