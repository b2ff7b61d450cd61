"""Materialise intermediate tables in shared storage. This truncates lineage, so a lost executor costs only a re-read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from bidyard.functions.formulas import aliased_columns
from bidyard.runtime import new_scratch_path, session_setting, get_shared_dir
from bidyard.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Workspace:
    """A scratch directory created by this run for its intermediate tables."""

    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Its shuffle files are no longer needed and are deleted immediately."""
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    def measure(
        self, df: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialise ``df`` and compute ``aggregates`` over its rows in the same pass."""
        observation = Observation()
        return (
            self.store(df.observe(observation, *aliased_columns(**aggregates))),
            observation.get,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted on exit."""
    with files.temporary_folder(spark, f"{get_shared_dir(spark)}/bidyard") as folder:
        yield Workspace(folder)


def application_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace for tables that back a returned DataFrame. They are retained until the application ends."""
    return Workspace(new_scratch_path(spark))


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for the lifetime of the application."""
    return application_workspace(df.sparkSession).store(df)


def with_row_id(df: DataFrame, column_name: str) -> DataFrame:
    """Add a unique row id column. The ids are stable only after the DataFrame has been materialised."""
    return df.withColumn(column_name, monotonically_increasing_id())
