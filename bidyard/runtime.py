"""Spark runtime utilities: shared scratch space, size limits and concurrent actions.

Lineage is only truncated by writing to the shared directory set by ``spark.checkpoint.dir``, so
losing an executor causes a re-read rather than a job failure.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidyard.functions.formulas import aliased_columns
from bidyard.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.bidyard.rowsPerTask"
BROADCAST_BYTES = "spark.bidyard.broadcastBytes"
DEFAULT_ROWS_PER_TASK = 250_000
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_checkpoint_dir_lock = threading.Lock()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that an operator may sort in a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits used to distribute a table evenly: a few per shuffle partition."""
    return 4 * shuffle_partitions(spark)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size in bytes, or -1 if broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if there is none.

    If none is configured, create one in the SQL warehouse that is deleted when the application exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
        if shared_dir is None:
            shared_dir = files.make_temp_dir(
                spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            )
        if current_checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/bidyard/output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for intermediate files, deleted when the application exits."""
    return files.make_temp_dir(spark, f"{get_shared_dir(spark)}/bidyard") + "/data"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate ``aggregates`` over its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(observation, *aliased_columns(**aggregates))
    )
    return checkpointed_df, observation.get


def materialize(frame: DataFrame) -> DataFrame:
    """Write a large intermediate result to Parquet and read it back, so later passes benefit from column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``frame`` for an iterative fit. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` across all cores if it has too few partitions; otherwise return it unchanged."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
