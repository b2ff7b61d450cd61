"""Read input tables and publish results atomically, so an interrupted job never exposes a partial table.

A published table is a directory of numbered versions: ``v000001``, ``v000002`` and so on. Readers use
the latest version with a ``_SUCCESS`` marker. Replacing a table therefore deletes nothing: the
previous version stays current until the new one is complete, and a job can safely replace a table
it is reading.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from bidyard.errors import MissingColumnsError, MissingInputError
from bidyard.functions.formulas import aliased_columns
from bidyard.sources import files

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = "v" + "[0-9]" * 6


def current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version at ``path``, or ``None`` if there is none."""
    for name in reversed(files.list_dir(spark, path, _VERSION_PATTERN)):
        if files.exists(spark, f"{path}/{name}/{SUCCESS_MARKER}"):
            return f"{path}/{name}"
    return None


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory for the next version, numbered after all existing ones, including incomplete writes."""
    version_numbers = [
        int(name[1:]) for name in files.list_dir(spark, path, _VERSION_PATTERN)
    ]
    return f"{path}/v{max(version_numbers, default=0) + 1:06d}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Commit a version by creating its success marker, which writers on some clusters omit."""
    files.touch(spark, f"{version_path}/{SUCCESS_MARKER}")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a complete version exists at ``path``."""
    return current_version_path(spark, path) is not None


def resolve_data_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the current version's path for a published table, or ``path`` for an unversioned file or directory."""
    version_path = current_version_path(spark, path)
    if version_path:
        return version_path
    if not files.exists(spark, path) or files.list_dir(spark, path, _VERSION_PATTERN):
        raise MissingInputError(f"Cannot find {description} at {path}.")
    return path


def read_table(
    spark: SparkSession, path: str, description: str = "a table"
) -> DataFrame:
    """Read a Parquet table; ``description`` identifies it in the error message if it is missing."""
    return spark.read.parquet(resolve_data_path(spark, path, description))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, input_path(data_dir, name), f"the {name} table")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_json(
    spark: SparkSession, path: str, schema: str, description: str = "a JSON report"
) -> DataFrame:
    """Read JSON with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).json(
        resolve_data_path(spark, path, description), mode="FAILFAST"
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing from {description}: {', '.join(missing)}."
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of a Parquet table and return a DataFrame that reads it back."""
    version_path = _write_version(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def publish_with_metrics(
    df: DataFrame, path: str, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Publish ``df`` and evaluate ``aggregates`` over its rows as they are written."""
    observation = Observation()
    return (
        publish(df.observe(observation, *aliased_columns(**aggregates)), path),
        observation.get,
    )


def publish_json(report: DataFrame, path: str) -> None:
    """Publish a report as JSON Lines, with timestamps in UTC."""
    _write_version(report, path, "json", ignoreNullFields="false", timeZone="UTC")


def publish_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], path: str
) -> None:
    """Publish a few driver-side records in the same format as ``publish_json``, without running a Spark job."""
    version_path = next_version_path(spark, path)
    files.write_text(
        spark,
        f"{version_path}/records.json",
        "".join(f"{json.dumps(record)}\n" for record in records),
    )
    mark_complete(spark, version_path)


def publish_csv(table: DataFrame, path: str) -> None:
    """Publish a table as CSV with a header, preserving surrounding whitespace and escaping quotes by doubling them."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    _write_version(
        table,
        path,
        "csv",
        header="true",
        escape='"',
        timeZone="UTC",
        **whitespace_options,
    )


def _write_version(df: DataFrame, path: str, file_format: str, **options: str) -> str:
    version_path = next_version_path(df.sparkSession, path)
    df.write.format(file_format).options(**options).save(version_path)
    mark_complete(df.sparkSession, version_path)
    return version_path
