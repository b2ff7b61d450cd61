"""File and directory utilities for any file system in the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by its size and modification time, to detect rewrites."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return "missing"
    size = file_system.getContentSummary(hadoop_path).getLength()
    status = file_system.getFileStatus(hadoop_path)
    return f"{size} bytes, changed at {status.getModificationTime()}"


def list_dir(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names in ``path`` that match the glob ``pattern``; empty if ``path`` is not a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of ``parent``. Only the subdirectory is deleted when the application exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent``. Only the subdirectory is deleted when the context exits."""
    temp_dir = make_temp_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = _resolve_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
