"""Entry points of the form ``query(spark, data_dir)`` over a directory of marketplace tables.

Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB reference SQL for the matching
query module, which the tests use to validate the Spark results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidyard.queries import (
    cleaning,
    exploration,
    features,
    insights,
    models,
    segments,
    streams,
    uploads,
)

QUERY_MODULES = (
    cleaning,
    uploads,
    features,
    exploration,
    insights,
    segments,
    models,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
