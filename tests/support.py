"""Test helpers for comparing Spark results with DuckDB and inspecting published job outputs."""

import importlib
import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext

from bidyard.queries import catalog
from bidyard.sources.tables import resolve_data_path

QUERIES = catalog()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def assert_matches_sql(df, query_name, data_dir):
    """Assert that a DataFrame matches the result of the named query's reference SQL."""
    assert_same_rows(df.toArrow(), run_sql(REFERENCE_SQL[query_name], data_dir))


def to_pandas_by_listing(result):
    """Convert a Spark or Arrow result to a pandas DataFrame indexed and sorted by ``listing_id``."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().set_index("listing_id").sort_index()


def read_published_json(spark, path):
    """Read the records in the current version of a JSON report."""
    part_files = sorted(
        Path(resolve_data_path(spark, str(path), "the report")).glob("*.json")
    )
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def get_physical_plan(df, capsys):
    """Return a DataFrame's formatted physical plan as text."""
    df.explain("formatted")
    return capsys.readouterr().out


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def rows_scanned(spark):
    """Yield a list that is populated on exit with the input record count of each stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    input_counts = []
    yield input_counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            input_counts.append(
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def _to_sorted_rows(table):
    return sorted(
        table.to_pylist(),
        key=lambda row: [
            repr(value) for value in row.values() if type(value) is not float
        ],
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
