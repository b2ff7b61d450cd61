"""Check every query that has a SQL equivalent against its DuckDB reference result."""

import pytest

from tests.support import QUERIES, REFERENCE_SQL, assert_matches_sql


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), name, empty_dir)
