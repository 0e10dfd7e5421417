"""Each query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from waitlens import jobs, sql_statements
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("name", sql_statements.names())
def test_query_matches_sql_statements(spark, mid_dir, name):
    expected = duckdb_result(mid_dir, sql_statements.statement(name))
    assert_same(getattr(jobs, name)(spark, mid_dir), expected)
