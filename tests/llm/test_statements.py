"""Tests for SQL-expressible corpus queries against their reference SQL, run in DuckDB."""

import pytest

from bedcensus.llm.queries import near_duplicate_groups, nearest_embeddings
from bedcensus.specs import render_spec_sql
from tests.support import assert_rows, connect_duckdb


@pytest.mark.parametrize("query", [near_duplicate_groups, nearest_embeddings])
def test_query_matches_reference_sql(spark, data_root, query):
    folder = data_root / "sf0.01"
    result_df = query(spark, folder)
    expected = connect_duckdb(folder).sql(render_spec_sql(query.__name__))
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
