"""Test that every query with DuckDB reference SQL returns the same columns, types and rows as that SQL."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan
from textduet.queries.catalog import get_queries, get_query_sql

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in get_queries().items()
        if get_query_sql(query)
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    assert_matches_sql(result_df, get_query_sql(query), tiny_dir)
    for operator in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in get_physical_plan(result_df)


@parametrize_queries
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, set_conf, odd_dir, query):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(query(spark, odd_dir), get_query_sql(query), odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_query_sql(query), empty_dir)
