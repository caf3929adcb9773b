"""Check named queries that have no DuckDB reference SQL on edge-case and empty tables."""

import pytest

from hearthmart.catalog import get_named_queries
from hearthmart.crosscheck import has_sql
from hearthmart.session import run_concurrently

QUERIES = get_named_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_queries_without_sql_have_same_schema_on_edge_case_and_empty_tables(
    spark, odd_data_dir, empty_data_dir, name
):
    def run_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, len(result_df.collect())

    edge_case_result, empty_result = run_concurrently(
        spark, run_query, [odd_data_dir, empty_data_dir]
    )
    assert edge_case_result[0] == empty_result[0] and edge_case_result[1] >= max(
        empty_result[1], 1
    )
