"""Check that every deterministic query returns the same rows as its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tillbook.queries.directory import all_queries, equivalent_sql

SQL = equivalent_sql()


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected cases up front to run concurrently, since one query on small data leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = all_queries()[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_sql_belongs_to_a_query():
    assert SQL.keys() <= all_queries().keys()


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_query_equals_its_sql(results, request, tables, name):
    columns, rows = results[name, tables].result()
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected = connection.sql(SQL[name])
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
