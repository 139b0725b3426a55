"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from skytab.plans import all_queries, sql_of
from tests.support import assert_same_rows, run_queries, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}


@pytest.fixture(scope="module", params=["small", "awkward", "flat"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    selected = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    return run_queries(spark, folder, sorted(set(selected)))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, folder, results):
    assert_same_rows(results(name), run_sql(sql_of(QUERIES_WITH_SQL[name]), folder))
