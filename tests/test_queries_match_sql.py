"""Check each query against its reference SQL, where defined, on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from linkloom.queries.catalog import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Return a future per selected query. Comparisons run concurrently, as one small job leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
        )

    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
