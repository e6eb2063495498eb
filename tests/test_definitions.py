"""Test that every deterministic query matches its reference SQL definition run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.cli import queries
from starloom.definitions import build_definition_sql, find_definition_files
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in queries().items() if name in find_definition_files()
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as small jobs spend most of their time waiting."""
    data_dir = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), build_definition_sql(name), data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
