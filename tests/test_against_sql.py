"""Compare each query with its reference SQL, where available, on generated and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from airledger.expected import expected_sql
from airledger.registry import all_queries
from tests.support.comparison import assert_same_rows, run_sql

QUERIES_WITH_EXPECTED_SQL = {
    name: query
    for name, query in all_queries().items()
    if (
        files(query.__module__.rpartition(".")[0]) / "expected" / f"{name}.sql"
    ).is_file()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Provide a future for each selected test case. Queries run concurrently because small Spark jobs mostly wait."""

    def run_query(name, data_dir):
        return QUERIES_WITH_EXPECTED_SQL[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): thread_pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(
        request.getfixturevalue(data), expected_sql(QUERIES_WITH_EXPECTED_SQL[name])
    )
    assert_same_rows(results[name, data].result(), expected)
