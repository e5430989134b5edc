"""Tests that each query with a reference SQL file returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from equisift.queries.catalog import get_all_queries, load_query_sql, find_sql_files
from tests.support import as_if_large, assert_same_rows, run_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def outcomes(request, spark):
    """Yield a future of (Spark result, reference SQL result) for each selected query.

    The queries are small, so four run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["outcomes"] == request.param]

    def run_query_and_sql(name):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            load_query_sql(name), data_dir
        )

    settings_context = (
        as_if_large(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with settings_context, ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query_and_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_matches_reference_sql(outcomes, name):
    result, expected = outcomes[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, expected)
