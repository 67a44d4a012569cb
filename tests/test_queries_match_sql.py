"""Tests that each named query matches its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.catalog import discover_queries, get_reference_sql, accepts_parameter
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(spark, folder, request, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    output_root = tmp_path_factory.mktemp("outputs")

    def compare_with_sql(name):
        query = QUERIES_WITH_SQL[name]
        query_kwargs = (
            {"output_dir": str(output_root / name)}
            if accepts_parameter(query, "output_dir")
            else {}
        )
        assert_matches_sql(
            query(spark, folder, **query_kwargs), get_reference_sql(query), folder
        )

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = dict.fromkeys(
        test.callspec.params["name"] for test in module_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
