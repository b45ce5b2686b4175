"""Test every query that has reference SQL against DuckDB on the sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from emberlake import queries
from tests.building import cluster_settings
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.discover_queries().items()
    if queries.has_sql(name)
}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one dataset concurrently, since small queries leave most cores idle."""
    folder = request.getfixturevalue(f"{request.param}_dataset")
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES_WITH_SQL[name](spark, folder), name, folder)

    settings = cluster_settings(spark) if request.param == "awkward" else nullcontext()
    with settings, ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {name: pool.submit(compare, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
