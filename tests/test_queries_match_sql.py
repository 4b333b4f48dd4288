"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerlake.queries import (
    analytics,
    core,
    exchange,
    incremental,
    ingest,
    metrics,
    prices,
    quality,
    runs,
)
from ledgerlake.queries.definitions import list_query_names, definition
from tests.expected import assert_matches_sql

MODULES = (
    analytics,
    core,
    exchange,
    incremental,
    ingest,
    metrics,
    prices,
    quality,
    runs,
)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_folder, unruly_folder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since no single one can keep all cores busy."""
    folders = {"sample": sample_folder, "unruly": unruly_folder}

    def compare(name: str, data: str) -> None:
        (query,) = [
            getattr(module, name) for module in MODULES if hasattr(module, name)
        ]
        assert_matches_sql(query(spark, folders[data]), definition(name), folders[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "unruly"])
@pytest.mark.parametrize("name", list_query_names())
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
