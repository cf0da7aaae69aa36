"""Compare every query that has an exact result with its brute-force reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskmill.queries.catalog import all_queries
from tests.brute import expected
from tests.support import assert_same_rows

EXACT_MATCH_QUERIES = [
    name
    for name, _ in inspect.getmembers(expected, inspect.isfunction)
    if name in all_queries()
]


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request, result):
    """Run the selected queries concurrently, since planning dominates the runtime of small queries.

    Errors are ignored here; a failing query raises again in its own test.
    """
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        for name in sorted(query_names):
            pool.submit(result, name)


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_query_matches_brute_force(name, result, brute):
    assert_same_rows(result(name), getattr(expected, name)(brute))
