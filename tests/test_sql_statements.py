"""Every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from wattledger.plans.catalog import QUERIES, get_query_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, odd_dir, empty_dir):
    """Run all selected cases concurrently, since query planning dominates runtime on small tables."""
    input_dirs = {"medium": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def compare_with_sql(name, data):
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[data]),
            get_query_sql(name),
            input_dirs[data],
        )

    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case.nodeid: pool.submit(compare_with_sql, **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
@pytest.mark.parametrize("data", ["odd", "empty", "medium"])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
