"""Compare queries with their reference SQL, where defined, on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from commerce_lake.registry import all_queries
from commerce_lake.sql_definitions import defined_names, get_query_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (name, shop)
    for name in QUERIES
    for shop in ("small_shop", "odd_shop", "empty_shop")
    if name in defined_names() or shop == "empty_shop"
]


def check(spark, name, data_dir):
    """Assert that a query matches its reference SQL.

    Queries without SQL are only run on empty tables here and must return no rows.
    """
    result_df = QUERIES[name](spark, data_dir)
    if name in defined_names():
        assert_matches_sql(result_df, get_query_sql(name), data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def running_checks(spark, request):
    """Run the selected cases concurrently, since scheduling overhead dominates small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    # Initialize foreachBatch up front: its first-use setup in a session is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_query_matches_reference_sql(running_checks, name, shop):
    running_checks[name, shop].result()
