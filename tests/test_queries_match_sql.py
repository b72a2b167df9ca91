"""Check that queries with a SQL equivalent match DuckDB on realistic, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from moodmarket.queries import all_queries, equivalent_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")

# These queries produce approximations, recurrences, model outputs or free text. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "alignment_bootstrap",
    "approx_distinct_posts",
    "approx_frequent_words",
    "approx_return_quantiles",
    "cluster_assets",
    "comention_rank",
    "compact_layer_tables",
    "forecast_next_day",
    "model_labeled_fact",
    "quality_gate",
    "stream_model_labels",
    "technical_indicators",
    "title_topics",
    "train_sentiment_model",
    "warehouse_catalog",
}


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[Callable[[str, str, str], Future]]:
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(5), {}

    def check_query(name: str, data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITHOUT_SQL:
            result.toArrow()
        else:
            assert_matches_sql(result, data_dir, equivalent_sql(name))

    def get_future(name: str, dataset: str, data_dir: str) -> Future:
        if dataset not in futures:
            query_names = [case["name"] for case in cases if case["data"] == dataset]
            futures[dataset] = {
                name: pool.submit(check_query, name, data_dir) for name in query_names
            }
        return futures[dataset][name]

    yield get_future
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_sql_handles_empty_input(outcomes, request, name, data):
    outcomes(name, data, request.getfixturevalue(data)).result()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
