"""Test that every exact query matches its reference SQL on sample, edge case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from annalake.catalog import named_queries, reference_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_same, run_sql

QUERIES = named_queries()
SQL = reference_sql()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query. Queries run concurrently because each leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(name, data_dir, results):
    assert_same(results[name].result(), run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_reference_sql_returns_rows_when_events_exist(
    name, data_dir, results
):
    has_events = run_sql(data_dir, "FROM users_cdc").num_rows > 0
    assert results[name].result().num_rows > 0 or not has_events
