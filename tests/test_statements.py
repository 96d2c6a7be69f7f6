"""Test queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platewise.queries import sql
from platewise.queries.catalog import all_queries
from platewise.schemas import TABLES
from tests.samples import EdgeCaseGenerator
from tests.support import assert_same_rows, run_sql, write_rows

QUERIES = all_queries()

# The reference SQL omits these columns: their values are measured at runtime or come from an arbitrary duplicate.
NONDETERMINISTIC_COLUMNS = {
    "gated_refresh": ["duration_seconds"],
    "store_failures": ["record"],
    "stream_unique_reviews": ["city", "restaurant_name", "rating", "sentiment_simple"],
}


@pytest.fixture(scope="module")
def data_dirs(sample_data, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    EdgeCaseGenerator(seed=1).write(edge_case_dir)
    for name in TABLES:
        write_rows(empty_dir / f"{name}.parquet", name, [])
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected test case. Queries run concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected = run_sql(sql.statement(name), data_dirs[tables])
    assert_same_rows(
        results[name, tables].result(),
        expected,
        ignore=NONDETERMINISTIC_COLUMNS.get(name, ()),
    )
    assert expected.num_rows or tables != "sample"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(sql.names())))
def test_approximate_query_handles_edge_case_and_empty_tables(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["odd"]).collect()
    expected_rows = [(None, 0, 0, 0)] if name == "approx_distinct_reviewers" else []
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == expected_rows
