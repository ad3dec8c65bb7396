"""Check every query that has reference SQL against DuckDB, on typical and edge-case input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.catalog import QUERIES
from landfall.duckdb_sql import find_sql_files, statement
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "arrivals_by_country",
    "arrivals_by_day",
    "arrivals_cube",
    "audit_lake",
    "check_foreign_keys",
    "check_unique_key",
    "check_value_present",
    "link_travellers",
    "publish_arrivals_enriched",
    "reconcile_counts",
]


def compare(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if "id" in result_df.columns:
        row_count, id_count = result_df.selectExpr(
            "count(*)", "count(DISTINCT id)"
        ).first()
        assert row_count == id_count
    assert_matches_sql(result_df.drop("id"), statement(name), data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["snapshot"], case["name"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["snapshot"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "snapshot, name",
    [(snapshot, name) for snapshot in ("small", "awkward") for name in QUERIES_WITH_SQL]
    + [("empty", name) for name in QUERIES_WITH_ROWS_ON_EMPTY_INPUT],
)
def test_query_matches_reference_sql(comparisons, snapshot, name):
    comparisons[snapshot, name].result()
