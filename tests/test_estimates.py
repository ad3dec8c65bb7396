"""Check that approximate aggregations stay within their documented error bounds."""

import math

import pytest

from landfall.catalog import QUERIES
from landfall.reports.sketches import (
    build_admission_sketches,
    estimate_distinct_admissions,
)
from landfall.schemas import RAW_NAMES
from landfall.sources.raw import Snapshot
from tests.compare import run_query, assert_same_rows, sorted_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(estimates, exact):
    """Assert that rows match, allowing a tolerance on the distinct count in the last column."""
    estimates, exact = sorted_rows(estimates), sorted_rows(exact)
    assert_same_rows([row[:-1] for row in estimates], [row[:-1] for row in exact])
    pairs = [(actual[-1], expected[-1]) for actual, expected in zip(estimates, exact)]
    assert all((actual == 0) == (expected == 0) for actual, expected in pairs)
    assert all(
        abs(actual - expected) <= max(2, 0.05 * expected) for actual, expected in pairs
    )


def test_distinct_admissions(spark, data_dir):
    exact_sql = """
        SELECT i94res, period, count(*), count(DISTINCT admnnum)
        FROM (
            SELECT *, unnest([strftime(arrived, '%Y-%m'), year(arrived)::TEXT, 'all']) AS period
            FROM dated_records
            WHERE arrived IS NOT NULL AND admnnum > 0 AND isfinite(admnnum)
        )
        GROUP BY ALL"""
    estimates = QUERIES["approx_distinct_admissions"](spark, data_dir)
    assert_distinct_counts_are_close(
        estimates, run_query(data_dir, exact_sql, "dated_records")
    )


def test_sketches_from_separate_deliveries_are_mergeable(spark, awkward):
    raw_df = Snapshot(spark, awkward).arrivals
    first_df = raw_df.filter("entdepu IS NULL")
    second_df = raw_df.filter("entdepu IS NOT NULL")
    merged_df = estimate_distinct_admissions(
        build_admission_sketches(first_df).union(build_admission_sketches(second_df))
    )
    assert_same_rows(
        merged_df, estimate_distinct_admissions(build_admission_sketches(raw_df))
    )


def test_column_cardinality(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT i94yr, i94mon, '{name}', count("{name}"), count(DISTINCT "{name}")
        FROM arrivals_raw GROUP BY 1, 2""" for name in RAW_NAMES
    )
    estimates = QUERIES["approx_column_cardinality"](spark, data_dir)
    assert_distinct_counts_are_close(estimates, run_query(data_dir, exact_sql))


def test_stay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT i94port, list(departed - arrived ORDER BY departed - arrived)
        FROM latest_records WHERE departed >= arrived GROUP BY ALL"""
    stays = dict(run_query(data_dir, exact_sql, "latest_records"))
    estimates = QUERIES["approx_stay_quantiles"](spark, data_dir).collect()
    assert len(estimates) == len(stays)
    for port, count, *quantiles in estimates:
        assert count == len(stays[port]) and quantiles == sorted(quantiles)
        for prob, days in zip((0.5, 0.9, 0.99), quantiles):
            lower = math.floor((prob - 0.005) * count)
            upper = math.ceil((prob + 0.005) * count)
            assert days in stays[port][max(lower - 1, 0) : upper]


def test_frequent_flights(spark, data_dir):
    exact_sql = """
        SELECT i94port, airline, ltrim(trim(fltno), '0') AS number, count(*)
        FROM arrivals_raw
        WHERE i94mode = 1 AND i94port IS NOT NULL AND airline IS NOT NULL AND number <> ''
        GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in run_query(data_dir, exact_sql)}
    total = sum(counts.values())
    actual = {
        row[:3]: row
        for row in QUERIES["approx_frequent_flights"](spark, data_dir).collect()
    }
    assert {
        flight for flight, count in counts.items() if count >= 0.001 * total
    } <= actual.keys()
    for flight, row in actual.items():
        assert counts[flight] >= 0.0005 * total and row.total_records == total
        assert abs(row.records - counts[flight]) <= 0.00025 * total
