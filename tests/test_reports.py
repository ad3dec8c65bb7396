"""Tests for error-prone business rules, using small inputs with hand-computed results."""

from datetime import date

import pytest

from landfall.catalog import QUERIES
from landfall.jobs.corrections import arrival_versions, get_versions_as_of
from landfall.plans import star
from landfall.plans.arrivals import current_arrivals
from landfall.reports import daily, stays
from landfall.reports.star import arrivals_by_country, join_star_schema
from landfall.sources.raw import Snapshot
from tests.compare import assert_same_rows
from tests.made_up import NAN, arrivals, to_sas_date


@pytest.fixture
def label_lines(spark, awkward):
    return Snapshot(spark, awkward).label_lines


def create_arrivals_with_ids(spark, *rows):
    return arrivals(spark, *[{"cicid": float(i)} | row for i, row in enumerate(rows)])


def make_stay_record(arrival_date, departure_date=None, **overrides):
    return {
        "arrdate": to_sas_date(arrival_date),
        "depdate": departure_date and to_sas_date(departure_date),
    } | overrides


def test_conflicting_traveller_rows_count_twice_and_exact_duplicates_once(
    spark, label_lines
):
    arrivals_df = arrivals(
        spark,
        *[{"cicid": 1.0, "i94mon": 4.0, "i94res": 101.0}] * 2,
        {"cicid": 1.0, "i94mon": 5.0, "i94res": 101.0, "gender": "F"},
        {"cicid": 2.0, "i94mon": 4.0, "i94res": 999.0},
        {"cicid": None, "i94mon": 4.0, "i94res": 101.0},
    )
    tables = (
        star.fact_immigration(arrivals_df),
        star.dim_immigrants(arrivals_df),
        star.dim_countries(label_lines),
    )
    counts_df = arrivals_by_country(*tables)
    assert_same_rows(counts_df, [(None, 4.0, "ARCADIA", 2), (None, 4.0, None, 2)])
    assert_same_rows(
        join_star_schema(*tables).select("cic_id", "gender"), [(1.0, None), (1.0, "F")]
    )


def test_latest_record_tiebreak_uses_unselected_columns(spark):
    versions = [
        {"dtadfile": None, "i94yr": 1.0, "airline": "undated"},
        {"dtadfile": "20160401", "i94yr": 1.0, "airline": "earlier"},
        {"dtadfile": "20160402", "i94bir": None, "airline": "A"},
        {"dtadfile": "20160402", "i94bir": NAN, "airline": "B"},
    ]
    arrivals_df = arrivals(spark, *[{"cicid": 1.0} | version for version in versions])
    assert current_arrivals(arrivals_df, "airline").collect() == [("B",)]


def test_reverting_to_earlier_values_creates_new_version(spark):
    states_by_date = {
        "20160401": "AA",
        "20160402": "AA",
        "20160403": None,
        "20160405": "AA",
    }
    rows = [
        {"cicid": 1.0, "dtadfile": day, "i94addr": state}
        for day, state in states_by_date.items()
    ]
    history_df = arrival_versions(arrivals(spark, *rows))
    assert_same_rows(
        history_df.selectExpr(
            "version_no", "address", "day(valid_from)", "day(valid_to)"
        ),
        [(1, "AA", 1, 3), (2, None, 3, 5), (3, "AA", 5, None)],
    )
    assert get_versions_as_of(history_df, date(2016, 4, 3)).select(
        "version_no"
    ).collect() == [(2,)]


def test_moving_average_spans_year_boundary_and_ytd_total_resets(spark):
    arrivals_df = create_arrivals_with_ids(
        spark,
        make_stay_record("2015-12-30"),
        make_stay_record("2015-12-30"),
        make_stay_record("2016-01-02"),
    )
    assert_same_rows(
        daily.arrivals_by_day(star.fact_immigration(arrivals_df)),
        [
            (date(2015, 12, 30), 53, 3, 2, 2.0, 2),
            (date(2015, 12, 31), 53, 4, 0, 1.0, 2),
            (date(2016, 1, 1), 53, 5, 0, 2 / 3, 0),
            (date(2016, 1, 2), 53, 6, 1, 0.75, 1),
        ],
    )


def test_spike_requires_more_than_three_times_baseline(spark):
    rows = []
    for port, arrival_count in ("EVEN", 12), ("OVER", 13):
        rows += [make_stay_record("2016-01-01", i94port=port)] * 112
        rows += [make_stay_record("2016-01-29", i94port=port)] * arrival_count
    assert_same_rows(
        daily.port_daily_spikes(create_arrivals_with_ids(spark, *rows)).drop(
            "arrival_date"
        ),
        [
            ("EVEN", 112, None, False),
            ("EVEN", 12, 4.0, False),
            ("OVER", 112, None, False),
            ("OVER", 13, 4.0, True),
        ],
    )


def test_same_day_visit_is_not_counted_as_present_but_extends_date_range(spark):
    arrivals_df = create_arrivals_with_ids(
        spark,
        make_stay_record("2016-04-01", "2016-04-02"),
        make_stay_record("2016-04-03"),
        make_stay_record("2016-04-04", "2016-04-04"),
    )
    present_df = daily.visitors_present_daily(arrivals_df).selectExpr(
        "day(day)", "present", "arrived"
    )
    assert_same_rows(present_df, [(1, 1, 1), (3, 1, 1), (4, 1, 0)])


def test_departure_on_last_permitted_day_is_not_an_overstay(spark, label_lines):
    departures = "2016-05-01", "2016-05-02", "2016-06-01", "2016-06-02", None
    rows = [
        make_stay_record("2016-04-01", day, dtaddto="05012016") for day in departures
    ]
    arrivals_df = create_arrivals_with_ids(
        spark, *rows, make_stay_record("2016-04-01", dtaddto="06012016")
    )
    rates_df = stays.overstay_rates(
        arrivals_df, label_lines, report_day=date(2016, 6, 1)
    )
    assert rates_df.collect() == [(None, None, 5, 2, 2, 0.8)]


def test_profiles_every_column_of_empty_tables(spark, empty):
    profile_df = QUERIES["profile_missing_values"](spark, empty).drop(
        "table_name", "column_name"
    )
    assert profile_df.collect() == [(0, 0, None, 0, None)] * 56
