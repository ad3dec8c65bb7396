"""End-to-end query tests on small synthetic inputs with hand-calculated expected results."""

from datetime import date

import pytest

from landfall.catalog import QUERIES
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import to_sas_date

LABELS = {
    10: "1 = 'ARCADIA'",
    11: "2 = 'BORDURIA'",
    303: "'ALP' = 'ALTON, AA'",
    304: "'BET' = 'ALTON, BB'",
    305: "'SEA' = 'AT SEA'",
}


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables. An omitted cicid defaults to the 1-based row position."""

    def run_query(query_name, arrivals=(), **tables):
        tables["label_lines"] = [
            {"line_no": line_no, "line": line} for line_no, line in LABELS.items()
        ]
        tables["arrivals_raw"] = [
            {"cicid": n} | row for n, row in enumerate(arrivals, start=1)
        ]
        return QUERIES[query_name](spark, made_up.write_snapshot(tmp_path, tables))

    return run_query


def make_arrival_record(arrival_date, **overrides):
    return {"arrdate": arrival_date and to_sas_date(arrival_date)} | overrides


def make_temperature_record(year, month, avg_temp, city=None, country=None):
    obs_date = f"{year}-{month:02d}-01"
    return {
        "obs_date": obs_date,
        "avg_temp": str(avg_temp),
        "city": city,
        "country": country,
    }


def test_null_foreign_keys_are_not_orphans_and_duplicates_count_only_in_raw_rows(
    answer,
):
    records = [{"cicid": 1, "i94res": 9, "i94cit": 1, "i94port": "alp"}] * 2
    records += [
        {"i94res": 9, "i94port": "ALP"},
        {"cicid": None, "i94res": 2, "i94cit": 2},
    ]
    assert_same_rows(
        answer("check_foreign_keys", records),
        [
            ("immigrant_fact", 3, 1, 0, 0, True),
            ("flight_fact", 3, 1, 0, 0, True),
            ("residence", 3, 0, 2, 1, False),
            ("birth_country", 3, 1, 0, 0, True),
            ("port", 4, 1, 2, 1, False),
        ],
    )


def test_transitively_shared_identifiers_resolve_to_one_traveller(answer):
    linked_records = [
        {"admnnum": 1 + n // 2, "insnum": f"{(n + 1) // 2:{3 + n % 2}}"}
        for n in range(300)
    ]
    linked_records[-1] |= make_arrival_record("2016-01-05")
    unlinked_records = [
        {"admnnum": 0, "insnum": " "},
        {"admnnum": 0, "insnum": " "},
        {"insnum": "01"},
    ]
    expected = [(float(n), 1.0, 300, date(2016, 1, 5)) for n in range(1, 301)]
    expected += [(float(n), float(n), 1, None) for n in (301, 302, 303)]
    assert_same_rows(
        answer("link_travellers", linked_records + unlinked_records), expected
    )


def test_long_chain_of_nearby_airports_forms_one_cluster(answer):
    # At the equator, 0.004 degrees is 445 metres and 0.005 degrees is 556 metres.
    airports = [
        {"ident": f"K{n:03d}", "coordinates": f"{n * 0.004:.3f}, 0"} for n in range(200)
    ]
    airports += [
        {"ident": "FAR", "coordinates": "-0.005, 0"},
        {"coordinates": "-0.002, 0"},
    ]
    clusters_df = answer("airport_duplicate_clusters", airports_raw=airports)
    assert_same_rows(clusters_df, [(f"K{n:03d}", "K000", 200) for n in range(200)])


def test_unknown_flows_are_allocated_proportionally_to_known_flows(answer):
    flows = [(1, "AA")] * 3 + [(1, "BB")] + [(1, None)] * 2
    flows += [(2, "CC"), (3, "CC"), (None, "CC"), (None, None), (4, None)]
    records = [{"i94res": residence, "i94addr": state} for residence, state in flows]
    assert_same_rows(
        answer("allocate_unknown_flows", records),
        [
            (1.0, "AA", 3, 4.5),
            (1.0, "BB", 1, 1.5),
            (2.0, "CC", 1, 1.5),
            (3.0, "CC", 1, 1.5),
        ],
    )


def test_city_match_breaks_edit_distance_ties_alphabetically(answer):
    cities = [
        ("Elton", "AA", "1"),
        (" ALTEN", "AA", "2"),
        ("Aaton1", "AA", "3"),
        ("Al", "BB", "4"),
    ]
    column_names = "city", "state_code", "male_population"
    rows = [dict(zip(column_names, city), female_population="10") for city in cities]
    assert_same_rows(
        answer(
            "port_city_match",
            [{"i94port": "ALP"}, {"i94port": "alp"}],
            demographics_raw=rows,
        ),
        [
            ("ALP", "ALTON", "AA", "alten", 1, 12, 1),
            ("BET", "ALTON", "BB", None, None, None, 0),
            ("SEA", "AT SEA", None, None, None, None, 0),
        ],
    )


def test_airline_share_counts_distinct_normalized_flight_numbers(answer):
    flights = [
        ("Q1", "00123"),
        ("Q1", " 123"),
        ("Q1", None),
        ("Q2", "000"),
        (None, "5"),
    ]
    records = [
        make_arrival_record("2016-01-01", i94port="ALP", i94mode=1, airline=a, fltno=n)
        for a, n in flights
    ]
    assert_same_rows(
        answer("airline_share", [*records, records[0] | {"i94mode": 3}]),
        [("ALP", "Q1", 3, 1, 0.75, 0.625), ("ALP", "Q2", 1, 0, 0.25, 0.625)],
    )


def test_growth_is_null_when_comparison_month_is_missing(answer):
    days = ["2015-03-31"] * 2 + ["2016-02-01"] + ["2016-03-01"] * 3 + [None]
    records = [make_arrival_record(day, i94res=1) for day in days] + [
        make_arrival_record("2016-03-01", i94res=9)
    ]
    assert_same_rows(
        answer("arrivals_growth", records),
        [
            ("ARCADIA", date(2015, 3, 1), 2, 0, 0, None, None),
            ("ARCADIA", date(2016, 2, 1), 1, 0, 0, None, None),
            ("ARCADIA", date(2016, 3, 1), 3, 1, 2, 2.0, 0.5),
        ],
    )


def test_cohorts_count_distinct_travellers_per_month(answer):
    trips = [
        ("7", "2015-12-31"),
        (" 7", "2016-01-01"),
        ("7", "2016-01-20"),
        ("07", "2015-12-01"),
    ]
    trips += [(" ", "2015-12-01"), (None, "2015-12-01"), ("8", None)]
    assert_same_rows(
        answer(
            "repeat_visit_cohorts",
            [make_arrival_record(day, insnum=insnum) for insnum, day in trips],
        ),
        [(date(2015, 12, 1), 0, 2, 2, 2, 1.0), (date(2015, 12, 1), 1, 1, 2, 2, 0.5)],
    )


def test_correlation_is_null_for_constant_temperature(answer):
    months = range(1, 7)
    records = [
        make_arrival_record(f"2016-0{m}-09", i94res=res)
        for res in (1, 2)
        for m in months
        for _ in range(m)
    ]
    readings = [
        make_temperature_record(2016, m, 20 - 2 * m, country=" Arcadia")
        for m in range(1, 8)
    ]
    readings += [
        make_temperature_record(2016, m, 5, country="Borduria") for m in months
    ]
    assert_same_rows(
        answer("home_climate_correlation", records, temperature_raw=readings),
        [("arcadia", 6, 21, 13.0, -1.0), ("borduria", 6, 21, 5.0, None)],
    )


def test_invalid_reading_does_not_fill_temperature_gap(answer):
    readings = [
        make_temperature_record(2015, 11, 1),
        make_temperature_record(2016, 1, "NA"),
        make_temperature_record(2016, 3, 1),
    ] * 2
    gaps_df = answer(
        "temperature_gaps",
        temperature_raw=[*readings, make_temperature_record(2016, 4, 2)],
    )
    assert_same_rows(
        gaps_df, [(None, None, None, None, date(2015, 12, 1), date(2016, 2, 1), 3)]
    )


def test_anomaly_detection_requires_five_years_and_averages_revised_readings(answer):
    readings = [make_temperature_record(year, 1, 0) for year in range(2012, 2016)]
    readings += [
        make_temperature_record(2016, 1, 8),
        make_temperature_record(2016, 1, 8),
        make_temperature_record(2016, 1, 12),
    ]
    readings += [
        make_temperature_record(year, 1, 40 * (year == 2016), "Young")
        for year in range(2013, 2017)
    ]
    anomalies_df = answer("temperature_anomalies", temperature_raw=readings)
    assert_same_rows(
        anomalies_df, [(None, None, None, None, date(2016, 1, 1), 10.0, 2.0, 5)]
    )


def test_temperature_trend_excludes_incomplete_years(answer):
    years = 2010, 2011, 2012, 2013, 2015
    readings = [
        make_temperature_record(year, month, (year - 2010) / 2)
        for year in years
        for month in range(1, 13)
    ]
    readings += [make_temperature_record(2014, month, 99) for month in range(1, 12)]
    trend_df = answer("temperature_trend", temperature_raw=readings)
    assert_same_rows(trend_df, [(None, None, None, None, 5, 2010, 2015, 1.1, 5.0)])
