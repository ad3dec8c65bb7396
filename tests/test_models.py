"""Tests that evaluate models on held-out rows or on synthetic data with known results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from landfall.catalog import QUERIES
from landfall.models.destination import predict_destinations
from landfall.models.forecast import forecast_arrivals
from landfall.models.places import conform_places, build_place_dimension
from landfall.models.segments import city_segments
from landfall.models.stay_length import predict_stay_lengths
from landfall.sources.raw import Snapshot
from tests import made_up
from tests.compare import run_query, assert_same_rows

VALID_STATE_PREDICATE = "coalesce(regexp_full_match(i94addr, '[A-Z]{2}'), false)"
EXPECTED_ROWS = {
    "stay_length_model": """
        SELECT cicid, departed - arrived FROM latest_records
        WHERE departed >= arrived AND day(arrived) > 24""",
    "destination_state_model": f"""
        SELECT cicid, if({VALID_STATE_PREDICATE}, i94addr, NULL) FROM latest_records
        WHERE ({VALID_STATE_PREDICATE} AND day(arrived) <= 24) IS NOT TRUE""",
    "arrivals_forecast": """
        SELECT i94port, day, count(*) FILTER (arrived = day)
        FROM (
            SELECT *, last_day - unnest(range(28))::INT AS day
            FROM (
                SELECT i94port, arrived, max(arrived) OVER () AS last_day
                FROM latest_records WHERE i94port IS NOT NULL
            )
        )
        GROUP BY ALL HAVING min(arrived) <= max(last_day) - 28""",
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_edge_case_rows_get_valid_predictions(spark, awkward, name):
    rows = QUERIES[name](spark, awkward).collect()
    expected = run_query(awkward, EXPECTED_ROWS[name], "latest_records")
    assert_same_rows([row[:-1] for row in rows], expected)
    for *_, predicted in rows:
        assert predicted in ("AA", "BB") or 0 <= predicted < math.inf


@pytest.mark.parametrize("name", [*EXPECTED_ROWS, "city_segments", "conform_places"])
def test_empty_input_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


def test_predictions_without_training_rows(spark):
    day = made_up.to_sas_date("2016-04-30")
    held_out_df = made_up.arrivals(
        spark, {"cicid": 1.0, "arrdate": day, "depdate": day, "i94addr": "AA"}
    )
    assert predict_stay_lengths(held_out_df).predictions.collect() == [(1.0, 0, 0.0)]
    assert predict_destinations(held_out_df).predictions.collect() == [
        (1.0, "AA", None)
    ]


def test_constant_stay_length_is_predicted_exactly(spark):
    start_date = made_up.to_sas_date("2016-04-01")
    stays = [
        {"cicid": n, "arrdate": start_date + n, "depdate": start_date + n}
        for n in (0.0, 1.0, 29.0)
    ]
    assert predict_stay_lengths(made_up.arrivals(spark, *stays)).score == 0


def test_stay_length_model_beats_visa_median_baseline_without_leakage(spark, medium):
    arrivals_df = Snapshot(spark, medium).arrivals
    result = predict_stay_lengths(arrivals_df)
    baseline_sql = """
        SELECT avg(abs(days - median)) FILTER (day(arrived) > 24)
        FROM (
            SELECT arrived, departed - arrived AS days,
                median(days) FILTER (day(arrived) <= 24) OVER (PARTITION BY visatype) AS median
            FROM latest_records WHERE departed >= arrived
        )"""
    ((baseline_mae,),) = run_query(medium, baseline_sql, "latest_records")
    assert result.baseline_score == pytest.approx(baseline_mae, abs=0.05)
    assert result.score < baseline_mae - 1

    held_out_predicate = "day(date_add(DATE '1960-01-01', CAST(arrdate AS INT))) > 24 AND depdate > arrdate"
    extended_stays_df = arrivals_df.withColumn(
        "depdate", expr(f"if({held_out_predicate}, depdate + 100, depdate)")
    )
    extended_predictions_df = predict_stay_lengths(extended_stays_df).predictions
    assert_same_rows(
        extended_predictions_df.drop("actual_days"),
        result.predictions.drop("actual_days"),
    )


def test_destination_model_beats_most_frequent_state_per_port_baseline(spark, medium):
    result = predict_destinations(Snapshot(spark, medium).arrivals)
    baseline_sql = f"""
        SELECT avg(coalesce(i94addr = usual, false)::INT) FILTER (day(arrived) > 24)
        FROM (
            SELECT *, mode(i94addr) FILTER (day(arrived) <= 24) OVER (PARTITION BY i94port) AS usual
            FROM latest_records WHERE {VALID_STATE_PREDICATE}
        )"""
    ((baseline_accuracy,),) = run_query(medium, baseline_sql, "latest_records")
    assert result.baseline_score == pytest.approx(baseline_accuracy, abs=0.01)
    assert result.score > baseline_accuracy + 0.05


def test_forecast_beats_seasonal_naive_baseline(spark, medium):
    result = forecast_arrivals(Snapshot(spark, medium).arrivals)
    assert result.score < result.baseline_score
    actual, forecast = result.predictions.selectExpr(
        "sum(actual)", "sum(forecast)"
    ).first()
    assert forecast == pytest.approx(actual, rel=0.2)


def test_forecast_reproduces_constant_weekly_pattern_without_leakage(spark):
    weekly_pattern = [1, 2, 3, 0, 1, 1, 4]
    daily_counts = weekly_pattern * 3 + [9] * 28
    visits = [
        (day, port) for day, n in enumerate(daily_counts) for port in "AAB" * n
    ] + [(30, "NEW")]
    records = [
        {"cicid": float(i), "arrdate": 20000.0 + day, "i94port": port}
        for i, (day, port) in enumerate(visits)
    ]
    predictions_df = forecast_arrivals(
        made_up.arrivals(spark, *records)
    ).predictions.sort("port", "day")
    expected = [2 * n for n in weekly_pattern] * 4 + weekly_pattern * 4
    assert [row.forecast for row in predictions_df.collect()] == pytest.approx(expected)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_segmentation_is_deterministic_and_converges_near_best_restart_cost(
    spark, large
):
    demographics_df = Snapshot(spark, large).demographics
    segments = city_segments(demographics_df).collect()
    assert_same_rows(city_segments(demographics_df.repartition(5)), segments)

    features_sql = """
        SELECT city, state_code, population, median_age, household_size,
            foreign_born / population, veterans / population
        FROM city_figures WHERE population > 0 AND COLUMNS(*) IS NOT NULL"""
    cities, segments = sorted(run_query(large, features_sql, "city_figures")), sorted(
        segments
    )
    assert [row[:3] for row in segments] == [row[:3] for row in cities]
    points = np.array([row[3:] for row in cities])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in segments])
    assert set(labels) == set(range(5))
    distances = squared_distances_to_centroids(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99

    restart_costs = []
    for seed in range(10):
        restart_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(100):
            restart_labels = squared_distances_to_centroids(
                points, restart_labels
            ).argmin(axis=1)
        restart_costs.append(
            squared_distances_to_centroids(points, restart_labels).min(axis=1).sum()
        )
    assert distances[np.arange(len(points)), labels].sum() <= 1.05 * min(restart_costs)


def test_cities_with_identical_features_share_a_segment(spark, tmp_path):
    defaults = dict.fromkeys(made_up.SCHEMAS["demographics_raw"].names, "1")
    rows = [
        defaults | {"city": city, "median_age": age} for city, age in zip("abc", "112")
    ]
    snapshot = made_up.write_snapshot(tmp_path, {"demographics_raw": rows})
    segments = dict(
        QUERIES["city_segments"](spark, snapshot).select("city", "segment").collect()
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_conform_places_matches_spelling_variants_and_disambiguates_shared_names(
    spark, tmp_path
):
    cities = [("St. Olaf", "WW"), ("Cañada Roja", "EE")]
    cities += [("Springfield", "WW"), ("SPRINGFIELD ", "EE")]
    ports = ["'OLA' = 'SAINT OLAV, WW'", "'ROJ' = 'CANADA ROJA, NORTH BRIDGE, EE'"]
    ports += ["'SZO' = 'SZOHOD, BORDURIA'", "'SHT' = 'CLOSED POST (SHT)'"]
    sites = [
        ("Saint Olaf", "USA", "40.0N", "120.0W"),
        ("Springfield", "United States", "40.5N", "80.5W"),
        ("Szohod", "Borduria", "45.0N", "20.0E"),
    ]
    airports = [
        ("WEST", "Springfield Regional", "US", None, "-120.5, 40.5"),
        ("EAST", 'Aérodrome Springfield Field, "Old Strip"', "us", None, "-80.4, 40.4"),
        ("ROJA", "Canada Roja Airpark", "US", None, "-80.0, 40.0"),
        ("TYPO", "St Olaff Airstrip", "US", "OLA", "unsurveyed"),
        ("CLAIM", "Elsewhere Field", "US", "OLA", "-100.0, 30.0"),
        ("SLIP", "Springfeld Airpark", "US", None, "-119.0, 41.0"),
        ("OTHER", "Canada Rosa Field", "US", None, "-119.0, 41.0"),
        ("FAR", "Springfield Landing", "US", None, "-150.0, 60.0"),
        ("ABROAD", "Szohod International", "BD", None, "20.2, 45.1"),
        ("ANTIPODES", "Szohod Field", "NZ", None, "170.0, -45.0"),
    ]
    airport_columns = "ident", "name", "iso_country", "iata_code", "coordinates"
    site_columns = "city", "country", "latitude", "longitude"
    tables = {
        "demographics_raw": [
            {"city": city, "state_code": state} for city, state in cities
        ],
        "label_lines": [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(ports, 303)
        ],
        "temperature_raw": [dict(zip(site_columns, site)) for site in sites * 2],
        "airports_raw": [
            dict(zip(airport_columns, airport)) for airport in airports * 2
        ],
    }
    conformed_df = conform_places(
        Snapshot(spark, made_up.write_snapshot(tmp_path, tables))
    )
    places = {
        row.place_id: row[-4:] for row in build_place_dimension(conformed_df).collect()
    }
    assert len(places) == 9 and places["US/WW/springfield"] == (0, 1, 0, 2)
    members_by_place = {}
    for row in conformed_df.collect():
        member = row.source if row.source in ("city", "site") else row.source_key
        members_by_place.setdefault(row.place_id, []).append(member)
    assert {
        place_id: sorted(members) for place_id, members in members_by_place.items()
    } == {
        "US/WW/saint olaf": ["OLA", "TYPO", "city", "site"],
        "US/EE/canada roja": ["ROJ", "ROJA", "city"],
        "US/WW/springfield": ["SLIP", "WEST", "city"],
        "US/EE/springfield": ["EAST", "city", "site"],
        "US//springfield": ["FAR"],
        "US//canada rosa": ["OTHER"],
        "US//elsewhere": ["CLAIM"],
        "BORDURIA//szohod": ["ABROAD", "SZO", "site"],
        "NZ//szohod": ["ANTIPODES"],
        None: ["SHT"],
    }
