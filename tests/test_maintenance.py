"""Tests for incremental loads, rollbacks, lake diffs, relabelling and temperature imputation."""

import math
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from landfall.cli import main
from landfall.jobs import build, monthly
from landfall.jobs.changes import apply_changes, diff_lakes
from landfall.jobs.channels import consolidate_arrivals
from landfall.jobs.relabel import relabel_lake
from landfall.models.gap_filling import fill_temperature_gaps
from landfall.sources.delivery_log import DeliveryLog
from landfall.sources.labels import with_ranges
from landfall.sources.lake import Lake
from landfall.sources.raw import RawFiles, Snapshot, SourcePaths
from tests import made_up
from tests.compare import run_query, assert_same_rows, get_file_mtimes


def record(cicid, month, airline="AA", **overrides):
    return {
        "cicid": cicid,
        "i94yr": 2016,
        "i94mon": month,
        "airline": airline,
        **overrides,
    }


def write_source_file(folder, name, *records):
    path = str(folder / f"{name}.parquet")
    pq.write_table(made_up.table("arrivals_raw", records), path)
    return path


def create_lake(spark, folder, name, *records):
    sources = RawFiles(
        spark, SourcePaths(arrivals=write_source_file(folder, name, *records))
    )
    lake = Lake(spark, folder / name)
    build.save_tables(sources, lake, *build.ARRIVAL_TABLES)
    return lake


def test_appends_and_rolls_back_delivery_preserving_later_delivery(spark, tmp_path):
    lake = create_lake(spark, tmp_path, "lake", record(1, 10), record(None, 10))
    november = (
        record(1, 11, "BB"),
        record(2, 11),
        record(3, 11),
        record(4, 11),
        record(None, 11),
    )
    growth_df = monthly.extend_lake(
        lake, write_source_file(tmp_path, "nov", *november), "2016/11"
    )
    flight_growth_df = growth_df.filter("table_name = 'dim_flight_details'").drop(
        "table_name", "year"
    )
    assert_same_rows(flight_growth_df, [(10.0, 3, 4, 1), (11.0, 3, 3, 3)])
    monthly.extend_lake(
        lake,
        write_source_file(tmp_path, "dec", record(3, 12), record(4, 11)),
        "2016/12",
    )
    rows_before = lake.read("dim_flight_details").collect()

    with patch.object(lake, "_write", side_effect=OSError), pytest.raises(OSError):
        monthly.roll_back_delivery(lake, "2016/11")
    assert not lake.is_complete("fact_immigration")
    result_df = monthly.flag_changed_arrivals(
        lake, monthly.roll_back_delivery(lake, "2016/11")
    )
    assert_same_rows(
        result_df.select("cic_id", "month", "flight_rows", "changed"),
        [
            (1.0, 10.0, 1, True),
            (3.0, 12.0, 1, True),
            (4.0, 11.0, 1, False),
            (None, 10.0, 1, False),
        ],
    )
    retained_rows = [
        row for row in rows_before if row.airline == "AA" and row.cic_id != 2
    ]
    assert_same_rows(lake.read("dim_flight_details"), retained_rows)
    assert [delivery.name for delivery in DeliveryLog(lake).loaded()] == [
        "build",
        "2016/12",
    ]

    mtimes_before = get_file_mtimes(lake.root)
    withdraw_args = ["withdraw", "--lake", lake.root, "--delivery"]
    assert main([*withdraw_args, "2016/11"], spark) == 0
    assert main([*withdraw_args, "unknown"], spark) == 1
    write_source_file(tmp_path, "lake", record(1, 10))
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        monthly.roll_back_delivery(lake, "2016/12")
    assert get_file_mtimes(lake.root) == mtimes_before


def test_applying_change_set_to_old_lake_reproduces_new_lake(spark, tmp_path):
    shared_records = record(1, 1), record(math.nan, 1), record(2, 1, "AA", fltno="7")
    old_lake = create_lake(
        spark,
        tmp_path,
        "old",
        *shared_records,
        record(None, 1),
        record(2, 1, None, fltno="7"),
    )
    new_lake = create_lake(spark, tmp_path, "new", *shared_records, record(3, 1))
    result = diff_lakes(old_lake, new_lake, str(tmp_path / "changes"))
    expected = [("dim_flight_details", 2.0, "update", 1, 0, "airline")]
    for table in build.ARRIVAL_TABLES:
        expected += [
            (table, None, "delete", 1, 0, None),
            (table, 3.0, "insert", 0, 1, None),
        ]
        changes_df = Lake(spark, tmp_path / "changes").read(table)
        assert_same_rows(
            apply_changes(old_lake.read(table), changes_df),
            new_lake.read(table).drop("id"),
        )
    assert_same_rows(result, expected)
    overwrite_input_args = (
        "--old-lake",
        old_lake.root,
        "--lake",
        new_lake.root,
        "--output",
        new_lake.root,
        "--overwrite",
    )
    assert main(["diff", *overwrite_input_args], spark) == 1


def test_attributes_arrival_to_first_channel(spark, awkward, tmp_path):
    # The extract and the corrupt SAS file are synthetic test data.
    csv_lines = [
        "header",
        "0,1,2016,1" + "," * 25,
        "1,2,2016,1" + "," * 25,
        "cut,short",
    ]
    line_records = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(csv_lines)
    ]
    inputs = (
        made_up.arrivals(spark, record(1, 2)),
        made_up.create_dataframe(
            spark, "sas_files", [{"file_name": "broken", "content": b"junk"}]
        ),
        made_up.create_dataframe(spark, "extract_lines", line_records),
        Snapshot(spark, awkward).label_lines,
        Lake(spark, tmp_path),
    )
    result = consolidate_arrivals(*inputs)
    assert_same_rows(result.arrivals_by_country, [(2016.0, 1.0, None, 2, 1, 0, 1)])
    assert [row.file_name for row in result.unreadable_files.collect()] == ["broken"]
    assert_same_rows(
        result.bad_lines.select("line_no", "problem"), [(3, "too_few_fields")]
    )
    with pytest.raises(FileExistsError):
        consolidate_arrivals(*inputs)


def test_relabel_with_shifted_ranges_preserves_totals_and_rewrites_only_lookups(
    spark, small, tmp_path
):
    sources = Snapshot(spark, small)
    lake = Lake(spark, tmp_path / "lake", partitioned=False)
    tables = build.save_tables(sources, lake, *build.TABLE_BUILDERS)
    mtimes_before = {table: get_file_mtimes(lake.path(table)) for table in tables}
    shifted_lines_df = sources.label_lines.selectExpr(
        "line_no + 400 AS line_no", "line"
    )
    sources.label_lines = with_ranges(
        shifted_lines_df, range(410, 698), range(703, 1362)
    )
    totals = relabel_lake(sources, lake, str(tmp_path / "out")).collect()

    country_totals_sql = (
        "SELECT country, sum(arrivals) FROM visitor_profile GROUP BY ALL"
    )
    expected = run_query(small, country_totals_sql, "visitor_profile")
    for name in ("visitor_profile", "residence"):
        assert_same_rows(
            [row[1:] for row in totals if row.output_name == name], expected
        )
    rewritten_tables = {
        table
        for table in tables
        if get_file_mtimes(lake.path(table)) != mtimes_before[table]
    }
    assert rewritten_tables == set(build.LOOKUP_TABLES)


def test_gap_filling_beats_calendar_mean_baseline(spark, medium, tmp_path):
    result = fill_temperature_gaps(
        Snapshot(spark, medium).temperatures, str(tmp_path / "series")
    )
    assert result.score <= 0.99 * result.baseline_score


def test_held_out_months_and_outliers_do_not_affect_estimates(spark, tmp_path):
    def seasonal_temperature(month):
        return 10 + 8 * math.cos(month * math.pi / 6)

    def make_site_records(city, overrides):
        month_starts = [
            date(year, month, 1) for year in range(2001, 2007) for month in range(1, 13)
        ]
        temperatures = {
            day: f"{seasonal_temperature(day.month):.3f}" for day in month_starts
        } | {date(2002, 7, 1): "99"}
        return [
            {"city": city, "obs_date": str(day), "avg_temp": value}
            for day, value in (temperatures | overrides).items()
        ]

    held_out_month = date(2003, 7, 1)
    held_out_only_record = {
        "city": "only held out",
        "obs_date": str(held_out_month),
        "avg_temp": "1",
    }
    rows = [
        *make_site_records("hot", {held_out_month: "50"}) * 2,
        *make_site_records(None, {held_out_month: None}),
        held_out_only_record,
    ]
    path = str(tmp_path / "series")
    result = fill_temperature_gaps(
        made_up.create_dataframe(spark, "temperature_raw", rows), path
    )
    predictions_by_city = {
        row.city: row
        for row in result.predictions.collect()
        if row.month_start == held_out_month
    }
    assert {city: row.actual for city, row in predictions_by_city.items()} == {
        "hot": 50.0,
        None: None,
    }
    assert (
        predictions_by_city["hot"].estimate
        == predictions_by_city[None].estimate
        == pytest.approx(seasonal_temperature(7), abs=0.1)
    )
    stored_df = spark.read.parquet(path).filter(f"month_start = '{held_out_month}'")
    assert_same_rows(
        stored_df.select("city", "temperature", "estimated"),
        [
            ("hot", 50.0, False),
            (None, predictions_by_city[None].estimate, True),
            ("only held out", 1.0, False),
        ],
    )
