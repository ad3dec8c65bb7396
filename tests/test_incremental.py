"""Check that incremental jobs tolerate reruns, out-of-order deliveries and partial failures."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from landfall.duckdb_sql import statement
from landfall.jobs import corrections, dashboard, incremental
from landfall.jobs.landing import LandingTable
from landfall.jobs.publish import export_sample
from landfall.plans.arrivals import rename_known_columns, convert_sas_dates
from landfall.quality import quarantine
from landfall.reports.stays import stay_length_stats
from landfall.schemas import RAW_NAMES
from landfall.sources.extracts import select_valid_records
from landfall.sources.lake import Lake
from landfall.sources.lines import read_lines
from landfall.sources.raw import Snapshot
from landfall.sources.versioned import VersionedTables
from tests.compare import (
    run_query,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
)
from tests.made_up import NAN, arrivals, columns


def record(cicid, date_logged=None, **overrides):
    return {
        "cicid": cicid,
        "dtadfile": date_logged,
        "i94yr": 2016.0,
        "i94mon": 4.0,
    } | overrides


def test_append_deduplicates_ids_across_partitions(spark, tmp_path, caplog):
    lake = Lake(spark, tmp_path)
    first = arrivals(spark, record(1.0, i94mode=9.0), record(None, i94yr=None))
    second = arrivals(
        spark, record(1.0, i94mon=1.0), record(None), record(NAN, i94mon=NAN)
    )
    third = arrivals(spark, record(NAN), record(None))
    loads = {
        "none": arrivals(spark),
        "é/+ %": first,
        "b": second,
        "b 2": second,
        "c": third,
    }
    for name, delivery_df in loads.items():
        incremental.append_arrivals(delivery_df, lake, name)
    stored_df = lake.read_with_loads("fact_immigration")
    assert_same_rows(
        stored_df.select("cic_id", "year", "month", "mode", "load_name"),
        [
            (1.0, 2016.0, 4.0, 9.0, "é/+ %"),
            (None, None, 4.0, None, "é/+ %"),
            (NAN, 2016.0, NAN, None, "b"),
        ],
    )
    assert "delivery none is empty" in caplog.text


def test_traveller_ids_stay_stable_and_unique(spark, awkward, tmp_path):
    lake = Lake(spark, tmp_path)
    table = "dim_immigrants"
    raw_df = Snapshot(spark, awkward).arrivals
    incremental.append_dimension(raw_df.filter("i94mon < 7"), lake, table, "a")
    initial_rows = lake.read_with_loads(table).collect()
    for name in "b", "c":
        incremental.append_dimension(raw_df, lake, table, name)
    stored_df = lake.read_with_loads(table)
    assert_same_rows(stored_df.filter("load_name <> 'b'"), initial_rows)
    assert stored_df.select("id").distinct().count() == stored_df.count()
    assert_matches_sql(stored_df.drop("id", "load_name"), statement(table), awkward)


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    path = str(tmp_path / "fact")
    may_partition = tmp_path / "fact" / "year=2016.0" / "month=5.0"
    initial_rows = [record(1.0, "20160401"), record(2.0, "20160501", i94mon=5.0)]
    corrected_rows = [
        row | {"dtadfile": "20160601", "depdate": 0.0} for row in initial_rows
    ]
    incremental.load_fact_by_month(arrivals(spark, *initial_rows), path)
    mtimes_before = get_file_mtimes(may_partition)

    def read_monthly_counts():
        return incremental.count_departures_by_month(
            incremental.read_fact_by_month(spark, path)
        )

    for _ in range(2):
        incremental.reload_month(
            arrivals(spark, *initial_rows, *corrected_rows), path, 2016, 4
        )
    assert_same_rows(
        read_monthly_counts(),
        [(2016.0, 4.0, 1, 1, date(1960, 1, 1)), (2016.0, 5.0, 1, 0, None)],
    )
    incremental.reload_month(arrivals(spark), path, 2016, 4)
    assert_same_rows(read_monthly_counts(), [(2016.0, 5.0, 1, 0, None)])
    assert mtimes_before and get_file_mtimes(may_partition) == mtimes_before


def test_daily_loads_backfill_and_overwrite_single_partitions(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path))
    apr_1, apr_2, apr_3 = (date(2016, 4, day) for day in (1, 2, 3))
    initial_rows = [
        record(1.0, "20160401"),
        record(1.0, "20160401"),
        record(3.0, "20160403"),
    ]
    initial_rows += [record(4.0, "20160404"), record(5.0, "20160231")]
    late_rows = [
        record(2.0, "20160402"),
        record(1.0, "20160401", entdepu="U"),
        record(None),
    ]
    full_df = arrivals(spark, *initial_rows, *late_rows)

    assert landing.catch_up(arrivals(spark, *initial_rows), apr_3) == [apr_1, apr_3]
    assert landing.catch_up(full_df, apr_3) == [apr_2]
    apr_3_mtimes = get_file_mtimes(next(tmp_path.rglob(f"logged_date={apr_3}")))
    landing.load_days(full_df, [apr_1])
    assert (
        apr_3_mtimes
        and apr_3_mtimes.items() <= get_file_mtimes(landing.dated_path).items()
    )
    assert_same_rows(
        landing.activity(),
        [(apr_1, 2, 1, 1), (apr_2, 1, 1, 0), (apr_3, 1, 1, 0), (None, 2, 1, 0)],
    )


def test_out_of_order_merges_keep_latest_records(spark, awkward, tmp_path):
    root = str(tmp_path)
    raw_df = Snapshot(spark, awkward).arrivals
    is_recent = expr("coalesce(dtadfile >= '20160601', false)")
    for name, predicate in (
        ("2016/2", is_recent),
        ("2016/1", ~is_recent),
        ("2016/2", is_recent),
    ):
        corrections.merge_delivery(raw_df.filter(predicate), root, name)
    corrections.merge_delivery(raw_df.filter("cicid IS NOT NULL"), root, "sent again")
    current_df = corrections.read_current_arrivals(spark, root)
    assert_matches_sql(current_df, statement("current_arrivals"), awkward)
    assert_matches_sql(
        stay_length_stats(current_df), statement("stay_length_stats"), awkward
    )
    null_id_df = spark.read.parquet(str(tmp_path / corrections.MISSING_ID_FOLDER)).drop(
        "delivery"
    )
    assert_same_rows(null_id_df, raw_df.filter("cicid IS NULL"))


def test_merge_is_atomic_and_writes_only_delivered_ids(spark, tmp_path):
    root = str(tmp_path)
    corrections.merge_delivery(
        arrivals(spark, *[record(n * 1e8) for n in range(12)]), root, "a"
    )
    before_df = corrections.read_current_arrivals(spark, root)
    correction_df = arrivals(spark, record(1e8, "20160501", gender="F"))

    failing_expr = expr("if(cicid > 0, raise_error('made-up failure'), gender)")
    failing_df = correction_df.repartition(1).withColumn("gender", failing_expr)
    with pytest.raises((PySparkException, Py4JJavaError)):
        corrections.merge_delivery(failing_df, root, "b")
    assert_same_rows(corrections.read_current_arrivals(spark, root), before_df)

    corrections.merge_delivery(correction_df, root, "a")
    after_df = corrections.read_current_arrivals(spark, root)
    assert (
        spark.read.parquet(
            *set(after_df.inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 1
    )
    assert after_df.selectExpr("count(*)", "count(gender)").first() == (12, 1)
    assert before_df.selectExpr("count(*)", "count(gender)").first() == (12, 0)

    VersionedTables(spark, root).compact()
    compacted_df = corrections.read_current_arrivals(spark, root)
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1
    assert_same_rows(compacted_df, after_df)
    corrections.merge_delivery(arrivals(spark, record(1e8, "20160502")), root, "c")
    assert (
        corrections.read_current_arrivals(spark, root).filter("gender = 'F'").isEmpty()
    )


def test_versioned_tables_hide_uncommitted_changes_and_reject_stale_writers(
    spark, tmp_path
):
    writer, stale_writer = (VersionedTables(spark, tmp_path) for _ in range(2))
    writer.replace("numbers", columns(spark, n=[1]))
    with pytest.raises(FileNotFoundError):
        VersionedTables(spark, tmp_path).read("numbers")
    for version in range(1, 13):
        writer.commit()
        assert VersionedTables(spark, tmp_path).version == version
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert VersionedTables(spark, tmp_path).read("numbers").collect() == [(1,)]


def test_dashboard_applies_corrections_idempotently(spark, tmp_path):
    root = str(tmp_path)

    def make_delivery(logged, residences):
        return arrivals(
            spark, *[record(n, logged, i94res=res) for n, res in residences.items()]
        )

    def read_counts():
        return dashboard.read_counts(spark, root).drop("year", "month")

    dashboard.refresh_counts(
        make_delivery("20160401", {1.0: 10.0, 2.0: 20.0, 9e9: 20.0}), root, "a"
    )
    for _ in range(2):
        dashboard.refresh_counts(
            make_delivery("20160501", {1.0: None, 2.0: 20.0, 3.0: 20.0}), root, "b"
        )
        assert_same_rows(
            read_counts(), [(10.0, 1, 0, 1, 0), (20.0, 2, 1, 0, 3), (None, 0, 1, 0, 1)]
        )
    dashboard.refresh_counts(
        make_delivery("20160301", {1.0: 30.0, None: 30.0}), root, "older"
    )
    with pytest.raises(ValueError, match="counted with other records"):
        dashboard.refresh_counts(make_delivery("20160601", {4.0: 20.0}), root, "b")
    assert_same_rows(read_counts(), [(20.0, 3, 0, 0, 3), (None, 1, 0, 0, 1)])


def test_quarantine_accounts_for_every_record(spark, awkward, tmp_path):
    raw = Snapshot(spark, awkward)
    staged = quarantine.quarantine_arrivals(
        raw.arrivals, raw.label_lines, str(tmp_path / "a")
    )
    assert_same_rows(
        staged.accepted.union(staged.rejected.drop("reasons")), raw.arrivals
    )

    lines = raw.table("extract_lines")
    staged = quarantine.quarantine_extract_lines(lines, str(tmp_path / "b"))
    assert_same_rows(staged.accepted, select_valid_records(lines).select(*RAW_NAMES))
    assert (
        staged.accepted.count() + staged.rejected.count()
        == lines.filter("line_no > 0").count()
    )


def test_stratified_sample_uses_latest_arrivals_and_round_trips_via_csv(
    spark, small, tmp_path
):
    path = str(tmp_path / "sample")
    sample_df = export_sample(Snapshot(spark, small).arrivals, path, rate=0.02, seed=5)
    sql = "SELECT year, month, count(*), (count() + 49) // 50 FROM current_arrivals GROUP BY ALL"
    sample_counts_df = sample_df.groupBy("year", "month", "stratum_size").count()
    assert_same_rows(sample_counts_df, run_query(small, sql, "current_arrivals"))
    rows = sample_df.drop("stratum_size").collect()
    assert set(rows) <= set(
        run_query(small, "FROM current_arrivals", "current_arrivals")
    )

    exported_df = convert_sas_dates(
        rename_known_columns(select_valid_records(read_lines(spark, path)))
    )
    expected_csv_rows = [
        [None if value == "" else value for value in row] for row in rows
    ]
    assert_same_rows(exported_df.drop("file_name", "line_no"), expected_csv_rows)
    assert Path(path, "_SUCCESS").exists()
