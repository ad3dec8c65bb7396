"""Tests for building, rebuilding and auditing the data lake from source files."""

import re
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from landfall.cli import main
from landfall.duckdb_sql import statement
from landfall.jobs import build, incremental
from landfall.quality.audit import audit_lake, diagnose
from landfall.quality.checks import (
    QualityError,
    check_keys_exactly_once,
    check_foreign_keys,
    raise_on_failures,
)
from landfall.quality.keys import check_lake_keys, get_foreign_key_relations
from landfall.quality.reconcile import reconcile
from landfall.schemas import LAKE_TABLES
from landfall.sources.delimited import write_csv
from landfall.sources.lake import Lake
from landfall.sources.raw import RawFiles, Snapshot, SourcePaths
from landfall.streaming.dedup import store_temperatures
from landfall.streaming.feeds import FileStreamSource
from tests import made_up
from tests.compare import (
    run_query,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
)
from tests.made_up import columns
from tests.test_scale import get_executed_plan
from tests.test_streaming import simulate_crash_before_commit


@pytest.fixture(scope="module")
def paths(small, tmp_path_factory):
    return made_up.write_source_files(small, tmp_path_factory.mktemp("files"))


@pytest.fixture(scope="module")
def built(spark, paths, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    return lake, build.build_lake(spark, paths, lake.root)


def copy_lake(lake, target_dir, *excluded_tables):
    ignore = shutil.ignore_patterns(*[f"{table}.parquet" for table in excluded_tables])
    return Lake(
        lake.spark, shutil.copytree(lake.root, target_dir / "copy", ignore=ignore)
    )


def test_build_writes_all_tables_and_returns_report(built, small):
    lake, result = built
    table_stats = {row.table_name: row for row in result.tables.collect()}
    assert set(lake.table_names()) == table_stats.keys() == LAKE_TABLES.keys()
    for table in LAKE_TABLES:
        stored_df = lake.read(table)
        sql = statement(
            "distinct_temperatures" if table == "dim_temperature" else table
        )
        assert_matches_sql(stored_df.drop("id"), sql, small)
        rows = stored_df.collect()
        null_count = sum(value is None for row in rows for value in row)
        assert table_stats[table] == (
            table,
            len(rows),
            len(stored_df.columns),
            null_count,
            "built",
        )
    assert all(row.passed for row in result.audit.collect())
    assert_matches_sql(
        result.arrivals_by_country, statement("arrivals_by_country"), small
    )


def test_build_fails_without_writing_if_any_table_exists(spark, built, paths, tmp_path):
    lake = copy_lake(built[0], tmp_path, *list(LAKE_TABLES)[:-1])
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(FileExistsError, match="dim_temperature"):
        build.build_lake(spark, paths, lake.root)
    with pytest.raises(ValueError, match="unknown save mode"):
        lake.save({}, "append")
    assert get_file_mtimes(lake.root) == mtimes_before


def test_resume_rebuilds_only_missing_or_incomplete_tables(
    spark, built, paths, tmp_path
):
    lake = copy_lake(built[0], tmp_path, "city_demography", "airports_dim")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(3).write.options(**no_success_marker).parquet(
        lake.path("city_demography")
    )
    mtimes_before = get_file_mtimes(lake.path("fact_immigration"))

    result = build.build_lake(
        spark, paths, lake.root, build.BuildOptions(mode="resume")
    )
    table_stats = result.tables.collect()
    rebuilt_tables = {row.table_name for row in table_stats if row.action == "built"}
    assert rebuilt_tables == {"city_demography", "airports_dim"}
    assert_same_rows([row[:-1] for row in table_stats], built[1].tables.drop("action"))
    assert get_file_mtimes(lake.path("fact_immigration")) == mtimes_before


def test_resume_rebuilds_stale_tables_after_interrupted_overwrite(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.save({"a": spark.range(1), "b": spark.range(1)})
    updated_tables = {"a": spark.range(2), "b": spark.range(2)}
    with patch("landfall.sources.lake.write_table", side_effect=OSError), pytest.raises(
        OSError
    ):
        lake.save(updated_tables, "overwrite")
    assert lake.save(updated_tables, "resume") == ["a", "b"]
    assert lake.save(updated_tables, "resume") == []
    assert lake.read("a").count() == 2


def test_write_failure_leaves_only_failed_table_incomplete(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake.save({"failing": failing_df, "sound": spark.range(1)})
    assert lake.is_complete("sound") and not lake.is_complete("failing")


def test_build_rejects_invalid_input_before_writing(spark, paths, tmp_path):
    spark.read.parquet(paths.arrivals).drop("gender").write.parquet(
        str(tmp_path / "narrow")
    )
    root = tmp_path / "lake"
    with pytest.raises(ValueError, match="expected 28 columns, found 27"):
        build.build_lake(
            spark, replace(paths, arrivals=str(tmp_path / "narrow")), str(root)
        )
    (tmp_path / "labels.txt").write_text("\n" * 10 + "no entry\n")
    with pytest.raises(ValueError, match="without '=': 10"):
        bad_labels = replace(paths, labels=str(tmp_path / "labels.txt"))
        build.build_lake(spark, bad_labels, str(root), build.BuildOptions(strict=True))
    assert not root.exists()


def test_standalone_loads_report_keys_and_warn_on_duplicates(
    spark, awkward, tmp_path, caplog
):
    sources = Snapshot(spark, awkward)
    lake = Lake(spark, tmp_path)
    report_df = build.load_immigration(sources, lake).union(
        build.load_airport_data(sources, lake)
    )
    expected = run_query(
        awkward, "FROM key_counts WHERE table_name <> 'arrivals_raw'", "key_counts"
    )
    assert_same_rows(report_df.drop("passed"), expected)
    assert "repeated keys: {'table_name': 'filtered'" in caplog.text
    assert "fact_immigration" not in caplog.text

    states_df = build.load_city_data(sources, lake)
    sql = 'SELECT "State Code", count(*), count(DISTINCT "City") FROM {} GROUP BY 1'
    for table, drop_column in ("city_demography", "stats_rows"), (
        "city_stats",
        "demography_rows",
    ):
        assert_same_rows(
            states_df.drop(drop_column), run_query(awkward, sql.format(table), table)
        )


@pytest.mark.parametrize(
    "country, warns", [("Australia", True), ("", True), ("USA", False)]
)
def test_temperature_load_preserves_arbitrary_columns(
    spark, tmp_path, caplog, country, warns
):
    (tmp_path / "readings.csv").write_text("t.max,Country\n" + f"1,{country}\n" * 2)
    sources = RawFiles(spark, SourcePaths(temperatures=str(tmp_path / "readings.csv")))
    stored_df = build.load_temperatures(sources, Lake(spark, tmp_path))
    assert stored_df.collect() == [("1", country or None)]
    assert ("no US temperatures" in caplog.text) == warns


def test_audit_reports_all_failures_before_raising(spark, built, tmp_path, caplog):
    valid = built[0]
    fact_df = valid.read("fact_immigration")
    invalid_tables = {
        "fact_immigration": fact_df.select(
            "cic_id", "month", "year", *fact_df.columns[3:]
        ),
        "dim_countries": valid.read("dim_countries").withColumn(
            "id", col("id").cast("string")
        ),
        "airports_dim": valid.read("airports_dim").drop("iso_country"),
        "dim_temperature": valid.read("dim_temperature").withColumnRenamed(
            "Country", "country"
        ),
        "city_stats": valid.read("city_stats").filter("false"),
        "ports_old": spark.range(2),
    }
    lake = copy_lake(valid, tmp_path, *invalid_tables, "dim_flight_details")
    lake.save(invalid_tables)
    extra_column_df = valid.read("airports_stats").withColumn("extra", lit(1))
    extra_column_df.write.mode("append").parquet(lake.path("airports_stats"))
    Path(lake.path("dim_immigrants"), "part-99999.parquet").write_text(
        "made-up corruption"
    )
    mtimes_before = get_file_mtimes(lake.root)

    with pytest.raises(QualityError) as exc_info:
        audit_lake(spark, lake.root)
    assert_same_rows(
        exc_info.value.report.select("table_name", "status", "first_bad_column"),
        [
            ("fact_immigration", "schema_mismatch", 2),
            ("dim_countries", "schema_mismatch", 1),
            ("airports_dim", "schema_mismatch", 8),
            ("airports_stats", "schema_mismatch", 4),
            ("dim_temperature", "schema_mismatch", 5),
            ("city_stats", "empty", None),
            ("dim_flight_details", "missing", None),
            ("dim_immigrants", "unreadable", None),
            ("ports_old", "unexpected", None),
            ("dim_cities", "ok", None),
            ("city_demography", "ok", None),
        ],
    )
    assert caplog.text.count("lake audit:") == 9
    assert get_file_mtimes(lake.root) == mtimes_before


def test_audit_reports_all_tables_missing_for_nonexistent_root(spark, tmp_path):
    report_df = diagnose(Lake(spark, tmp_path / "nowhere")).select(
        "table_name", "status"
    )
    assert dict(report_df.collect()) == dict.fromkeys(LAKE_TABLES, "missing")


def test_reconcile_flags_only_table_with_duplicate_rows(
    spark, built, paths, tmp_path, caplog
):
    lake = copy_lake(built[0], tmp_path)
    built[0].read("city_stats").write.mode("append").parquet(lake.path("city_stats"))
    report_df = reconcile(RawFiles(spark, paths), lake)
    assert [row.table_name for row in report_df.collect() if not row.balanced] == [
        "city_stats"
    ]
    assert "does not balance" in caplog.text


def test_key_check_detects_missing_and_duplicate_keys(spark):
    report_df = check_keys_exactly_once(
        columns(spark, id=[1, 1, 2, 3]), columns(spark, id=[1, 2, 2, 4])
    )
    assert report_df.collect() == [(1, 2, False)]
    with pytest.raises(QualityError, match="not one row per id"):
        raise_on_failures(report_df, "not one row per id")


def test_month_filter_uses_partition_pruning(built):
    plan = get_executed_plan(
        built[0].read("fact_immigration").filter("year = 2016 AND month = 4")
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*year", plan) and "DataFilters: []" in plan
    )


def test_append_delivery_to_existing_lake_is_idempotent(spark, built, small, tmp_path):
    lake, snapshot = copy_lake(built[0], tmp_path, *build.ARRIVAL_TABLES), Snapshot(
        spark, small
    )
    december_df = snapshot.arrivals.filter("dtadfile >= '20161201'")
    snapshot.arrivals = snapshot.arrivals.filter(
        "dtadfile IS NULL OR dtadfile < '20161201'"
    )
    build.save_tables(snapshot, lake, *build.ARRIVAL_TABLES)
    mtimes_before = get_file_mtimes(lake.root)

    lake = Lake(spark, lake.root)
    for name in "december", "again":
        incremental.append_delivery(december_df, lake, name)
    assert mtimes_before.items() < get_file_mtimes(lake.root).items()
    assert all(row.passed for row in audit_lake(spark, lake.root).collect())
    assert all(row.passed for row in check_lake_keys(lake).filter("required").collect())
    for table in build.ARRIVAL_TABLES:
        stored_df, expected_df = lake.read_with_loads(table), built[0].read(table).drop(
            "id"
        )
        compare_columns = (
            ["cic_id"] if table == "fact_immigration" else expected_df.columns
        )
        assert_same_rows(
            stored_df.select(*compare_columns), expected_df.select(*compare_columns)
        )
        assert {row.load_name for row in stored_df.collect()} == {None, "december"}


@pytest.mark.parametrize("table", ["fact_immigration", "dim_flight_details"])
def test_append_rejects_schema_mismatch_before_writing(
    spark, built, small, tmp_path, table
):
    lake = copy_lake(built[0], tmp_path, table)
    built[0].read(table).drop("airline").write.parquet(lake.path(table))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(ValueError, match=f"cannot append to .*{table}"):
        incremental.append_delivery(Snapshot(spark, small).arrivals, lake, "any")
    assert get_file_mtimes(lake.root) == mtimes_before


def test_temperature_stream_appends_only_new_rows_to_existing_table(
    spark, built, tmp_path
):
    lake = copy_lake(built[0], tmp_path)
    inbox = str(tmp_path / "inbox")
    stored_df = built[0].read("dim_temperature")
    duplicate_df = stored_df.orderBy(*stored_df.columns).limit(1)
    new_df = duplicate_df.withColumn("City", lit("Made-up City"))
    write_csv(duplicate_df.union(new_df), inbox)
    for _ in range(2):
        store_temperatures(
            FileStreamSource(spark, inbox).temperatures(), lake.root
        ).awaitTermination()
        simulate_crash_before_commit(lake.root)
    assert_same_rows(lake.read("dim_temperature"), stored_df.union(new_df))
    assert all(row.passed for row in audit_lake(spark, lake.root).collect())


def test_key_check_fails_on_duplicate_and_orphan_rows(spark, built, tmp_path, caplog):
    lake = copy_lake(built[0], tmp_path)
    assert main(["check-keys", f"--lake={lake.root}"], spark) == 0
    orphan_df = columns(
        spark, id=[-1], cic_id=[-1.0], flight_number=["1"], airline=["Q1"]
    )
    lake.append(
        "fact_immigration", built[0].read("fact_immigration").limit(1), "doubled"
    )
    lake.append("dim_flight_details", orphan_df, "orphan")
    assert main(["check-keys", f"--lake={lake.root}"], spark) == 1
    violations = re.findall(r"'name': '(\w+)', 'faulty_values': (\d+)", caplog.text)
    assert sorted(violations) == [("fact_immigration", "1"), ("flight_fact", "1")]


def test_foreign_key_check_reads_only_key_columns(built):
    plan = get_executed_plan(check_foreign_keys(get_foreign_key_relations(built[0])))
    read_schemas = set(re.findall("ReadSchema: struct<(.*?)>", plan))
    assert read_schemas == {"cic_id:double", "res:double", "cit:double", "code:string"}
    assert plan.count("Exchange") == 2
