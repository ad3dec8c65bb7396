"""Task count scales with arrival volume while task size stays bounded. All data is synthetic."""

import re

import pytest

from landfall.catalog import QUERIES
from landfall.duckdb_sql import statement
from landfall.jobs import corrections
from landfall.operators import sieve
from landfall.plans.arrivals import (
    latest_stored_versions,
    latest_versions,
    with_lake_names,
)
from landfall.sources.raw import Snapshot
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import NAN
from tests.test_workload import (
    SMALL_ROW_LIMIT,
    NUM_IDS,
    write_arrivals,
    count_shuffled_rows,
    iter_plan_nodes,
    measure_workload,
)

TASK_ROWS = 5


@pytest.fixture(autouse=True)
def small_tasks_in_a_session_of_large_ones(monkeypatch, configure):
    monkeypatch.setattr(sieve, "TASK_ROWS", TASK_ROWS, raising=False)
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.files.maxPartitionBytes": "1g"}
    )


def create_snapshot(snapshot_dir, ids):
    snapshot_dir = made_up.write_snapshot(
        snapshot_dir, made_up.generate_edge_case_tables()
    )
    write_arrivals(f"{snapshot_dir}/arrivals_raw.parquet", ids)
    return snapshot_dir


def get_id_task_counts(df):
    """Return the task count of each sort or hash aggregation whose input includes cic_id."""
    df.collect()
    return [
        node.execute().getNumPartitions()
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() in ("Sort", "HashAggregate")
        and re.search(r"\bcic_id#", node.child().output().toString())
    ]


@pytest.mark.parametrize("ids", [50, 200])
def test_stay_length_task_count_scales_with_arrivals(spark, tmp_path, ids):
    snapshot_dir = create_snapshot(tmp_path, range(ids))
    stats_df = QUERIES["stay_length_stats"](spark, snapshot_dir)
    assert min(get_id_task_counts(stats_df)) >= ids / TASK_ROWS
    assert_matches_sql(stats_df, statement("stay_length_stats"), snapshot_dir)


def test_hot_key_rows_are_reduced_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "TASK_ROWS", SMALL_ROW_LIMIT)
    path = write_arrivals(tmp_path / "arrivals", [*range(20), *[7] * NUM_IDS])
    arrivals_df = with_lake_names(spark.read.parquet(path))
    latest_df = latest_stored_versions(arrivals_df)
    assert_same_rows(latest_df, latest_versions(arrivals_df))
    assert count_shuffled_rows("cic_id", measure_workload(latest_df)) < SMALL_ROW_LIMIT


def test_airport_traffic_bounds_task_size_when_all_ids_are_duplicated(spark, tmp_path):
    snapshot_dir = create_snapshot(tmp_path, [*range(100)] * 2)
    traffic_df = QUERIES["port_airport_traffic"](spark, snapshot_dir)
    assert min(get_id_task_counts(traffic_df)) >= 200 / TASK_ROWS
    assert_matches_sql(traffic_df, statement("port_airport_traffic"), snapshot_dir)


@pytest.mark.parametrize("ids", [50, 200])
def test_arrival_history_scales_task_count_and_limits_shuffle(spark, tmp_path, ids):
    snapshot_dir = create_snapshot(tmp_path, range(ids))
    history_df = corrections.arrival_versions(Snapshot(spark, snapshot_dir).arrivals)
    assert min(get_id_task_counts(history_df)) >= ids / TASK_ROWS
    assert count_shuffled_rows("airline", measure_workload(history_df)) < ids / 4
    assert_matches_sql(history_df, statement("arrival_versions"), snapshot_dir)


@pytest.mark.parametrize("task_rows", [TASK_ROWS, NUM_IDS])
def test_arrivals_as_of_is_consistent_with_and_without_hot_keys(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(sieve, "TASK_ROWS", task_rows)
    arrival_dates = {
        "20160401": 20545.2,
        "20160501": 20545.7,
        "20160601": 20546,
        "20160701": 20545,
        "x": 1,
    }
    versions = [
        {"dtadfile": date_logged, "arrdate": arrdate}
        for date_logged, arrdate in arrival_dates.items()
    ]
    records = [
        version | {"cicid": n}
        for n in (0.0, -0.0, NAN, -NAN, None, 1.0)
        for version in versions
    ]
    records += [version | {"cicid": 10 + n} for n, version in enumerate(versions)]
    snapshot_dir = made_up.write_snapshot(tmp_path, {"arrivals_raw": records})
    as_of_df = QUERIES["arrivals_as_of"](spark, snapshot_dir)
    assert_same_rows(as_of_df.select("version_no"), [(1,), (2,)] * 3)
    assert_matches_sql(as_of_df, statement("arrivals_as_of"), snapshot_dir)
