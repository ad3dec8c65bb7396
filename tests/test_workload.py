"""Tests for job shuffle volume, broadcast columns and task size. All data is synthetic."""

import re
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from landfall.catalog import QUERIES
from landfall.jobs import build, changes, corrections, incremental, monthly, relabel
from landfall.jobs.channels import consolidate_arrivals
from landfall.jobs.landing import LandingTable, logged_days
from landfall.models import destination, stay_length
from landfall.operators import sieve
from landfall.plans import star
from landfall.quality.reconcile import RECONCILED_TABLES, reconcile
from landfall.session import bounded_tasks
from landfall.sources.lake import Lake
from landfall.sources.raw import RawFiles, Snapshot, SourcePaths
from landfall.streaming import departures, registers
from landfall.streaming.feeds import FileStreamSource
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import NAN, columns
from tests.test_scale import get_executed_plan

NUM_IDS = 600
SMALL_ROW_LIMIT = NUM_IDS // 4


@dataclass(frozen=True)
class WorkloadMetrics:
    """A query's shuffles as (columns, row count), its broadcast columns and its input split size."""

    shuffles: list[tuple[list[str], int]]
    broadcast: set[str]
    split_size: str


def iter_plan_nodes(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def measure_workload(df):
    df = df.select("*")
    df.collect()
    workload = WorkloadMetrics(
        [], set(), df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    )
    for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
        column_names = re.findall(r"(\w+)#", node.output().toString())
        if node.nodeName() == "Exchange":
            workload.shuffles.append(
                (column_names, node.metrics().apply("shuffleRecordsWritten").value())
            )
        elif node.nodeName() == "BroadcastExchange":
            workload.broadcast.update(column_names)
    return workload


def count_shuffled_rows(column, *workloads):
    """Return the total number of rows written by shuffles that include the given column."""
    return sum(
        count
        for workload in workloads
        for column_names, count in workload.shuffles
        if column in column_names
    )


@pytest.fixture
def writes(monkeypatch):
    """Capture workload metrics for each DataFrame written to Parquet during a test."""
    workloads = []
    original_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        workloads.append(measure_workload(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return workloads


def write_arrivals(path, ids, **overrides):
    """Write one record per id, plus a later correction for every fiftieth record."""
    defaults = {
        "i94yr": 2016,
        "i94mon": 4,
        "i94port": "AAA",
        "i94mode": 1,
        "i94addr": "NY",
    }
    base_record = defaults | {"depdate": 20600, "dtadfile": "20160430"} | overrides
    records = [base_record | {"cicid": n, "arrdate": 20545 + n % 30} for n in ids]
    records += [record | {"dtadfile": "20160601"} for record in records[::50]]
    pq.write_table(made_up.table("arrivals_raw", records), path)
    return str(path)


def run_streaming_job(spark, base_dir, job):
    """Run a job on a batch of open stays and a batch with their departures."""
    (base_dir / "inbox").mkdir()
    write_arrivals(base_dir / "inbox" / "open", range(NUM_IDS), depdate=None)
    write_arrivals(base_dir / "inbox" / "closed", range(NUM_IDS))
    job(
        FileStreamSource(spark, str(base_dir / "inbox"), 1).arrivals(),
        str(base_dir / "root"),
    ).awaitTermination()
    return str(base_dir / "root")


@pytest.mark.parametrize("block_bits", [1, sieve.BLOCK_BITS])
def test_split_by_keys_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(sieve, "BLOCK_BITS", block_bits)
    df = columns(spark, key=[None, NAN, -0.0, 1.0, 1.0, -1.0, -1.0], n=list(range(7)))
    keys_df = columns(spark, key=[None, None, -NAN, *map(float, range(2000))])
    matched_df, unmatched_df = sieve.split_by_keys(df, keys_df)
    assert_same_rows(matched_df.select("n"), [(n,) for n in range(5)])
    assert_same_rows(unmatched_df, [(-1.0, 5), (-1.0, 6)])


def test_match_departures_does_not_broadcast_ids(spark, tmp_path, writes):
    root = run_streaming_job(spark, tmp_path, departures.match_departures)
    assert (
        departures.read_matches(spark, root).select("cic_id").distinct().count()
        == NUM_IDS
    )
    assert not any(workload.broadcast & {"cic_id", "_right_0"} for workload in writes)


def test_streaming_fact_merge_and_read_do_not_broadcast_ids(spark, tmp_path, writes):
    fact_df = registers.read_fact(
        spark, run_streaming_job(spark, tmp_path, registers.ingest_fact)
    )
    assert (
        fact_df.filter("departure_date IS NOT NULL").count()
        == fact_df.count()
        == NUM_IDS
    )
    assert all(
        workload.broadcast <= {"_block", *sieve.BLOOM_WORD_MASKS}
        for workload in [*writes, measure_workload(fact_df)]
    )


def test_track_open_stays_limits_split_size_and_does_not_broadcast_ids(
    spark, tmp_path, writes
):
    root = run_streaming_job(spark, tmp_path, registers.track_open_stays)
    assert registers.read_open_stays(spark, root).isEmpty()
    assert all(
        workload.broadcast <= {"_block", *sieve.BLOOM_WORD_MASKS} for workload in writes
    )
    assert {workload.split_size for workload in writes} == {"16m"}


@pytest.fixture
def sources(spark, awkward, tmp_path):
    sources = Snapshot(spark, awkward)
    sources.arrivals = spark.read.parquet(
        write_arrivals(tmp_path / "arrivals", range(NUM_IDS))
    )
    return sources


@pytest.fixture
def lake(spark, tmp_path):
    paths = SourcePaths(arrivals=write_arrivals(tmp_path / "history", range(NUM_IDS)))
    return build.build_temp_lake(
        RawFiles(spark, paths), *build.ARRIVAL_TABLES, partitioned=True
    )


@pytest.mark.parametrize(
    "builder", [getattr(star, table) for table in build.ARRIVAL_TABLES]
)
def test_shuffling_only_duplicates_builds_same_table(spark, awkward, sources, builder):
    arrivals_df = Snapshot(spark, awkward).arrivals.union(sources.arrivals)
    assert_same_rows(builder(arrivals_df, stored=True), builder(arrivals_df))


def test_append_and_growth_report_do_not_shuffle_unaffected_rows(
    lake, tmp_path, writes, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    growth_df = monthly.extend_lake(
        lake, write_arrivals(tmp_path / "may", [0, NUM_IDS]), "may"
    )
    assert_same_rows(growth_df.select("row_count", "new_rows"), [(NUM_IDS + 1, 1)] * 3)
    assert (
        count_shuffled_rows("occupation", *writes, measure_workload(growth_df))
        < SMALL_ROW_LIMIT
    )


def test_merge_and_read_shuffle_only_corrected_arrivals(
    sources, tmp_path, writes, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    root = str(tmp_path / "current")
    corrections.merge_delivery(sources.arrivals, root, "all")
    corrections.merge_delivery(sources.arrivals.filter("cicid % 99 = 0"), root, "some")
    current_df = corrections.read_current_arrivals(sources.spark, root)
    assert current_df.count() == NUM_IDS
    assert (
        count_shuffled_rows("occupation", *writes, measure_workload(current_df))
        < SMALL_ROW_LIMIT
    )


def test_rollback_shuffles_only_affected_travellers(lake, tmp_path, writes, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly.extend_lake(lake, write_arrivals(tmp_path / "may", [0, NUM_IDS]), "may")
    writes.clear()
    assert_same_rows(monthly.roll_back_delivery(lake, "may"), [(float(NUM_IDS),)])
    assert count_shuffled_rows("occupation", *writes) < SMALL_ROW_LIMIT


def test_relabel_compares_versions_only_for_duplicate_ids(sources, tmp_path, request):
    lake = build.build_temp_lake(sources, *build.TABLE_BUILDERS)
    writes = request.getfixturevalue("writes")
    totals_df = relabel.relabel_lake(sources, lake, str(tmp_path / "out"))
    assert_same_rows(
        totals_df.filter("output_name = 'residence'").select("total"), [(NUM_IDS,)]
    )
    assert count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT


def test_reconcile_compares_records_only_for_duplicate_ids(sources, request):
    lake = build.build_temp_lake(sources, *RECONCILED_TABLES)
    writes = request.getfixturevalue("writes")
    assert all(row.balanced for row in reconcile(sources, lake).collect())
    assert count_shuffled_rows("occupation", *writes) < SMALL_ROW_LIMIT


def test_bounded_tasks_scales_shuffle_partitions_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    df = spark.range(0, 100, 1, 30)
    with bounded_tasks(spark, df):
        assert re.search(
            r"hashpartitioning\(id#\w+, 30\)", get_executed_plan(df.repartition("id"))
        )
    assert spark.conf.getAll == original_conf


def test_arrivals_load_and_key_check_limit_split_size(sources, writes):
    build.load_immigration(sources, Lake.temporary(sources.spark))
    assert {
        workload.split_size
        for workload in writes
        if count_shuffled_rows("cic_id", workload)
    } == {"16m"}
    assert writes[-1].split_size == "16m"


def test_diff_compares_columns_only_for_changed_ids(lake, sources, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources.arrivals = sources.arrivals.filter("cicid > 0")
    new_lake = build.build_temp_lake(sources, *build.ARRIVAL_TABLES)
    diff_df = changes.diff_lakes(lake, new_lake, str(tmp_path / "changes"))
    assert_same_rows(diff_df.select("cic_id", "change"), [(0.0, "delete")] * 3)
    assert (
        count_shuffled_rows("occupation", measure_workload(diff_df)) < SMALL_ROW_LIMIT
    )


def test_destination_model_limits_shuffle_and_split_size(sources, writes):
    destination.predict_destinations(sources.arrivals)
    assert (
        count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
        and writes[0].split_size == "16m"
    )


def test_stay_length_model_limits_shuffle_and_split_size(sources, writes):
    stay_length.predict_stay_lengths(sources.arrivals)
    assert (
        count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
        and writes[0].split_size == "16m"
    )


def test_consolidation_shuffles_full_fact_rows_only_to_partition_by_month(
    sources, writes
):
    files_df, lines_df = (
        made_up.create_dataframe(sources.spark, n, [])
        for n in ("sas_files", "extract_lines")
    )
    lake = Lake.temporary(sources.spark)
    result = consolidate_arrivals(
        sources.arrivals, files_df, lines_df, sources.label_lines, lake
    )
    assert_same_rows(
        result.arrivals_by_country, [(2016.0, 4.0, None, NUM_IDS, NUM_IDS, 0, 0)]
    )
    assert (
        count_shuffled_rows("visatype", *writes) < NUM_IDS + SMALL_ROW_LIMIT
        and writes[-1].split_size == "16m"
    )


def test_monthly_loads_limit_shuffle_and_split_size(sources, tmp_path, writes):
    incremental.load_fact_by_month(sources.arrivals, str(tmp_path / "fact"))
    incremental.reload_month(sources.arrivals, str(tmp_path / "fact"), 2016, 4)
    assert count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
    assert {workload.split_size for workload in writes} == {"16m"}


def test_backfill_shuffles_full_records_only_to_partition_by_day(
    sources, tmp_path, writes
):
    table = LandingTable(sources.spark, str(tmp_path / "landing"))
    table.load_days(sources.arrivals, logged_days(sources.arrivals))
    assert table.read().count() == sources.arrivals.count()
    assert count_shuffled_rows("occup", *writes) < NUM_IDS + SMALL_ROW_LIMIT


def test_unique_key_check_limits_split_size(spark, awkward, writes):
    report_df = QUERIES["check_unique_key"](spark, awkward)
    key_workloads = [
        workload
        for workload in [*writes, measure_workload(report_df)]
        if count_shuffled_rows("is_null", workload)
    ]
    assert [workload.split_size for workload in key_workloads] == ["16m"]


def test_write_history_limits_shuffle_and_split_size(sources, tmp_path, writes):
    assert (
        corrections.write_history(sources.arrivals, str(tmp_path / "versions")).count()
        == NUM_IDS
    )
    assert (
        count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
        and writes[0].split_size == "16m"
    )


@pytest.fixture
def snapshot(tmp_path):
    snapshot_dir = made_up.write_snapshot(tmp_path, made_up.generate_edge_case_tables())
    write_arrivals(f"{snapshot_dir}/arrivals_raw.parquet", range(NUM_IDS))
    return snapshot_dir


def test_arrivals_as_of_limits_shuffle_and_split_size(spark, snapshot, writes):
    assert QUERIES["arrivals_as_of"](spark, snapshot).count() == NUM_IDS
    assert (
        count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
        and writes[0].split_size == "16m"
    )


def test_stay_length_stats_sorts_only_records_with_duplicate_ids(spark, snapshot):
    stats_df = QUERIES["stay_length_stats"](spark, snapshot)
    assert_same_rows(stats_df.select("arrivals"), [(NUM_IDS,)])
    assert (
        count_shuffled_rows("date_logged", measure_workload(stats_df)) < SMALL_ROW_LIMIT
    )


def test_airport_traffic_sorts_only_records_with_duplicate_ids(spark, snapshot):
    traffic_df = QUERIES["port_airport_traffic"](spark, snapshot)
    assert_same_rows(traffic_df.select("arrivals"), [(NUM_IDS,)])
    assert (
        count_shuffled_rows("date_logged", measure_workload(traffic_df))
        < SMALL_ROW_LIMIT
    )


def test_arrivals_cube_limits_shuffle_and_split_size(spark, snapshot, writes):
    assert_same_rows(
        QUERIES["arrivals_cube"](spark, snapshot).select("arrivals"), [(NUM_IDS,)] * 16
    )
    assert (
        count_shuffled_rows("date_logged", *writes) < SMALL_ROW_LIMIT
        and writes[0].split_size == "16m"
    )


def test_foreign_key_check_limits_split_size(spark, awkward, writes):
    report_df = QUERIES["check_foreign_keys"](spark, awkward)
    key_workloads = [
        workload
        for workload in [*writes, measure_workload(report_df)]
        if count_shuffled_rows("is_null", workload)
    ]
    assert [workload.split_size for workload in key_workloads] == ["16m"]
