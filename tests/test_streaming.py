"""Streaming results match batch results across micro-batches, restarts and batch replay."""

from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from landfall.duckdb_sql import statement
from landfall.reports.climate import temperature_coverage
from landfall.schemas import TEMPERATURE_FILE_SCHEMA
from landfall.sources import sas
from landfall.sources.raw import Snapshot
from landfall.streaming import dashboards, dedup, deliveries, departures, registers
from landfall.streaming.feeds import (
    CHECKPOINT_FOLDER,
    ROCKSDB_STATE_CONF,
    FileStreamSource,
)
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")


def simulate_crash_before_commit(root):
    """Delete the latest checkpoint commit so that a restart replays the already written batch."""
    commits_dir = Path(root, CHECKPOINT_FOLDER, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def run_stream_with_replay(rows, write_file, feed, root, start_query):
    """Ingest a third of the rows, simulate a crash, then ingest the rest in two more batches."""
    for part in range(3):
        write_file(rows[part::3], Path(feed.folder, f"part-{part}"))
        if part == 0:
            start_query().awaitTermination()
            simulate_crash_before_commit(root)
    query = start_query()
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]


@pytest.mark.parametrize(
    "job, read, expected",
    [
        (registers.ingest_fact, registers.read_fact, "fact_immigration"),
        (registers.track_open_stays, registers.read_open_stays, "open_stays"),
        (dashboards.monitor_ports, dashboards.read_port_windows, "port_windows"),
        (dashboards.count_by_country, dashboards.read_country_counts, "country_counts"),
        (departures.match_departures, departures.read_matches, "departure_matches"),
    ],
)
def test_arrival_streams_match_batch_results(
    spark, awkward, feed, root, job, read, expected
):
    static_dfs = (
        [Snapshot(spark, awkward).label_lines]
        if job is dashboards.count_by_country
        else []
    )
    rows = pq.read_table(f"{awkward}/arrivals_raw.parquet")
    run_stream_with_replay(
        rows,
        pq.write_table,
        feed,
        root,
        lambda: job(feed.arrivals(), *static_dfs, root),
    )
    assert_matches_sql(read(spark, root), statement(expected), awkward)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_temperature_stream_deduplicates_rows(spark, awkward, feed, root):
    feed = replace(feed, multiline=True)
    run_stream_with_replay(
        pq.read_table(f"{awkward}/temperature_raw.parquet"),
        lambda rows, path: made_up.write_csv_file(path, "temperature_raw", rows),
        feed,
        root,
        lambda: dedup.store_temperatures(feed.temperatures(), root),
    )
    stored_df = dedup.read_temperatures(spark, root)
    assert_matches_sql(stored_df, statement("distinct_temperatures"), awkward)
    assert_matches_sql(
        temperature_coverage(stored_df), statement("temperature_coverage"), awkward
    )


def test_unclosed_quote_is_reported_as_one_malformed_record(spark, feed, root, caplog):
    # Synthetic readings with one deliberately corrupted line.
    lines = [f"2016-01-01,{temperature},0.1,A,B,1N,1E" for temperature in range(1000)]
    lines[10] = lines[10].replace("A", '"A')
    Path(feed.folder, "in.csv").write_text(
        "\n".join([",".join(TEMPERATURE_FILE_SCHEMA.names), *lines])
    )
    dedup.store_temperatures(feed.temperatures(), root).awaitTermination()
    assert dedup.read_temperatures(spark, root).count() == 1000
    assert "1 malformed CSV records" in caplog.text


@pytest.mark.parametrize(
    "job",
    [registers.ingest_fact, registers.track_open_stays, departures.match_departures],
)
def test_daily_batch_has_bounded_write_amplification(spark, small, feed, root, job):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(root).rglob("part-*.parquet")
        )

    records = pq.read_table(f"{small}/arrivals_raw.parquet")
    is_target_day = pc.field("dtadfile").isin(["20160815"])
    for file_name, predicate in ("history", ~is_target_day), ("day", is_target_day):
        count_before = count_stored_rows()
        pq.write_table(records.filter(predicate), Path(feed.folder, file_name))
        job(feed.arrivals(), root).awaitTermination()
    assert (
        0
        < count_stored_rows() - count_before
        <= 2 * len(records.filter(is_target_day))
        < count_before / 20
    )


def test_open_stays_reflect_latest_record_after_each_batch(spark, feed, root, tmp_path):
    steps = [("20160402", None, 1), ("20160403", 20550.0, 0), ("20160401", None, 0)]
    steps += [("20160404", None, 1)]
    query = registers.track_open_stays(feed.arrivals(), root, every="100 milliseconds")
    try:
        for date_logged, departure_date, expected_count in steps:
            row = {
                "cicid": 1.0,
                "arrdate": 20545.0,
                "depdate": departure_date,
                "dtadfile": date_logged,
            }
            pq.write_table(made_up.table("arrivals_raw", [row]), tmp_path / date_logged)
            (tmp_path / date_logged).rename(Path(feed.folder, date_logged))
            query.processAllAvailable()
            assert registers.read_open_stays(spark, root).count() == expected_count
    finally:
        query.stop()


def test_deduplication_normalizes_signed_zero_and_nan(spark, awkward, feed, root):
    for file_name, ids in ("first", [0.0, made_up.NAN]), (
        "second",
        [-0.0, -made_up.NAN],
    ):
        rows = made_up.table("arrivals_raw", [{"cicid": cicid} for cicid in ids])
        pq.write_table(rows, Path(feed.folder, file_name))
    label_lines = Snapshot(spark, awkward).label_lines
    dashboards.count_by_country(feed.arrivals(), label_lines, root).awaitTermination()
    assert dashboards.read_country_counts(spark, root).collect() == [
        (None, None, None, 2)
    ]


def test_staging_deduplicates_sas_files_by_content(spark, small, feed, root):
    first, second = pq.read_table(f"{small}/sas_files.parquet")["content"].to_pylist()[
        :2
    ]
    batches = [
        {"m": first, "n": first, "cut": first[:-1]},
        {"no bytes": b""},
        {"a b": first, "cut again": first[:-1], "z": second, "none either": b""},
    ]
    for batch in batches:
        for file_name, content in batch.items():
            Path(feed.folder, file_name).write_bytes(content)
        deliveries.stage_deliveries(
            FileStreamSource(spark, feed.folder), root
        ).awaitTermination()
        simulate_crash_before_commit(root)

    def count_rows_and_ids(content):
        ids = sas.decode_file(content, made_up.SCHEMAS["arrivals_raw"])["cicid"]
        return len(ids), len(ids.drop_null().unique())

    assert_same_rows(
        deliveries.read_ledger(spark, root),
        [
            ("a b", 3, len(first), "loaded", *count_rows_and_ids(first)),
            ("z", 1, len(second), "loaded", *count_rows_and_ids(second)),
            ("cut", 2, len(first) - 1, "unreadable", 0, 0),
            ("no bytes", 2, 0, "unreadable", 0, 0),
        ],
    )
    assert (
        deliveries.read_records(spark, root).count()
        == count_rows_and_ids(first)[0] + count_rows_and_ids(second)[0]
    )
