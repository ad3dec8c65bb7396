"""End-to-end CLI tests, from source files to reports."""

from dataclasses import asdict
from pathlib import Path

import pytest

from landfall.cli import COMMANDS, main
from landfall.duckdb_sql import statement
from landfall.jobs.publish import PARTITION_COLUMNS
from landfall.sources.lake import Lake
from landfall.streaming.dashboards import read_country_counts
from tests import made_up
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark):
    def run_command(name, /, **options):
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        # Some values in the synthetic CSV files contain embedded newlines.
        return main(
            [name, *flags, *["--multiline"] * ("multiline" in COMMANDS[name][2])], spark
        )

    return run_command


@pytest.fixture
def sources(awkward, tmp_path):
    return asdict(made_up.write_source_files(awkward, tmp_path))


@pytest.mark.parametrize("name", COMMANDS)
def test_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_build_audit_and_query_lake(run, sources, tmp_path, capsys):
    lake = tmp_path / "lake"
    assert run("audit", lake=lake) == 1
    assert run("build", lake=lake, **sources) == 0
    assert "number_of_arrivals" in capsys.readouterr().out
    assert (
        run("load", part="cities", lake=lake, demographics=sources["demographics"]) == 1
    )
    assert run("append", lake=lake, arrivals=sources["arrivals"], delivery="again") == 0
    assert run("audit", lake=lake) == 0
    assert run("sql", lake=lake, statement="SELECT country FROM dim_countries") == 0
    assert "BORDURIA" in capsys.readouterr().out


def test_label_ranges_are_configurable(spark, run, sources, tmp_path):
    ranges = {"country_lines": "298:299", "port_lines": "303:305"}
    assert run("load", part="immigration", lake=tmp_path, **ranges, **sources) == 0
    for table, codes in ("dim_countries", {"105"}), ("dim_cities", {"ALP", "BET"}):
        assert {
            row.code for row in Lake(spark, tmp_path).read(table).collect()
        } == codes


def test_commands_respect_shifted_label_ranges(spark, run, sources, awkward, tmp_path):
    labels_path = Path(sources["labels"])
    labels_path.write_bytes(b"\n" * 300 + labels_path.read_bytes())
    ranges = {"country_lines": "310:598", "port_lines": "603:1262"}
    snapshot, published, staged = (
        str(tmp_path / name) for name in ("snapshot", "wide", "staged")
    )

    assert run("snapshot", output=snapshot, **ranges, **sources) == 0
    for name in "port_city_match", "arrivals_growth":
        assert run("query", name=name, snapshot=snapshot, output=tmp_path / name) == 0
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), statement(name), awkward
        )

    assert run("publish", output=published, **ranges, **sources) == 0
    enriched_df = spark.read.parquet(published).drop(*PARTITION_COLUMNS)
    assert_matches_sql(enriched_df, statement("publish_arrivals_enriched"), awkward)

    inputs = {name: sources[name] for name in ("arrivals", "labels")}
    assert run("quarantine", output=staged, **ranges, **inputs) == 0
    rejected_df = spark.read.parquet(staged).filter("status = 'rejected'")
    reasons_df = rejected_df.selectExpr(
        "cicid AS cic_id", "dtadfile AS date_logged", "reasons"
    )
    assert_matches_sql(reasons_df, statement("quarantine_arrivals"), awkward)


@pytest.mark.parametrize(
    "name, options",
    [
        ("load-daily", {"last_day": "2015-11-25"}),
        ("reload-day", {"day": "2016-07-04"}),
        ("load-months", {}),
        ("reload-month", {"year": 2016, "month": 4}),
        ("merge", {"delivery": "a"}),
        ("refresh-dashboard", {"delivery": "a"}),
        ("sample", {"rate": 0.5}),
    ],
)
def test_arrival_jobs_write_output(run, sources, tmp_path, name, options):
    assert (
        run(name, arrivals=sources["arrivals"], output=tmp_path / "out", **options) == 0
    )
    assert any((tmp_path / "out").rglob("part-*"))
    assert run("compact", output=tmp_path / "out") == int("delivery" not in options)


def test_stream_stops_after_processing_available_files(
    spark, run, sources, awkward, tmp_path
):
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "root")
    spark.read.parquet(sources["arrivals"]).write.parquet(inbox)
    assert (
        run(
            "stream",
            job="countries",
            files=inbox,
            labels=sources["labels"],
            output=root,
        )
        == 0
    )
    assert_matches_sql(
        read_country_counts(spark, root), statement("country_counts"), awkward
    )
