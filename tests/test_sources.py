"""Tests for readers and writers, using synthetic files, some of them deliberately corrupted."""

import io
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from landfall.plans.star import dim_countries
from landfall.schemas import RAW_NAMES
from landfall.sources import sas
from landfall.sources.delimited import infer_types, parse_csv, read_csv, write_csv
from landfall.sources.extracts import (
    select_valid_records,
    parse_extract_lines,
    write_extract,
)
from landfall.sources.labels import (
    parse_label_lists,
    read_label_file,
    report_malformed_lines,
    with_ranges,
)
from landfall.sources.lines import read_lines
from landfall.sources.raw import (
    RawFiles,
    FileOptions,
    Snapshot,
    SourcePaths,
    register_typed_source,
)
from landfall.sources.scratch import materialize, create_scratch_folder, workspace
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import NAN, columns


@pytest.mark.parametrize("extra", ["plain", "two\r\nlines\n"])
def test_csv_round_trip_preserves_text(spark, tmp_path, extra):
    values = ["NA", "007", " pad ", '"', 'a "b"; c', "\\", "#x", "é", extra, None]
    df = columns(spark, **{"State Code": values, "a.b": values[::-1]})
    write_csv(df, str(tmp_path / "out"), ";")
    stored_df = read_csv(spark, str(tmp_path / "out"), ";", multiline=extra != "plain")
    assert stored_df.columns == df.columns
    assert_same_rows(stored_df, df)


def test_large_csv_is_split_unless_multiline(spark, configure, tmp_path, caplog):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    cases = ('"a, b"', "a, b", False), ('5"', '5"', False), ('"a\nb"', "a\nb", True)
    for i, (field, value, multiline) in enumerate(cases):
        (tmp_path / f"{i}.csv").write_text("x,y\n" + f'{field},""\n' * 500)
        df = read_csv(spark, str(tmp_path / f"{i}.csv"), multiline=multiline)
        assert df.collect() == [(value, None)] * 500
        assert (len(df.inputFiles()) == 1) == multiline
    assert "malformed" not in caplog.text


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path, caplog):
    lines = [f"{i},a,b" for i in range(1000)]
    lines[10] = '10,"a,b'
    (tmp_path / "in.csv").write_text("\n".join(["x,y,z", *lines]))
    parsed = parse_csv(spark, str(tmp_path / "in.csv"))
    assert sorted(int(row.x) for row in parsed.rows.collect()) == list(range(1000))
    assert parsed.malformed.collect() == [(lines[10],)]
    assert "1 malformed CSV records" in caplog.text


@pytest.mark.parametrize("multiline", [False, True])
def test_reports_records_with_wrong_field_count(spark, tmp_path, multiline):
    (tmp_path / "in.csv").write_text('x,y\n1,2\n3\n4,5,6\n7,"open\n8,9')
    malformed_df = parse_csv(
        spark, str(tmp_path / "in.csv"), multiline=multiline
    ).malformed
    unclosed_quote_records = ["open\n8,9"] * multiline
    assert sorted(row.record.strip() for row in malformed_df.collect()) == [
        "3",
        "4,5,6",
        *unclosed_quote_records,
    ]
    with pytest.raises(ValueError, match="malformed CSV records"):
        parse_csv(spark, str(tmp_path / "in.csv"), multiline=multiline, strict=True)


def test_raw_files_and_snapshot_return_same_data(spark, awkward, tmp_path):
    paths = made_up.write_source_files(awkward, tmp_path)
    raw_files = RawFiles(spark, paths, FileOptions(multiline=True))
    snapshot = Snapshot(spark, awkward)
    for source in "demographics", "airports", "temperatures":
        assert getattr(raw_files, source).dtypes == getattr(snapshot, source).dtypes
        assert_same_rows(getattr(raw_files, source), getattr(snapshot, source))
    assert_same_rows(
        raw_files.label_lines.where("line <> ''"), with_ranges(snapshot.label_lines)
    )


def test_single_nonconforming_value_widens_inferred_type(spark):
    inferred = infer_types(
        columns(
            spark,
            whole=["007", " -2\t", None],
            decimal=["1", "2.5", "3"],
            code=["1", "2", "1e5"],
            day=["2016-01-01", "NA", None],
        ).selectExpr("*", "CAST(NULL AS STRING) AS unused")
    )
    assert_same_rows(
        inferred.columns,
        [
            ("whole", "bigint", 2, -2.0, 7.0),
            ("decimal", "double", 3, 1.0, 3.0),
            ("code", "string", 3, None, None),
            ("day", "string", 2, None, None),
            ("unused", "string", 0, None, None),
        ],
    )
    assert (-2, 2.5, "2", "NA", None) in inferred.rows.collect()


def test_typed_source_is_queryable_with_sql(spark, tmp_path):
    (tmp_path / "cities.csv").write_text("City;Median Age\nA;9\nB;10.5\n")
    register_typed_source(spark, "demographics_raw", str(tmp_path / "cities.csv"))
    assert spark.sql("SELECT max(median_age) FROM demographics_raw_typed").first() == (
        10.5,
    )


def test_numbers_label_lines_and_reports_malformed_lines(spark, tmp_path, caplog):
    path = tmp_path / "labels.txt"
    path.write_bytes(
        "\ufeff1 = 'X'\r\n1 = 'Z'\r\n\r\n2 = 'A = B' ;\nstray\n3 = 'C'\n".encode()
    )
    lines_df = read_label_file(spark, str(path))
    assert lines_df.count() == 6
    assert_same_rows(
        dim_countries(lines_df, range(5)).drop("id"), [("1", "Z"), ("2", "A = B")]
    )

    assert report_malformed_lines(with_ranges(lines_df, range(2)), strict=True) == []
    assert report_malformed_lines(with_ranges(lines_df, range(3), range(4, 6))) == [
        2,
        4,
    ]
    assert "without '=': 2, 4" in caplog.text
    with pytest.raises(ValueError, match="without '=': 4"):
        report_malformed_lines(with_ranges(lines_df, range(3, 6)), strict=True)


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_by_file = {
        name: [f"{name} {line_no}" * (line_no % 3) for line_no in range(line_count)]
        for name, line_count in (("long", 900), ("short", 5), ("other", 20))
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(line + "\r\n" for line in lines))
    numbered_lines = read_lines(spark, str(tmp_path)).where("line <> ''").collect()
    assert_same_rows(
        [(Path(path).name, line_no, line) for path, line_no, line in numbered_lines],
        [
            (name, line_no, line)
            for name in lines_by_file
            for line_no, line in enumerate(lines_by_file[name])
            if line
        ],
    )


def test_label_headings_propagate_across_pages(spark, small):
    lines_df = Snapshot(spark, small).label_lines
    assert_same_rows(
        parse_label_lists(lines_df, lines_per_page=7), parse_label_lists(lines_df)
    )


def test_extract_round_trip_preserves_records(spark, tmp_path):
    rows = [
        {
            "cicid": 4000000001.0,
            "arrdate": 20566.9,
            "i94bir": -0.0001,
            "admnnum": 44000000000.0,
        },
        {"occup": ' COOK, "HEAD" ', "fltno": "007", "visatype": '"'},
    ]
    path = str(tmp_path / "extract")
    write_extract(made_up.arrivals(spark, rows[0] | {"depdate": NAN}, rows[1]), path)
    lines_df = read_lines(spark, path)
    assert lines_df.where("line_no = 0").first().line.split(",") == ["", *RAW_NAMES]
    assert_same_rows(
        select_valid_records(lines_df).select(*RAW_NAMES),
        made_up.arrivals(spark, *rows),
    )


def test_long_quoted_field_is_not_truncated(spark):
    line = "," * 28 + '"' + 'a,""' * 100_000
    parsed_df = parse_extract_lines(
        columns(spark, file_name=["f"], line_no=[1], line=[line])
    )
    assert parsed_df.select("reason", "visatype").first() == (None, 'a,"' * 100_000)


@pytest.fixture(scope="module")
def sas_content(small):
    return pq.read_table(f"{small}/sas_files.parquet")["content"][0].as_py()


def read_records_with_pandas(file_name, content):
    pandas_df = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="utf-8")
    pandas_df = pandas_df.astype(object).where(pandas_df.notna(), None)
    return [(file_name, *record) for record in pandas_df.itertuples(index=False)]


def test_sas_decoding_matches_pandas(spark, medium, tmp_path):
    files_df = Snapshot(spark, medium).table("sas_files")
    expected, corrupt_files = [], set()
    for name, content in files_df.collect():
        try:
            expected += read_records_with_pandas(name, content)
        except ValueError:
            corrupt_files.add(name)
    sas.stage_files(files_df, str(tmp_path / "staged"))
    staged = sas.stage_files(files_df, str(tmp_path / "staged"))
    assert_same_rows(staged.accepted, expected)
    assert {row.file_name for row in staged.rejected.collect()} == corrupt_files


def test_corrupt_sas_files_are_rejected_without_failing_the_load(
    spark, sas_content, tmp_path
):
    corrupt_files = {
        "empty + 100%": b"",
        "not sas + 100%": b"made-up text",
        "cut_in_header": sas_content[:300],
        "cut_in_page": sas_content[:-1],
        "page_short": sas_content[:-8192],
        "not_utf8": sas_content.replace(b"ROAD", b"RO\xff\xfe"),
        "other_column": sas_content.replace(b"visatype", b"visakind"),
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in (corrupt_files | {"intact": sas_content}).items():
        (input_dir / name).write_bytes(content)
    staging_path = str(tmp_path / "staged")
    staged = sas.stage_files(sas.read_sas_files(spark, str(input_dir)), staging_path)

    expected = read_records_with_pandas("intact", sas_content)
    assert_same_rows(staged.accepted, expected)
    errors_by_file = dict(staged.rejected.collect())
    assert staged.rejected.count() == len(corrupt_files)
    assert errors_by_file.keys() == corrupt_files.keys()
    assert "visatype" in errors_by_file["other_column"]
    arrivals_df = RawFiles(spark, SourcePaths(arrivals=staging_path)).arrivals
    assert_same_rows(arrivals_df, [record[1:] for record in expected])


def test_sas_decoding_is_independent_of_chunk_size(sas_content, monkeypatch):
    expected = sas.decode_file(sas_content, made_up.SCHEMAS["arrivals_raw"])
    monkeypatch.setattr(sas, "RECORDS_PER_CHUNK", 7)
    assert sas.decode_file(sas_content, made_up.SCHEMAS["arrivals_raw"]).equals(
        expected
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    )
    assert (
        Path(checkpoint_dir.removeprefix("file:"))
        in Path(file_uri.removeprefix("file://")).parents
    )


def test_workspace_deletes_only_its_own_tables_on_exit(spark):
    with workspace(spark) as store:
        intermediate_df = store(spark.range(3).coalesce(1))
        (file_uri,), result_df = intermediate_df.inputFiles(), materialize(
            intermediate_df
        )
    assert (
        not Path(file_uri.removeprefix("file://")).exists() and result_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
