"""Synthetic test data. All people, places and numbers are fictional; many values are malformed."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.schemas import (
    CSV_SEPARATORS,
    HEADER_NAMES,
    RAW_ARRIVALS_SCHEMA,
    RAW_NAMES,
)
from landfall.sources.raw import SourcePaths

NAN, INF = float("nan"), float("inf")


def _string_schema(names: Iterable[str]) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in names])


SCHEMAS = {
    "arrivals_raw": to_arrow_schema(RAW_ARRIVALS_SCHEMA),
    "label_lines": pa.schema({"line_no": pa.int64(), "line": pa.string()}),
    "extract_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "sas_files": pa.schema({"file_name": pa.string(), "content": pa.binary()}),
    "demographics_raw": _string_schema(HEADER_NAMES["demographics_raw"]),
    "airports_raw": _string_schema(
        "ident type name elevation_ft continent iso_country gps_code iata_code local_code "
        "coordinates".split()
    ),
    "temperature_raw": _string_schema(
        "obs_date avg_temp avg_temp_uncertainty city country latitude longitude".split()
    ),
}

LABEL_LINES = {
    0: "/* code = label */",
    1: "early = 'BEFORE ANY HEADING'",
    9: "  value country",
    10: "   101 =  'OLD NAME'",
    11: "   102 =  'BORDURIA'",
    12: "\t103\t=\t' Île d''Or '\t",
    13: "   104 =  'BORDURIA'",
    14: "   101 =  'ARCADIA'",
    15: "   0102 =  'A = B' ;",
    16: "   1e2 = 'NOT A NUMBER'",
    297: "   OTHER =  'NOT LISTED' ;",
    298: "   105 = 'PAST THE RANGE'",
    302: "VALUE\t$Port",
    303: "\t'ALP'\t=\t'ALPHAVILLE, AA   '",
    304: "\t'BET'\t=\t'BETATWON,BB'",
    305: "\t'GAM'\t=\t'CANADA VERDE, AA'",
    306: "\t'DEL'\t=\t'CLOSED POST (DEL)'",
    307: "\t'EPS'\t=\t'ALPHAVILLE, NORTH BRIDGE, BB'",
    308: "\t'ZET'\t=\t', '",
    961: "\t'ETA'\t=\t'SZOHOD, BORDURIA' ;",
    963: "value two words",
    964: " /* 1 = 'commented out' */",
    965: "value COUNTRY",
    966: "101 = Again;;",
}


def to_sas_date(iso_date: str) -> float:
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def arrivals(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_dataframe(spark, "arrivals_raw", rows)


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(values))


def write_snapshot(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_file(path: Path, name: str, rows: pa.Table) -> None:
    """Write a raw table in its source CSV format, without using Spark."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=CSV_SEPARATORS[name], lineterminator="\n")
        writer.writerow(
            HEADER_NAMES[name].get(column, column) for column in rows.column_names
        )
        writer.writerows(row.values() for row in rows.to_pylist())


def write_source_files(snapshot: str, folder: Path) -> SourcePaths:
    """Recreate the CSV and label files from a snapshot and return all source paths."""
    for name in CSV_SEPARATORS:
        write_csv_file(
            folder / f"{name}.csv", name, pq.read_table(f"{snapshot}/{name}.parquet")
        )
    lines = dict(
        zip(*pq.read_table(f"{snapshot}/label_lines.parquet").to_pydict().values())
    )
    text = "".join(
        lines.get(line_no, "") + "\n" for line_no in range(max(lines, default=-1) + 1)
    )
    (folder / "labels.txt").write_text(text, encoding="utf-8")
    return SourcePaths(
        arrivals=f"{snapshot}/arrivals_raw.parquet",
        labels=str(folder / "labels.txt"),
        demographics=str(folder / "demographics_raw.csv"),
        airports=str(folder / "airports_raw.csv"),
        temperatures=str(folder / "temperature_raw.csv"),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate low-cardinality tables in which ties, conflicts and invalid values are common."""
    rng = random.Random(seed)
    tables = {
        "arrivals_raw": _generate_arrivals(rng),
        "demographics_raw": [_generate_city_row(rng) for _ in range(60)],
        "airports_raw": [_generate_airport(rng) for _ in range(150)],
        "temperature_raw": _generate_temperatures(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    tables["label_lines"] = [
        {"line_no": no, "line": line} for no, line in LABEL_LINES.items()
    ]
    tables["extract_lines"] = _generate_extract_lines(rng)
    return tables


def _generate_arrival(rng: random.Random) -> dict:
    pick = rng.choice
    day = date(2015, 11, 20) + timedelta(rng.randrange(405))
    sas_days = to_sas_date(day.isoformat())
    logged = (day + timedelta(pick([-1, 0, 0, 7, 8, 30, 31, 90, 91]))).strftime(
        "%Y%m%d"
    )
    expiry = (day + timedelta(pick([0, 3, 30]))).strftime("%m%d%Y")
    countries = [101.0, 101.0, 101.0, 102.0, 103.0, 104.0, 100.0, 105.0, NAN, None]
    return {
        "cicid": pick([None, NAN, 0.5, -3.0, *[4e9 + 2e5 * rng.randrange(400)] * 40]),
        "i94yr": pick([None, NAN, *[float(day.year)] * 12]),
        "i94mon": pick([None, NAN, 0.0, 13.0, *[float(day.month)] * 16]),
        "i94cit": pick(countries),
        "i94res": pick(countries),
        "i94port": pick(
            ["ALP", "ALP", "ALP", "BET", "GAM", "DEL", "ZET", "alp", "XXX", "", None]
        ),
        "arrdate": pick([None, NAN, INF, 1e12, sas_days + 0.9, *[sas_days] * 15]),
        "i94mode": pick([1.0, 1.0, 1.0, 3.0, NAN, None]),
        "i94addr": pick(["AA", "AA", "BB", "aa", "AA\n", "", None]),
        "depdate": (
            pick([None, None, NAN, -0.5, -715509.0, 2936549.5, 2936550.0])
            if rng.random() < 0.4
            else sas_days + pick([-1, 0, 1, 3, 4, 45])
        ),
        "i94bir": pick([-0.5, 0.0, 9.9, 10.0, 79.0, 95.0, 120.0, 120.5, NAN, None]),
        "i94visa": pick([1.0, 2.0, None]),
        "count": pick([1.0, None]),
        "dtadfile": pick(
            [None, "", "20160231", "00000101", f"{logged}\n", "x", *[logged] * 24]
        ),
        "visa_office": pick(["OFF", None]),
        "occup": pick(['COOK, "HEAD"', "é" * 300, "😀", "\uffee", " \t", "", None]),
        "entdepa": pick(["A", None]),
        "entdepd": pick(["D", None]),
        "entdepu": pick(["U", "u", None, None, None]),
        "matflag": pick(["M", None]),
        "biryear": pick([1970.0, None]),
        "dtaddto": pick(
            [None, "OPEN", "02302016", "01010000", f" {expiry}", *[expiry] * 10]
        ),
        "gender": pick(["F", "M", " f\t", "m", "X", "", None]),
        "insnum": pick(
            [None, None, "", " ", pick(["{}", " {}\t", "0{}"]).format(pick(range(90)))]
        ),
        "airline": pick(["Q1", "q1", "Q2", "", None]),
        "admnnum": pick([None, 0.0, -1.0, NAN, INF, *[float(rng.randrange(150))] * 6]),
        "fltno": pick(["123", "00123", " 0123 ", "000", "0 1", "", None]),
        "visatype": pick(["LW", "LW", "LV", "lw", "LW ", " 'LW' ", None]),
    }


def _generate_arrivals(rng: random.Random) -> list[dict]:
    rows = [_generate_arrival(rng) for _ in range(450)]
    # Add near-duplicates that differ in at most two columns to test tie-breaking on every column.
    for row in rng.choices(rows, k=300):
        other = _generate_arrival(rng)
        rows.append(row | {name: other[name] for name in rng.sample(RAW_NAMES[1:], 2)})
    spike_row = {"i94port": "BET", "arrdate": to_sas_date("2016-07-04")}
    return rows + [spike_row | {"cicid": 5e9 + i} for i in range(12)]


def _generate_city_row(rng: random.Random) -> dict:
    pick = rng.choice

    def generate_population() -> str | None:
        return pick(
            [None, "", "n/a", "12,400", "1.5", "-7", f" {rng.randrange(3) * 500}\t"]
        )

    return {
        "city": pick(
            ["Alphaville", "ALPHAVILLE\t", "Betatown", "Betatowne", "Cañada Verde"]
            + ['Old; "Town"\nside', " ", "", None]
        ),
        "state": pick(["Alpha", "NA", None]),
        "state_code": pick(["AA", "AA", "BB", "BB", "aa", "", None]),
        "median_age": pick(["31.5", "40", " 28.25 ", "", None]),
        "male_population": pick([generate_population(), "1200"]),
        "female_population": pick([generate_population(), "0"]),
        "foreign_born": generate_population(),
        "number_of_veterans": pick(["007", "-12", "999999999999999", None]),
        "average_household_size": pick(["2.5", "3.", ".5", "1e1", "NaN", None]),
        "race": pick(["Group A", "Group B", "group a", "", None]),
        "race_count": generate_population(),
    }


def _generate_airport(rng: random.Random) -> dict:
    pick = rng.choice
    longitude, latitude = pick(
        [(-100.0, 40.0), (-100.9, 40.7), (179.98, 10.0), (-180.0, 10.0)]
    )
    nearby_coords = (
        f"{longitude + rng.random() / 50:.5f}, {latitude + rng.random() / 9:.5f}"
    )
    edge_case_coords = [
        "40, -100",
        "1, 2, 3",
        "unsurveyed",
        "",
        None,
        " 0 ,\t90 ",
        "120,89.999",
    ]
    return {
        "ident": pick([None, "", "k1", *[f"K{rng.randrange(110)}"] * 20]),
        "type": pick(
            ["small", "small", "small", "large", "closed", "Closed", "", None]
        ),
        "name": pick(
            ["Alphaville Field", 'Aérodrome "B", north\\', "two\r\nlines", "#1", None]
        ),
        "elevation_ft": pick(["10", " -3 ", "1.5", "", None]),
        "continent": pick(["NA", None]),
        "iso_country": pick(["US", "US", "US", "US", "us", "CA", None]),
        "gps_code": None,
        "iata_code": pick(["ALP", "BET", "XXX", "alp", "", None, None]),
        "local_code": pick(["007", "7", None]),
        "coordinates": pick(edge_case_coords) if rng.random() < 0.25 else nearby_coords,
    }


def _generate_temperatures(rng: random.Random) -> list[dict]:
    sites = [
        ("Alphaville", "United States", "40.10N", "100.10W"),
        (" ALPHAVILLE", "USA ", "40.1N", "100.1W"),
        ("Canada Verde", "US", "41.40N", "101.50W"),
        ("Szohod", "Borduria", "10.00N", "179.90E"),
        ('Port, "Royal"\n', " ARCADIA", "10.30N", "179.95W"),
        (None, "Île d''Or", "89.50N", "10.00E"),
        ("", None, "91.00N", "-3E"),
    ]
    rows = []
    for city, country, latitude, longitude in sites:
        site = {
            "city": city,
            "country": country,
            "latitude": latitude,
            "longitude": longitude,
        }
        for year in range(2009, 2017):
            for month in range(1, 13):
                day = f"{year}-{month:02d}-01"
                avg_temp = (
                    "4.5" if city == "Szohod" else f"{month + rng.gauss(0, 3):.3f}"
                )
                row = site | {
                    "obs_date": day,
                    "avg_temp": avg_temp,
                    "avg_temp_uncertainty": "0.1",
                }
                edge_case_dates = ["2016-02-30", "2016-1-1", f"{day} ", day[:-1] + "9"]
                overrides = [
                    {"avg_temp": rng.choice([None, "", "NA", "1e1", f" {avg_temp}\n"])},
                    {"obs_date": rng.choice(edge_case_dates)},
                    {"avg_temp_uncertainty": None},
                ]
                rows += [row] * (rng.random() < 0.98)
                rows += [row | rng.choice(overrides)] * (rng.random() < 0.15)
    return rows


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    mutations = [
        lambda line: line,
        lambda line: line,
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + rng.choice([",", ',"a,b"', '"tail']),
        lambda line: line.rpartition(",")[0]
        + rng.choice([',"open, quote', ',"a""b"c', ',""']),
        lambda line: line.replace(
            "1.0", rng.choice(['"1.0"', " 1.0 ", " ", '"1,0"', "1."]), 1
        ),
        lambda line: rng.choice(["", " \t"]),
    ]
    rows = []
    for row_index in range(160):
        buffer = io.StringIO()
        values = [
            None if value != value else value
            for value in _generate_arrival(rng).values()
        ]
        csv.writer(buffer, lineterminator="").writerow(
            [rng.choice([row_index, "x"]), *values]
        )
        line = rng.choice(mutations)(buffer.getvalue().replace("\n", " "))
        file_no, line_no = divmod(row_index, 80)
        rows.append(
            {"file_name": f"extract_{file_no}.csv", "line_no": line_no, "line": line}
        )
    return rows
