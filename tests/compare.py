"""Helpers for comparing results as multisets of rows, against each other or against DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.duckdb_sql import statement

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_query(data_dir: str, query: str, *cte_names: str) -> list[tuple]:
    """Run a SQL query in DuckDB with the named library statements available as CTEs."""
    ctes = ", ".join(f"{name} AS ({statement(name)})" for name in cte_names)
    return (
        connect(data_dir).sql(f"WITH {ctes} {query}" if cte_names else query).fetchall()
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result for ``sql``."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"{actual_row} where {expected_row} was expected ({len(actual)}/{len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples, handling nulls, NaN and rounding error."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    """Compare fractional parts last so rounding error cannot reorder rows that differ elsewhere."""
    exact_keys, fractional_keys = [], []
    for value in row:
        if isinstance(value, float) and math.isfinite(value):
            exact_keys.append((0, math.floor(value + 1e-7 * math.pi)))
            fractional_keys.append((0, round(value + 1e-7 * math.pi, 5)))
        else:
            exact_keys.append(
                (2, 0) if value is None else (1, 0) if value != value else (0, value)
            )
    return exact_keys + fractional_keys


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-8)
    return got == wanted


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each file under a directory to its mtime, for checking that none was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
