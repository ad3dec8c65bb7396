"""Analysts' CSV extracts: a header, then a row index and the 28 arrival columns on each line.

Lines are parsed here because Spark's CSV reader silently pads short lines and truncates long
ones, and accepts numbers such as ``1e5`` that are invalid in an extract.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField

from landfall.functions.text import NUMBER_PATTERN, trim_whitespace
from landfall.operators.columns import (
    evaluate_once,
    drop_leading_column,
    rename_positional,
)
from landfall.operators.rows import ensure_min_partitions
from landfall.schemas import DOUBLE, RAW_ARRIVALS_SCHEMA, RAW_NAMES, STRING
from landfall.sources.delimited import write_csv

LINE_FIELDS = (StructField("row_index", STRING), *RAW_ARRIVALS_SCHEMA)
FIELD_COUNT = len(LINE_FIELDS)
ERROR_COLUMNS = ("line", "reason", "bad_column")

# Quoting can only begin at the start of a field; an unclosed quote runs to the end of the line.
_QUOTED_PART = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf',((?:"{_QUOTED_PART}"?+)?+[^,]*+)'
QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_PART})"?+(.*)\z'


def parse_extract_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate ``(file_name, line_no, line)`` rows, skipping headers.

    A valid line yields its ``row_index`` and the typed arrival columns. An invalid one keeps its
    raw ``line`` and gets a ``reason``, plus ``bad_column`` if a number is malformed.
    """
    reason = (
        when(trim_whitespace("line") == "", "blank")
        .when(size("fields") < FIELD_COUNT, "too_few_fields")
        .when(size("fields") > FIELD_COUNT, "too_many_fields")
        .when(isnotnull("bad_column"), "bad_number")
    )
    values = expr(
        "if(reason IS NULL, transform(fields, f -> if(f = '', NULL, f)), NULL)"
    )
    cast_exprs = [
        f"CAST(get(values, {position}) AS {field.dataType.simpleString()}) AS {field.name}"
        for position, field in enumerate(LINE_FIELDS)
    ]
    return (
        ensure_min_partitions(lines_df.filter("line_no <> 0"))
        .withColumn("fields", evaluate_once(_split_fields("line")))
        .withColumn("bad_column", evaluate_once(_first_invalid_numeric_column()))
        .withColumn("reason", reason)
        .withColumn("values", values)
        .withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        .selectExpr(*cast_exprs, "file_name", "line_no", *ERROR_COLUMNS)
    )


def _first_invalid_numeric_column() -> Column:
    when_clauses = " ".join(
        f"WHEN fields[{position}] <> '' AND fields[{position}] NOT RLIKE r'{NUMBER_PATTERN}' "
        f"THEN '{field.name}'"
        for position, field in enumerate(LINE_FIELDS)
        if field.dataType == DOUBLE
    )
    return expr(f"CASE WHEN size(fields) <> {FIELD_COUNT} THEN NULL {when_clauses} END")


def _split_fields(line_col: str) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), line_col), lit(FIELD_PATTERN), 1)
    has_quotes = contains(line_col, lit('"'))
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(line_col, ",")
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def select_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return valid lines as the typed arrival columns, followed by ``file_name`` and ``line_no``.

    The leading row index is dropped because it is only meaningful within its own extract.
    """
    valid_df = (
        parse_extract_lines(lines_df).filter("reason IS NULL").drop(*ERROR_COLUMNS)
    )
    return drop_leading_column(valid_df)


def write_extract(arrivals_df: DataFrame, path: str, mode: str = "error") -> None:
    """Export arrival records as extract files that ``parse_extract_lines`` accepts."""
    select_exprs = [
        (
            f"{_plain_decimal_sql(field.name)} AS {field.name}"
            if field.dataType == DOUBLE
            else field.name
        )
        for field in RAW_ARRIVALS_SCHEMA
    ]
    indexed_df = rename_positional(arrivals_df, RAW_NAMES).selectExpr(
        "monotonically_increasing_id()", *select_exprs
    )
    write_csv(indexed_df.toDF("", *RAW_NAMES), path, mode=mode)


def _plain_decimal_sql(col_name: str) -> str:
    """Build SQL that formats a double without an exponent. NaN and infinities become null."""
    decimal_sql = f"CAST(try_cast({col_name} AS DECIMAL(38, 18)) AS STRING)"
    return rf"regexp_replace({decimal_sql}, r'(\.[0-9]+?)0+$', '$1')"
