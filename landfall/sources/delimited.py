"""Read and write CSV files with a header, optional double quoting and quotes escaped by doubling."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    left,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.text import is_integer, number, quoted
from landfall.operators.rows import union_by_name
from landfall.sources.scratch import Store, materialize

logger = logging.getLogger(__name__)

# Spark's defaults escape quotes with a backslash and, when writing, trim every value.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MALFORMED_COLUMN = "_malformed_record"


@dataclass(frozen=True)
class ParsedCsv:
    """All parsed ``rows``, plus the text of the ``malformed`` records in a ``record`` column."""

    rows: DataFrame
    malformed: DataFrame


def read_csv(
    spark: SparkSession, path: str, separator: str = ",", multiline: bool = False
) -> DataFrame:
    """Read a CSV source with ``parse_csv`` and return its rows."""
    return parse_csv(spark, path, separator, multiline).rows


def parse_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    multiline: bool = False,
    strict: bool = False,
) -> ParsedCsv:
    """Parse a CSV source once into string columns named by its header. Empty fields become null.

    By default each line is one row, so large files are splittable and an unbalanced quote affects
    only its own line. With ``multiline``, quoted values may contain newlines, and each file is
    read by a single task. See ``validate_records`` for how malformed records are handled.
    """
    options = reader_options(separator, multiline)
    header_schema = spark.read.options(**options).csv(path).schema
    records = spark.read.options(**options).csv(
        path, with_malformed_column(header_schema)
    )
    return validate_records(records, path, separator, materialize, strict)


def reader_options(separator: str, multiline: bool) -> dict:
    """Return the CSV options shared by the batch and streaming readers."""
    extra_options = {
        "sep": separator,
        "multiLine": multiline,
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    }
    return CSV_OPTIONS | extra_options


def with_malformed_column(schema: StructType) -> StructType:
    """Append the corrupt record column, which captures records that do not match the schema."""
    return StructType([*schema, StructField(MALFORMED_COLUMN, StringType())])


def validate_records(
    records: DataFrame, source: str, separator: str, store: Store, strict: bool = False
) -> ParsedCsv:
    """Materialize parsed records and warn if any are malformed, or raise if ``strict``.

    Malformed records are kept: missing fields become null and extra fields are dropped. A record
    is also malformed if a value contains a line with a full record's number of fields, which
    indicates an unclosed quote in multiline mode.
    """
    column_names = [
        quoted(name) for name in records.columns if name != MALFORMED_COLUMN
    ]
    escaped_sep = rf"\Q{separator}\E"
    record_pattern = (
        rf"\n(?:[^\n{escaped_sep}]*+{escaped_sep}){{{len(column_names) - 1}}}"
    )
    embedded_record_exprs = (
        when(col(name).contains("\n") & col(name).rlike(record_pattern), col(name))
        for name in column_names
    )
    flagged_df = records.withColumn(
        MALFORMED_COLUMN, coalesce(MALFORMED_COLUMN, *embedded_record_exprs)
    )
    observation = Observation()
    example = F.min(left(MALFORMED_COLUMN, lit(200))).alias("example")
    materialized_df = store(
        flagged_df.observe(observation, count(MALFORMED_COLUMN).alias("count"), example)
    )
    if malformed_count := observation.get.get("count"):
        message = f"{source}: {malformed_count} malformed CSV records, such as {observation.get['example']!r}"
        if strict:
            raise ValueError(message)
        logger.warning("%s", message)
    malformed_df = materialized_df.filter(isnotnull(MALFORMED_COLUMN)).select(
        col(MALFORMED_COLUMN).alias("record")
    )
    return ParsedCsv(materialized_df.drop(MALFORMED_COLUMN), malformed_df)


def write_csv(
    df: DataFrame, path: str, separator: str = ",", mode: str = "error"
) -> None:
    """Write a directory of CSV files whose text values round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path, mode=mode, sep=separator, emptyValue="")


@dataclass(frozen=True)
class InferredTable:
    """The ``rows`` cast to their inferred types, and a ``columns`` profile with a row per column."""

    rows: DataFrame
    columns: DataFrame


def infer_types(df: DataFrame) -> InferredTable:
    """Infer each string column's type from all its values, trying bigint, double, then string.

    This is stricter than Spark's ``inferSchema``, which also parses ``1e5``, ``12D`` and ``NaN``
    as numbers and so corrupts alphanumeric codes.
    """
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in df.columns], "column_name", "value"
    )
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    column_stats = (
        union_by_name([unpivoted_df, placeholder_df])
        .withColumn("number", number("value"))
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            count("number").alias("numbers"),
            count_if(is_integer("value")).alias("whole_numbers"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        .withColumn("numeric", expr("numbers > 0 AND numbers = value_count"))
    )
    column_profile = materialize(
        column_stats.selectExpr(
            "column_name",
            """CASE WHEN NOT numeric THEN 'string'
                    WHEN whole_numbers = numbers THEN 'bigint'
                    ELSE 'double' END AS inferred_type""",
            "value_count",
            "if(numeric, low, NULL) AS min_value",
            "if(numeric, high, NULL) AS max_value",
        )
    )
    inferred_types = dict(
        column_profile.select("column_name", "inferred_type").collect()
    )
    cast_exprs = [
        f"CAST({quoted(name)} AS {inferred_types[name]}) AS {quoted(name)}"
        for name in df.columns
    ]
    return InferredTable(df.selectExpr(*cast_exprs), column_profile)
