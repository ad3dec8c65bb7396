"""Audit a stored lake against the declared schemas, given only its root path."""

import logging
from dataclasses import asdict, dataclass
from functools import partial
from itertools import zip_longest
from textwrap import shorten

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.concurrency import run_concurrently
from landfall.quality.checks import QualityError, warn_on_failures
from landfall.schemas import LAKE_TABLES, OPEN_SCHEMA_TABLES
from landfall.sources.lake import Lake
from landfall.sources.parquet import read_table

logger = logging.getLogger(__name__)

FATAL_STATUSES = ("missing", "unreadable", "schema_mismatch")

REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "status": pa.string(),
        "found_schema": pa.string(),
        "first_bad_column": pa.int32(),
        "row_count": pa.int64(),
    }
)


@dataclass(frozen=True)
class TableAuditResult:
    """Audit result for a single table."""

    table_name: str
    status: str
    found_schema: str | None = None
    first_bad_column: int | None = None
    row_count: int | None = None


def audit_lake(spark: SparkSession, root: str) -> DataFrame:
    """Run a read-only audit of a lake and return the report from ``diagnose``.

    All failures are logged first. Empty and unexpected tables only warn; a missing table,
    unreadable table or schema mismatch then raises ``QualityError``.
    """
    report = diagnose(Lake(spark, root))
    warn_on_failures(report, "lake audit")
    fatal_rows = [row for row in report.collect() if row.status in FATAL_STATUSES]
    if fatal_rows:
        failure_summary = ", ".join(
            f"{row.table_name} ({row.status})" for row in fatal_rows
        )
        raise QualityError(f"the lake at {root} is damaged: {failure_summary}", report)
    return report


def diagnose(lake: Lake, count_rows: bool = True) -> DataFrame:
    """Report the status, schema and row count of each declared or existing table.

    If ``count_rows`` is false, only file schemas are read and empty tables are not detected.
    """
    existing_tables = lake.table_names()
    tasks = [
        partial(_audit_table, lake, table, count_rows) for table in existing_tables
    ]
    results = run_concurrently(lake.spark, tasks)
    results += [
        TableAuditResult(table, "missing")
        for table in LAKE_TABLES
        if table not in existing_tables
    ]
    arrow_table = pa.Table.from_pylist(
        [asdict(result) for result in results], REPORT_SCHEMA
    )
    return lake.spark.createDataFrame(arrow_table).selectExpr(
        "*", "status IN ('ok', 'empty') AS schema_ok", "status = 'ok' AS passed"
    )


def first_bad_column(table: str, schema: StructType) -> int | None:
    """Return the 1-based position of the first mismatch with the declared schema, or None."""
    expected_fields = _format_fields(LAKE_TABLES[table])
    actual_fields = _format_fields(schema)
    if table in OPEN_SCHEMA_TABLES:
        # Report a mismatched required column at its actual position, and a missing one past the end.
        names = [name.lower() for name in (*schema.names, *LAKE_TABLES[table].names)]
        unmatched_names = [
            field.partition(":")[0].lower()
            for field in expected_fields
            if field not in actual_fields
        ]
        return min((names.index(name) + 1 for name in unmatched_names), default=None)
    field_pairs = enumerate(zip_longest(expected_fields, actual_fields), start=1)
    return next(
        (
            position
            for position, (expected, actual) in field_pairs
            if expected != actual
        ),
        None,
    )


def _audit_table(lake: Lake, table: str, count_rows: bool) -> TableAuditResult:
    if not lake.is_complete(table):
        logger.warning("%s is not marked complete", lake.path(table))
    try:
        # Schema merging reads every file, so it also detects drift limited to the latest files.
        schema = lake.stored_schema(table, all_files=True)
        row_count = (
            read_table(lake.spark, lake.path(table), schema).count()
            if count_rows
            else None
        )
    except (PySparkException, Py4JJavaError) as error:
        logger.warning("cannot read %s: %s", lake.path(table), shorten(str(error), 400))
        return TableAuditResult(
            table, "unreadable" if table in LAKE_TABLES else "unexpected"
        )

    mismatch_position = (
        first_bad_column(table, schema) if table in LAKE_TABLES else None
    )
    if table not in LAKE_TABLES:
        status = "unexpected"
    elif mismatch_position:
        status = "schema_mismatch"
    else:
        status = "empty" if row_count == 0 else "ok"
    return TableAuditResult(
        table, status, ",".join(_format_fields(schema)), mismatch_position, row_count
    )


def _format_fields(schema: StructType) -> list[str]:
    return [f"{field.name}:{field.dataType.simpleString()}" for field in schema]
