"""Data quality checks. Each aggregates on the cluster to a small report with a ``passed`` column."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, lower

from landfall.functions.text import in_list, quoted
from landfall.operators.rows import union_by_name, union_with_label
from landfall.plans.climate import US_ALIASES

logger = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when a required check fails. ``report`` holds the full results."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def warn_on_failures(report: DataFrame, problem: str) -> None:
    """Log a warning for each failed row of a report."""
    for row in report.filter("NOT passed").drop("passed").collect():
        logger.warning("%s: %s", problem, row.asDict())


def raise_on_failures(report: DataFrame, problem: str) -> None:
    """Raise ``QualityError`` if any row of a report has failed."""
    failures = [
        row.asDict() for row in report.filter("NOT passed").drop("passed").collect()
    ]
    if failures:
        raise QualityError(f"{problem}: {failures}", report)


def check_unique_keys(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Check each table's key column for duplicates. Null counts as one value; empty tables pass."""
    key_counts = _count_per_key((table, key_df, True) for table, key_df in keys.items())
    return key_counts.groupBy(col("name").alias("table_name")).agg(
        expr("sum(rows) AS row_count"),
        expr("count_if(rows > 0) AS key_count"),
        expr("count_if(rows > 1) AS repeated_keys"),
        expr("max(rows) AS max_rows_per_key"),
        expr("count_if(rows > 1) = 0 AS passed"),
    )


def _count_per_key(key_columns: Iterable[tuple[str, DataFrame, bool]]) -> DataFrame:
    """Count ``rows`` per ``name`` and key; inputs flagged False only mark the key as ``matched``.

    All inputs share one shuffle with partial aggregation, regardless of key skew. Every name gets
    a row, even if its inputs are empty.
    """
    tagged_dfs, names = [], set()
    for name, key_df, is_counted in key_columns:
        ((_, dtype),) = key_df.dtypes
        tag_exprs = (
            f"'{name}' AS name",
            f"{is_counted} AS counts",
            "key IS NULL AS is_null",
        )
        tagged_dfs.append(
            key_df.toDF("key").selectExpr(
                *tag_exprs, f"key AS {quoted('key ' + dtype)}"
            )
        )
        names.add(name)
    placeholders = (
        tagged_dfs[0].sparkSession.range(0, 1, 1, 1).select(explode(lit(sorted(names))))
    )
    tagged_keys = union_by_name([*tagged_dfs, placeholders.toDF("name")])
    return tagged_keys.groupBy(
        *(quoted(name) for name in tagged_keys.columns if name != "counts")
    ).agg(expr("count_if(counts) AS rows"), expr("count_if(NOT counts) > 0 AS matched"))


def check_keys_exactly_once(
    expected_keys: DataFrame, actual_keys: DataFrame
) -> DataFrame:
    """Check that a key column holds every expected key exactly once, and no other key."""
    tagged_keys = union_by_name(
        [
            expected_keys.toDF("key").selectExpr("key", "1 AS expected", "0 AS found"),
            actual_keys.toDF("key").selectExpr("key", "0 AS expected", "1 AS found"),
        ]
    )
    key_counts = tagged_keys.groupBy("key").agg(
        F.max("expected").alias("expected"), F.sum("found").alias("found")
    )
    return key_counts.selectExpr(
        "count_if(found < expected) AS missing_keys",
        "count_if(found > expected) AS surplus_keys",
        "count_if(found <> expected) = 0 AS passed",
    )


def check_value_present(
    df: DataFrame, aliases: tuple[str, ...] = US_ALIASES
) -> DataFrame:
    """Check that at least one row's lowercased ``Country`` is in ``aliases``."""
    city_expr = "City" if "City" in df.columns else "NULL"
    return df.withColumn("_matches", in_list(lower("Country"), aliases)).selectExpr(
        "count(*) AS row_count",
        "count_if(_matches) AS matching_rows",
        f"count(DISTINCT if(_matches, {city_expr}, NULL)) AS matching_cities",
        "count_if(_matches) > 0 AS passed",
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each table has rows."""
    count_exprs = "count(*) AS row_count", "count(*) > 0 AS passed"
    return union_with_label(
        {name: df.selectExpr(*count_exprs) for name, df in tables.items()}
    )


def check_foreign_keys(
    relations: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Check referential integrity: every non-null child key must exist in its parent column."""
    key_counts = _count_per_key(
        (name, key_df, is_child)
        for name, key_dfs in relations.items()
        for key_df, is_child in zip(key_dfs, (True, False))
    )
    is_orphan = "rows > 0 AND NOT is_null AND NOT matched"
    return key_counts.groupBy(col("name").alias("relation")).agg(
        expr("sum(rows) AS child_rows"),
        expr("sum(if(is_null, rows, 0)) AS null_rows"),
        expr(f"sum(if({is_orphan}, rows, 0)) AS orphan_rows"),
        expr(f"count_if({is_orphan}) AS orphan_values"),
        expr(f"count_if({is_orphan}) = 0 AS passed"),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, column and null cell counts of each table."""
    return union_with_label({name: _measure_table(df) for name, df in tables.items()})


def _measure_table(df: DataFrame) -> DataFrame:
    column_count = len(df.columns)
    non_null_count_expr = " + ".join(f"count({quoted(name)})" for name in df.columns)
    return df.selectExpr(
        "count(*) AS row_count",
        f"{column_count} AS column_count",
        f"count(*) * {column_count} - ({non_null_count_expr}) AS null_cells",
    )
