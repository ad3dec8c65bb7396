"""Diff two lake builds to produce change sets that bring a copy of the older build up to date.

Rows are compared on all columns except the surrogate key. Equality is null-safe and NaN equals NaN.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, expr, grouping, lit, when

from landfall.functions.text import quoted
from landfall.jobs.build import ARRIVAL_TABLES
from landfall.operators.joins import join_null_safe
from landfall.operators.rows import union_with_label
from landfall.operators.sieve import split_by_bloom_filter
from landfall.schemas import LAKE_TABLES
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.lake import Lake

ID_COLUMN = "cic_id"
# Bitmask values for the ``sides`` column, which records which lakes contain a row or value.
OLD, NEW, BOTH = 1, 2, 3


def diff_lakes(
    old_lake: Lake, new_lake: Lake, output_path: str, mode: str = "error"
) -> DataFrame:
    """Write each table's change set under ``output_path``, and return a summary by arrival id.

    A change set has the table's columns plus an ``action`` of ``remove`` or ``add``. For each
    arrival table and id, the summary gives the change type (insert, delete or update), the number
    of rows removed and added, and, for updates, the columns whose distinct values changed.
    """
    spark = old_lake.spark
    lake_roots = [
        filesystem.qualify_path(spark, lake.root) for lake in (old_lake, new_lake)
    ]
    if filesystem.qualify_path(spark, output_path) in lake_roots:
        raise ValueError("the change set cannot be written over one of the lakes")
    old_tables, new_tables = (
        LAKE_TABLES.keys() & lake.table_names() for lake in (old_lake, new_lake)
    )
    if missing_tables := {*old_tables, *new_tables, *ARRIVAL_TABLES} - (
        old_tables & new_tables
    ):
        raise ValueError(f"one of the lakes lacks {', '.join(sorted(missing_tables))}")

    combined_dfs = {
        table: _union_versions(old_lake.read(table), new_lake.read(table))
        for table in sorted(old_tables)
    }
    diff_lake = Lake(spark, output_path, partitioned=False)
    with bounded_tasks(spark, *combined_dfs.values()):
        diff_lake.save(
            {table: _build_change_set(df) for table, df in combined_dfs.items()}, mode
        )
    return union_with_label(
        {
            name: _summarize_changes_by_id(combined_dfs[name], diff_lake.read(name))
            for name in ARRIVAL_TABLES
        }
    )


def apply_changes(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a change set to a table, dropping its surrogate key. The operation is idempotent."""
    df = df.drop("id")
    unchanged_df = join_null_safe(df, changes_df, df.columns, "left_anti")
    return unchanged_df.unionByName(changes_df.filter("action = 'add'").drop("action"))


def _union_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    combined_df = old_df.withColumn("sides", lit(OLD)).unionByName(
        new_df.withColumn("sides", lit(NEW))
    )
    return combined_df.drop("id")


def _build_change_set(combined_df: DataFrame) -> DataFrame:
    columns = [quoted(name) for name in combined_df.drop("sides").columns]
    distinct_df = combined_df.groupBy(*columns).agg(bit_or("sides").alias("sides"))
    action_sql = f"if(sides = {OLD}, 'remove', 'add') AS action"
    return distinct_df.filter(f"sides <> {BOTH}").selectExpr(*columns, action_sql)


def _summarize_changes_by_id(
    combined_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Summarize changes per id, comparing value sets by grouping to handle any number of rows."""
    counts_df = changes_df.groupBy(ID_COLUMN).agg(
        expr("count_if(action = 'remove') AS rows_removed"),
        expr("count_if(action = 'add') AS rows_added"),
    )
    value_columns = combined_df.drop(ID_COLUMN, "sides").columns
    grouped_column_name = coalesce(
        *(when(grouping(name) == 0, name) for name in value_columns)
    )
    # Bloom filter false positives (unchanged ids) are dropped by the inner join with counts_df.
    candidates_df, _ = split_by_bloom_filter(combined_df, changes_df.select(ID_COLUMN))
    values_df = candidates_df.groupingSets(
        [[ID_COLUMN, name] for name in value_columns], ID_COLUMN, *value_columns
    ).agg(grouped_column_name.alias("name"), bit_or("sides").alias("sides"))
    changed_columns_sql = ", ".join(
        f"max(if(name = '{name}' AND sides <> {BOTH}, name, NULL))"
        for name in value_columns
    )
    summary_df = values_df.groupBy(ID_COLUMN).agg(
        bit_or("sides").alias("id_sides"),
        expr(f"concat_ws(',', {changed_columns_sql}) AS names"),
    )
    return join_null_safe(
        summary_df, counts_df.hint("merge"), [ID_COLUMN], "inner"
    ).selectExpr(
        ID_COLUMN,
        f"decode(id_sides, {OLD}, 'delete', {NEW}, 'insert', 'update') AS change",
        "rows_removed",
        "rows_added",
        f"if(id_sides = {BOTH}, names, NULL) AS changed_columns",
    )
