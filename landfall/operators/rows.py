"""Deduplication, row numbering and union helpers whose results do not depend on partitioning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from landfall.functions.text import quoted
from landfall.operators.sieve import reduce_duplicates

ID_BUCKETS = 1 << 40


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return the sort order defining the minimum row: ascending, NaN after numbers, nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in columns]


def min_row(*columns: str) -> Column:
    """Build an aggregate for a group's minimum row by ``columns``, as a struct of those columns."""
    fields = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"min(struct({fields}))")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in the given order, treating null as a regular key value.

    Spark applies the rank limit both before and after the shuffle, so each input partition
    shuffles at most one row per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` deterministically, keeping the minimum row by the other columns."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        first_per_key(df, keys, asc_nulls_last(value_cols))
        if value_cols
        else df.distinct()
    )


def distinct_with_ids(df: DataFrame, first_id: int = 0) -> DataFrame:
    """Deduplicate rows and prepend a unique bigint ``id`` of at least ``first_id``.

    Full rows are hashed into 2^40 buckets, so each bucket holds only a few distinct rows even with
    trillions of rows or skewed keys. A single shuffle with map-side aggregation both removes
    duplicates and numbers the rows in each bucket. Hash collisions cannot produce duplicate ids,
    and the same set of rows always gets the same ids. Ids are not consecutive.
    """
    columns_sql = ", ".join(map(quoted, df.columns))
    # collect_set compares bytes; array_distinct then merges SQL-equal values such as 0.0 and -0.0.
    sorted_members = (
        "if(size(members) = 1, members, sort_array(array_distinct(members)))"
    )
    return (
        df.selectExpr(_id_bucket_sql(df), f"struct({columns_sql})")
        .toDF("bucket", "member")
        .groupBy("bucket")
        .agg(collect_set("member").alias("members"))
        .selectExpr("bucket", f"posexplode({sorted_members}) AS (position, member)")
        .selectExpr(f"{first_id} + position * {ID_BUCKETS}L + bucket AS id", "member.*")
    )


def stored_distinct_with_ids(stored: DataFrame) -> DataFrame:
    """Apply ``distinct_with_ids`` to a materialized table; single-row buckets skip the shuffle."""
    bucketed = stored.selectExpr(f"{_id_bucket_sql(stored)} AS id", "*")
    return reduce_duplicates(
        bucketed, ["id"], lambda df: distinct_with_ids(df.drop("id"))
    )


def _id_bucket_sql(df: DataFrame) -> str:
    return f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {ID_BUCKETS})"


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of the rows that ignores row order and duplicates."""
    hashes = df.select(xxhash64(to_json(struct("*"))).alias("hash")).distinct()
    return hashes.selectExpr("hex(coalesce(bit_xor(hash), 0))").first()[0]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small materialized table so expensive per-row work uses every core.

    A table that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, numbered from 1, without a full sort."""
    top_rows = df.orderBy(*asc_nulls_last(order_by)).limit(limit)
    row_no = row_number().over(Window.orderBy(*asc_nulls_last(order_by)))
    return top_rows.select(row_no.alias("row_no"), "*")
