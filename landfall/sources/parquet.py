"""Read and write plain Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.text import quoted
from landfall.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Write a table with the given Spark save ``mode``, adding a success marker on commit.

    Partitioned data is rebalanced first: a small partition becomes one file, and a large one is
    split across tasks. An overwrite replaces the whole table regardless of the session default,
    unless ``keep_other_partitions`` enables dynamic overwrite of only the partitions in ``rows``.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    (
        rows.write.mode(mode)
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None)
    )


def stage_table(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a table and read it back, so its source is scanned only once."""
    write_table(rows, path, mode, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the types and column order of ``schema``, partition columns included."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an incrementally loaded table, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, path):
        return read_table(spark, path, schema)
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")
