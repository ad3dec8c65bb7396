"""Read text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from landfall.operators.joins import join_lookup
from landfall.sources.scratch import materialize

SPLIT_KEY = ("file_name", "split_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size as ``file_name`` (the full path), zero-based ``line_no`` and ``line``.

    Large files are read in multiple splits. A monotonically increasing ID orders the lines within
    a split, and the cumulative line count of earlier splits gives its offset. The lines are
    materialized first because a second scan might split the files differently.
    """
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*SPLIT_KEY)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*SPLIT_KEY, (cumulative_lines - 1 - col("last_id")).alias("shift"))
    )
    return join_lookup(lines_df, offsets_df, SPLIT_KEY).selectExpr(
        "file_name", "row_id + shift AS line_no", "line"
    )


def filter_line_range(lines_df: DataFrame, line_range: range) -> DataFrame:
    """Return the lines whose ``line_no`` is in ``line_range``."""
    return lines_df.filter(
        f"line_no >= {line_range.start} AND line_no < {line_range.stop}"
    )
