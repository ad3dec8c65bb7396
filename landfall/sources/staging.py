"""Staging directories that hold accepted arrival records alongside rejected ones.

Decoding and validation are expensive, so both sets are written in one pass, as the partitions
``status=accepted`` and ``status=rejected``. The lake build can read a staging directory directly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructField, StructType

from landfall.schemas import RAW_NAMES, STRING
from landfall.sources.parquet import read_table

STATUS_FIELD = StructField("status", STRING)


@dataclass(frozen=True)
class StagingResult:
    """The accepted and rejected partitions of a staged input."""

    accepted: DataFrame
    rejected: DataFrame


def stage(
    df: DataFrame, error_col: str, path: str, mode: str = "overwrite"
) -> StagingResult:
    """Write rows partitioned by status, rejecting those where ``error_col`` is not null."""
    status = when(isnull(error_col), "accepted").otherwise("rejected")
    writer = df.withColumn(STATUS_FIELD.name, status).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode=mode, partitionBy=STATUS_FIELD.name)
    return read_staged(df.sparkSession, path, df.schema)


def read_staged(spark: SparkSession, path: str, schema: StructType) -> StagingResult:
    """Read a staging directory's accepted and rejected rows with the given ``schema``."""
    staged_df = read_table(spark, path, StructType([*schema, STATUS_FIELD]))
    accepted_df, rejected_df = (
        staged_df.filter(col(STATUS_FIELD.name) == status).drop(STATUS_FIELD.name)
        for status in ("accepted", "rejected")
    )
    return StagingResult(accepted_df, rejected_df)


def is_staging_folder(stored: DataFrame) -> bool:
    """Return whether a DataFrame read with schema inference has a staging directory's columns."""
    return {STATUS_FIELD.name, *RAW_NAMES} <= set(stored.columns)
