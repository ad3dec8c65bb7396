"""Streaming deduplication with no limit on the time between duplicates."""

from collections.abc import Iterator
from math import nan

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.joins import join_null_safe, filter_to_batch_key_range
from landfall.schemas import DOUBLE, TEMPERATURE_FILE_SCHEMA
from landfall.sources.delimited import validate_records
from landfall.sources.lake import Lake
from landfall.sources.parquet import read_or_empty
from landfall.sources.scratch import workspace
from landfall.streaming.feeds import start

TEMPERATURE_TABLE = "dim_temperature"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches of a stream.

    A streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so a heavily
    duplicated row would skew one task. Each Arrow batch is therefore deduplicated as it is read.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # The state store compares bytes, so normalise -0.0 to 0.0 and every NaN to a canonical NaN.
    double_columns = [
        field.name for field in stream_df.schema if field.dataType == DOUBLE
    ]
    normalised_df = stream_df.withColumns(
        {name: nanvl(col(name) + 0.0, lit(nan)) for name in double_columns}
    )
    return normalised_df.mapInArrow(
        deduplicate_batches, normalised_df.schema
    ).dropDuplicates()


def store_temperatures(
    records: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append new distinct rows to the temperature table of the lake at ``root``.

    The stored table is the only state, so rows already loaded by a batch build are skipped and
    replays are idempotent. Malformed records are reported as in a batch build.
    """
    Lake(records.sparkSession, root).read_to_extend(
        TEMPERATURE_TABLE, TEMPERATURE_FILE_SCHEMA
    )

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        lake = Lake(batch_df.sparkSession, root)
        batch_name = f"batch-{batch_id}"
        with workspace(batch_df.sparkSession) as materialize:
            valid_df = validate_records(
                batch_df, f"temperatures, {batch_name}", ",", materialize
            ).rows
            existing_df = lake.read_to_extend(
                TEMPERATURE_TABLE, TEMPERATURE_FILE_SCHEMA
            )
            in_range_df = filter_to_batch_key_range(existing_df, valid_df, "obs_date")
            new_df = join_null_safe(
                valid_df.distinct(), in_range_df, valid_df.columns, "left_anti"
            )
            lake.append(TEMPERATURE_TABLE, new_df, batch_name)

    return start(records.writeStream.foreachBatch(append_new_rows), root, every)


def read_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by ``store_temperatures``."""
    return read_or_empty(
        spark, Lake(spark, root).path(TEMPERATURE_TABLE), TEMPERATURE_FILE_SCHEMA
    )
