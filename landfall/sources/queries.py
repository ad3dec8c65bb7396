"""Queries that read, decode and stage a snapshot of the raw sources in ``data_dir``.

All writes go to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import sas
from landfall.sources.extracts import select_valid_records
from landfall.sources.labels import parse_label_lists
from landfall.sources.parquet import stage_table
from landfall.sources.raw import Snapshot
from landfall.sources.scratch import scratch_path


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival records with their stored schema."""
    return Snapshot(spark, data_dir).arrivals


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the demographics as a new table, preserving spaces and hyphens in column names."""
    return stage_table(
        Snapshot(spark, data_dir).demographics, scratch_path(spark), "error"
    )


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the analysts' extracts once and return the valid records, staged as Parquet."""
    lines_df = Snapshot(spark, data_dir).table("extract_lines")
    return stage_table(select_valid_records(lines_df), scratch_path(spark))


def ingest_sas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every readable SAS file, staged as Parquet."""
    files_df = Snapshot(spark, data_dir).table("sas_files")
    return sas.stage_files(files_df, scratch_path(spark)).accepted


def unreadable_sas_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SAS files that need to be redelivered, with the error for each."""
    files_df = Snapshot(spark, data_dir).table("sas_files")
    return sas.stage_files(files_df, scratch_path(spark)).rejected


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all code lists in the label file as one lookup table."""
    return parse_label_lists(Snapshot(spark, data_dir).label_lines)
