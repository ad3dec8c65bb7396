"""Upsert corrections into the current arrivals table and build the SCD Type 2 arrival history."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, row_number, struct

from landfall.concurrency import run_concurrently
from landfall.functions.dates import sas_days_to_date, year_first_date
from landfall.operators.rows import fingerprint
from landfall.operators.sieve import reduce_duplicates_balanced
from landfall.plans.arrivals import (
    DAY_COUNT_COLUMNS,
    latest_stored_versions,
    latest_versions,
    with_lake_names,
    convert_sas_dates,
)
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.parquet import stage_table, write_table
from landfall.sources.versioned import VersionedTables

CURRENT_TABLE = "arrivals"
MISSING_ID_FOLDER = "without_id"
TRACKED_COLUMNS = (
    "res",
    "address",
    "mode",
    "airline",
    "arrival_date",
    "departure_date",
)


def merge_delivery(delivery: DataFrame, root: str, name: str) -> None:
    """Upsert a delivery into the arrivals table, keeping the latest logged record for each id.

    Deliveries may arrive out of order, more than once and under any name. Records with a null id
    are quarantined by delivery name and content fingerprint, so a rerun does not duplicate them.
    Readers see the previous version of the table until the merge commits.
    """
    spark = delivery.sparkSession
    records = with_lake_names(delivery)
    tables = VersionedTables(spark, root)
    quarantine_null_ids = partial(
        _quarantine_records, records.filter("cic_id IS NULL"), root, name
    )
    run_concurrently(
        spark, [partial(merge_latest, tables, records), quarantine_null_ids]
    )
    tables.commit()


def _quarantine_records(records: DataFrame, root: str, name: str) -> None:
    partition_dir = f"delivery={quote(name, safe='')}-{fingerprint(records)}"
    write_table(
        records, filesystem.child(root, MISSING_ID_FOLDER, partition_dir), "overwrite"
    )


def merge_latest(tables: VersionedTables, records: DataFrame) -> DataFrame:
    """Upsert records without committing, and return the latest version of each incoming id.

    Dates are stored as SAS day counts because ties between versions are broken on raw values.
    """
    deduplicate = latest_versions if CURRENT_TABLE in tables else latest_stored_versions
    return tables.merge(CURRENT_TABLE, records, deduplicate)


def read_current_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Read all 28 columns of the table written by ``merge_delivery``, converting SAS dates."""
    return convert_sas_dates(VersionedTables(spark, root).read(CURRENT_TABLE))


def arrival_versions(arrivals: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an arrival's tracked columns.

    ``valid_to`` is exclusive, and null for the current version. Ids with a single record have a
    single version and skip the sort and shuffle.
    """
    version_defaults = {
        "version_no": lit(1),
        "valid_from": year_first_date("date_logged"),
        "valid_to": lit(None).cast("date"),
    }
    records = (
        with_lake_names(arrivals)
        .filter("cic_id IS NOT NULL")
        .withColumns(version_defaults)
    )
    versions = reduce_duplicates_balanced(records, ["cic_id"], _build_validity_periods)
    return convert_sas_dates(versions.filter("valid_from IS NOT NULL"))


def _build_validity_periods(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build validity periods, deduplicating by id and day first to bound each id's window size."""
    day_key = [*keys, "valid_from"]
    daily = latest_versions(
        records.filter("valid_from IS NOT NULL"), [*day_key, *TRACKED_COLUMNS], day_key
    )
    window = Window.partitionBy(*keys).orderBy("valid_from")
    tracked = struct(
        *(
            sas_days_to_date(name) if name in DAY_COUNT_COLUMNS else name
            for name in TRACKED_COLUMNS
        )
    )
    flagged = daily.withColumn("same", tracked.eqNullSafe(lag(tracked).over(window)))
    return flagged.filter("NOT same").select(
        "cic_id",
        row_number().over(window).alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def write_history(arrivals: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the version history and return the stored table."""
    with bounded_tasks(arrivals.sparkSession, arrivals):
        return stage_table(arrival_versions(arrivals), path, mode)


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the version of each arrival that was current at the end of ``as_of_date``."""
    still_valid = isnull("valid_to") | (col("valid_to") > as_of_date)
    return history.filter((col("valid_from") <= as_of_date) & still_valid)
