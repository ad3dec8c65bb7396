"""Incremental appends and partition reloads that avoid a full table rebuild.

Appends are idempotent: they anti-join a delivery against the existing rows, so a rerun adds
nothing and a retry after a crash adds only the missing rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from landfall.operators.joins import join_null_safe, filter_to_batch_key_range
from landfall.operators.rows import distinct_with_ids
from landfall.operators.sieve import split_by_bloom_filter
from landfall.plans.arrivals import (
    latest_stored_versions,
    with_lake_names,
    convert_sas_dates,
)
from landfall.plans.star import (
    FACT_COLUMNS,
    fact_immigration,
    flight_rows,
    traveller_rows,
)
from landfall.schemas import LAKE_TABLES, PARTITION_COLUMNS
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.lake import Lake
from landfall.sources.parquet import read_or_empty, write_table

logger = logging.getLogger(__name__)

FACT_TABLE = "fact_immigration"
FACT = LAKE_TABLES[FACT_TABLE]
PERIOD = PARTITION_COLUMNS[FACT_TABLE]
DIMENSION_BUILDERS = {
    "dim_immigrants": traveller_rows,
    "dim_flight_details": flight_rows,
}


def append_delivery(delivery: DataFrame, lake: Lake, load_name: str) -> None:
    """Append to the fact table and both arrival dimensions, or to none if any is incompatible."""
    for table in DIMENSION_BUILDERS:
        lake.read_to_extend(table, LAKE_TABLES[table])
    append_arrivals(delivery, lake, load_name)
    for table in DIMENSION_BUILDERS:
        append_dimension(delivery, lake, table, load_name)


def append_arrivals(delivery: DataFrame, lake: Lake, load_name: str) -> None:
    """Append arrivals with new ids to the fact table, partitioned by year and month.

    Existing rows are never updated. An id may exist in any partition, so all partitions are
    checked, reading only the id column.
    """
    stored = lake.read_to_extend(FACT_TABLE, FACT)
    if delivery.isEmpty():
        logger.warning("delivery %s is empty", load_name)
    existing_ids = _prune_stored_rows(
        stored, with_lake_names(delivery).select("cic_id")
    )
    new_rows = join_null_safe(
        fact_immigration(delivery), existing_ids, ["cic_id"], "left_anti"
    )
    lake.append(FACT_TABLE, new_rows, load_name)


def append_dimension(
    delivery: DataFrame, lake: Lake, table: str, load_name: str
) -> None:
    """Append new traveller or flight rows, with surrogate keys above the current maximum."""
    stored = lake.read_to_extend(table, LAKE_TABLES[table])
    (next_id,) = stored.selectExpr("coalesce(max(id) + 1, 0)").first()
    new_rows = DIMENSION_BUILDERS[table](delivery)
    if next_id:
        existing_rows = _prune_stored_rows(stored, new_rows)
        new_rows = join_null_safe(
            new_rows.distinct(), existing_rows, new_rows.columns, "left_anti"
        )
    lake.append(table, distinct_with_ids(new_rows, first_id=next_id), load_name)


def load_fact_by_month(arrivals: DataFrame, path: str, mode: str = "error") -> None:
    """Write the latest record per id and period, partitioned by year and month."""
    with bounded_tasks(arrivals.sparkSession, arrivals):
        write_table(
            _get_latest_facts_per_period(with_lake_names(arrivals)), path, mode, PERIOD
        )


def reload_month(arrivals: DataFrame, path: str, year: int, month: int) -> None:
    """Rebuild one month's partition from all of its records, leaving other partitions untouched.

    The partition directory is written directly, because a dynamic partition overwrite would leave
    the old rows in place if the month has no records.
    """
    records = with_lake_names(arrivals).filter(
        (col("year") == year) & (col("month") == month)
    )
    partition_path = filesystem.child(
        path, f"year={float(year)}", f"month={float(month)}"
    )
    with bounded_tasks(arrivals.sparkSession, arrivals):
        write_table(
            _get_latest_facts_per_period(records).drop(*PERIOD),
            partition_path,
            "overwrite",
        )


def read_fact_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table written by ``load_fact_by_month``, with year and month as doubles."""
    return read_or_empty(spark, path, FACT)


def count_departures_by_month(fact: DataFrame) -> DataFrame:
    """Count rows and non-null departures per period, the main metrics a corrected reload changes."""
    return fact.groupBy(*PERIOD).agg(
        count("*").alias("row_count"),
        count("departure_date").alias("departed"),
        F.max("departure_date").alias("last_departure"),
    )


def _prune_stored_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored rows that may match an incoming id, projected to the incoming columns."""
    in_range = filter_to_batch_key_range(stored, incoming, "cic_id").select(
        *incoming.columns
    )
    candidates, _ = split_by_bloom_filter(in_range, incoming.select("cic_id"))
    return candidates


def _get_latest_facts_per_period(records: DataFrame) -> DataFrame:
    return convert_sas_dates(
        latest_stored_versions(records, FACT_COLUMNS, keys=["cic_id", *PERIOD])
    )
