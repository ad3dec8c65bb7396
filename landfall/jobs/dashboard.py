"""Incrementally refresh the dashboard's arrival counts, one delivery at a time."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landfall.jobs.corrections import CURRENT_TABLE, merge_latest
from landfall.operators.rows import fingerprint, union_by_name
from landfall.plans.arrivals import get_tie_breaker_columns, with_lake_names
from landfall.sources.versioned import VersionedTables

logger = logging.getLogger(__name__)

COUNTS_TABLE = "counts"
GROUP_COLUMNS = ("year", "month", "res")


def refresh_counts(delivery: DataFrame, root: str, name: str) -> None:
    """Add a delivery's new arrivals to the counts and move corrected ones to their new groups.

    Only the ids in the delivery are looked up and written. The counts and the id-to-group mapping
    are updated in a single commit. An already processed delivery is skipped, which preserves its
    reported deltas. Reusing a delivery name with different records raises ``ValueError``.
    """
    previous, tables = (VersionedTables(delivery.sparkSession, root) for _ in range(2))
    records = with_lake_names(delivery).select(
        "cic_id", "date_logged", *get_tie_breaker_columns(GROUP_COLUMNS)
    )
    tables.deliveries[name] = fingerprint(records)
    if name in previous.deliveries:
        if previous.deliveries[name] != tables.deliveries[name]:
            raise ValueError(
                f"delivery {name} was counted with other records; choose a new name"
            )
        logger.warning("delivery %s is already counted", name)
        return
    latest_records = merge_latest(tables, records)

    if COUNTS_TABLE in previous:
        previous_counts = previous.read(COUNTS_TABLE).filter("count_after > 0")
        count_inputs = union_by_name(
            [
                previous_counts.selectExpr(*GROUP_COLUMNS, "count_after AS carried"),
                _compute_count_deltas(
                    previous.read_ids(CURRENT_TABLE, latest_records), latest_records
                ),
            ]
        )
    else:
        count_inputs = latest_records.selectExpr(
            *GROUP_COLUMNS, "0L AS carried", "1L AS move"
        )
    counts = count_inputs.groupBy(*GROUP_COLUMNS).agg(
        expr("coalesce(sum(carried), 0) AS count_before"),
        expr("count_if(move > 0) AS added"),
        expr("count_if(move < 0) AS removed"),
    )
    counts = counts.selectExpr("*", "count_before + added - removed AS count_after")
    tables.replace(COUNTS_TABLE, counts)
    tables.commit()


def _compute_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta per id and group: 1 if the id was added, -1 if removed, 0 if unchanged."""
    deltas = union_by_name(
        [before.selectExpr("*", "-1 AS move"), after.selectExpr("*", "1 AS move")]
    )
    return deltas.groupBy("cic_id", *GROUP_COLUMNS).agg(F.sum("move").alias("move"))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the counts per period and residence, before and after the last delivery."""
    return VersionedTables(spark, root).read(COUNTS_TABLE)
