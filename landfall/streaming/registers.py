"""Streaming upserts of arrival records into tables with one row per arrival id.

Corrections can arrive arbitrarily late, so the stored table serves as the state and there is no
watermark. Merging a batch is idempotent, so replaying it after a crash is safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import month_first_date
from landfall.jobs.corrections import merge_latest
from landfall.plans.arrivals import with_lake_names, convert_sas_dates
from landfall.plans.star import choose_fact_rows, select_fact_columns
from landfall.sources.versioned import VersionedTables
from landfall.streaming.feeds import start

FACT_TABLE = "fact"
OPEN_STAYS_TABLE = "open_stays"


def ingest_fact(
    arrivals: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the fact table to match a batch build of all records received."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        tables = VersionedTables(batch_df.sparkSession, root)
        tables.merge(FACT_TABLE, batch_df, choose_fact_rows)
        tables.commit()

    return start(
        select_fact_columns(arrivals).writeStream.foreachBatch(upsert_batch),
        root,
        every,
    )


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """Read the fact table maintained by ``ingest_fact``."""
    return convert_sas_dates(VersionedTables(spark, root).read(FACT_TABLE))


def track_open_stays(
    arrivals: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of visitors whose latest record has an arrival but no departure.

    The latest records of closed stays are also retained, so a late-arriving older record
    cannot reopen a stay.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        tables = VersionedTables(batch_df.sparkSession, root)
        tables.put(OPEN_STAYS_TABLE, _open_stay_changes(merge_latest(tables, batch_df)))
        tables.commit()

    return start(
        with_lake_names(arrivals).writeStream.foreachBatch(upsert_batch), root, every
    )


def read_open_stays(spark: SparkSession, root: str) -> DataFrame:
    """Read the open stays maintained by ``track_open_stays``."""
    return (
        VersionedTables(spark, root)
        .read(OPEN_STAYS_TABLE)
        .filter("is_open")
        .drop("is_open")
    )


def _open_stay_changes(latest_df: DataFrame) -> DataFrame:
    """Build the open-stay rows to upsert. A row with ``is_open`` false acts as a soft delete."""
    until_date = month_first_date("max_stay_date").alias("until_date")
    is_open = expr("arrival_date IS NOT NULL AND departure_date IS NULL AS is_open")
    return convert_sas_dates(latest_df).select(
        "cic_id", "arrival_date", "port", "visatype", until_date, "date_logged", is_open
    )
