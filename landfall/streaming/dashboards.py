"""Streaming aggregations over arrival records.

Records can be logged months late and must all be counted, so no watermark is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import year_first_date
from landfall.plans.arrivals import with_lake_names, convert_sas_dates
from landfall.plans.codes import with_country
from landfall.session import defaults
from landfall.sources.versioned import VersionedTables
from landfall.streaming.dedup import deduplicate_stream
from landfall.streaming.feeds import ROCKSDB_STATE_CONF, publish_summary

COUNTRY_TABLE = "arrivals_by_country"
WINDOW_TABLE = "port_windows"
WINDOW_WEEKS = 4
LATE_AFTER_DAYS = 30


def count_by_country(
    arrivals: DataFrame, label_lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Publish the count of distinct arrival ids per year, month and country of residence."""
    records_df = with_lake_names(arrivals).filter("cic_id IS NOT NULL")
    enriched_df = with_country(records_df, label_lines).select(
        "cic_id", "year", "month", "country"
    )
    counts_df = (
        deduplicate_stream(enriched_df)
        .groupBy("year", "month", "country")
        .agg(count("*").alias("number_of_arrivals"))
    )
    with defaults(arrivals.sparkSession, ROCKSDB_STATE_CONF):
        return publish_summary(counts_df, root, COUNTRY_TABLE, every)


def read_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest counts published by ``count_by_country``."""
    return VersionedTables(spark, root).read(COUNTRY_TABLE)


def port_windows(arrivals: DataFrame) -> DataFrame:
    """Count records per port in four-week sliding windows of arrival date, starting each Monday.

    Windows are derived from dates because Spark's built-in windows are aligned to UTC timestamps.
    """
    dated_df = convert_sas_dates(with_lake_names(arrivals)).filter(
        "arrival_date IS NOT NULL"
    )
    delay_days = datediff(year_first_date("date_logged"), "arrival_date")
    window_starts_sql = ", ".join(
        f"date_sub(monday, {7 * week})" for week in range(WINDOW_WEEKS)
    )
    return (
        dated_df.withColumns(
            {"monday": trunc("arrival_date", "week"), "delay": delay_days}
        )
        .withColumn("window_start", expr(f"explode(array({window_starts_sql}))"))
        .groupBy("port", "window_start")
        .agg(
            expr(f"date_add(window_start, {7 * WINDOW_WEEKS}) AS window_end"),
            expr("count(*) AS records"),
            expr("count_if(update_flag = 'U') AS corrections"),
            expr(f"count_if(delay > {LATE_AFTER_DAYS}) AS late_records"),
        )
    )


def monitor_ports(
    arrivals: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Publish ``port_windows``. State is one row per port and week, regardless of input volume."""
    return publish_summary(port_windows(arrivals), root, WINDOW_TABLE, every)


def read_port_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest windowed counts published by ``monitor_ports``."""
    return VersionedTables(spark, root).read(WINDOW_TABLE)
