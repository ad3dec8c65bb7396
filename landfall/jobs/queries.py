"""Entry points that run the batch jobs on a snapshot of the raw sources in ``data_dir``.

Unless noted otherwise, each writes its table to scratch storage and returns the stored copy.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import channels, corrections, publish
from landfall.jobs.build import build_temp_lake
from landfall.plans.star import facts_from_extracts
from landfall.sources.lake import Lake
from landfall.sources.raw import Snapshot
from landfall.sources.scratch import scratch_path


def _build_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return build_temp_lake(Snapshot(spark, data_dir), table).read(table)


def fact_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per arrival id with its period, converted dates, mode and visa type."""
    return _build_table(spark, data_dir, "fact_immigration")


def dim_immigrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct personal attributes of each arrival, with a surrogate key."""
    return _build_table(spark, data_dir, "dim_immigrants")


def dim_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flights of each arrival, with a surrogate key."""
    return _build_table(spark, data_dir, "dim_flight_details")


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country names by code."""
    return _build_table(spark, data_dir, "dim_countries")


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and state of each port code."""
    return _build_table(spark, data_dir, "dim_cities")


def city_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct population figures by city and race."""
    return _build_table(spark, data_dir, "city_demography")


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct median ages, household sizes and group counts of each city."""
    return _build_table(spark, data_dir, "city_stats")


def airports_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and codes of open US airports."""
    return _build_table(spark, data_dir, "airports_dim")


def airports_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elevations and coordinates of open US airports."""
    return _build_table(spark, data_dir, "airports_stats")


def consolidate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by month and country, in total and per channel (Parquet, SAS, extracts)."""
    snapshot = Snapshot(spark, data_dir)
    channel_dfs = (
        snapshot.arrivals,
        snapshot.table("sas_files"),
        snapshot.table("extract_lines"),
    )
    result = channels.consolidate_arrivals(
        *channel_dfs, snapshot.label_lines, Lake.temporary(spark)
    )
    return result.arrivals_by_country


def extract_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with converted dates from valid analyst extract lines; not stored."""
    return facts_from_extracts(Snapshot(spark, data_dir).table("extract_lines"))


def iso_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival record's four dates as ISO strings for export; not stored."""
    return publish.format_iso_dates(Snapshot(spark, data_dir).arrivals)


def arrival_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of corrections to each arrival."""
    return corrections.write_history(
        Snapshot(spark, data_dir).arrivals, scratch_path(spark)
    )


def arrivals_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2016, 6, 30)
) -> DataFrame:
    """Return each arrival as of the end of ``day``, to reproduce a point-in-time report."""
    return corrections.get_versions_as_of(arrival_versions(spark, data_dir), day)


def publish_arrivals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish arrivals with their countries and the port's airport, population and temperature."""
    return publish.publish_enriched(Snapshot(spark, data_dir), scratch_path(spark))


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals for every combination of month, residence, mode and visa type."""
    return publish.publish_cube(Snapshot(spark, data_dir), scratch_path(spark))


def sample_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of each month's arrivals and export it as a CSV extract."""
    sample = publish.export_sample(
        Snapshot(spark, data_dir).arrivals, scratch_path(spark)
    )
    return sample.select("cic_id", "year", "month", "port", "visatype", "stratum_size")
