"""Basic DataFrame operations applied to a snapshot of the raw sources in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from landfall.operators import joins, rows
from landfall.plans import star
from landfall.plans.airports import filter_open_us_airports
from landfall.plans.arrivals import (
    rename_known_columns,
    with_lake_names,
    convert_sas_dates,
    with_stay_length,
)
from landfall.schemas import source_columns
from landfall.sources.extracts import select_valid_records
from landfall.sources.raw import Snapshot


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the population columns from the demographics data, keeping their source names."""
    return Snapshot(spark, data_dir).demographics.select(
        *source_columns("city_demography")
    )


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all arrival records with the data lake's column names."""
    return with_lake_names(Snapshot(spark, data_dir).arrivals)


def rename_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flight columns and rename them without requiring the full raw schema."""
    arrivals = Snapshot(spark, data_dir).arrivals
    return rename_known_columns(arrivals.select("fltno", "airline", "i94port", "cicid"))


def drop_leading_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the analyst extracts without the leading row index."""
    return select_valid_records(Snapshot(spark, data_dir).table("extract_lines"))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact columns, convert SAS day counts to dates and add the stay length."""
    facts = star.select_fact_columns(Snapshot(spark, data_dir).arrivals)
    return with_stay_length(convert_sas_dates(facts))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport records whose country is exactly ``US``."""
    return Snapshot(spark, data_dir).airports.filter("iso_country = 'US'")


def filter_and_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records for US airports that are not closed."""
    return filter_open_us_airports(Snapshot(spark, data_dir).airports)


def join_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller row's id, residence code and country name (null if unmatched)."""
    snapshot = Snapshot(spark, data_dir)
    travellers = star.traveller_rows(snapshot.arrivals).distinct()
    countries = star.dim_countries(snapshot.label_lines)
    joined = joins.join_numeric_code(travellers, "res", countries, "country")
    return joined.select("cic_id", "res", "country")


def join_left_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join fact rows to their flights; unmatched fact rows appear once."""
    arrivals = Snapshot(spark, data_dir).arrivals
    flights = star.flight_rows(arrivals).distinct()
    return joins.left_join_details(star.fact_immigration(arrivals), flights, "cic_id")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport records with exact duplicates removed."""
    return Snapshot(spark, data_dir).airports.distinct()


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate airports by identifier, keeping the minimum row for deterministic results."""
    return rows.deduplicate_by_key(Snapshot(spark, data_dir).airports, ["ident"])


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per arrival id, treating null ids as one group."""
    records = with_lake_names(Snapshot(spark, data_dir).arrivals)
    return records.groupBy("cic_id").agg(count("*").alias("row_count"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all arrival records."""
    return Snapshot(spark, data_dir).arrivals.agg(count("*").alias("row_count"))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct routes (port, airline, flight number) with deterministic surrogate keys."""
    records = with_lake_names(Snapshot(spark, data_dir).arrivals)
    return rows.distinct_with_ids(records.select("port", "airline", "flight_number"))
