"""Open US airports, their positions and their port codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from landfall.functions.geo import coordinate_position
from landfall.functions.text import whole_number
from landfall.operators.rows import min_row

# Exact matches only. A null country or type makes the predicate null, which also drops the row.
IS_OPEN_US_AIRPORT = "iso_country = 'US' AND type <> 'closed'"


def filter_open_us_airports(airports: DataFrame) -> DataFrame:
    """Return records for US airports that are not closed."""
    return airports.filter(IS_OPEN_US_AIRPORT)


def filter_airports_with_id(airports: DataFrame) -> DataFrame:
    """Return records for open US airports with a non-null identifier."""
    return filter_open_us_airports(airports).filter("ident IS NOT NULL")


def airport_locations(airports: DataFrame) -> DataFrame:
    """Return one typed row per open US airport, preferring records with valid coordinates."""
    preferred_row = min_row("unplaced", "coordinates", "elevation_ft", "name")
    elevation = whole_number("best.elevation_ft").alias("elevation_ft")
    return (
        filter_airports_with_id(airports)
        .distinct()
        .withColumn("unplaced", coordinate_position("coordinates").isNull())
        .groupBy("ident")
        .agg(preferred_row.alias("best"), count("*").alias("versions"))
        .withColumn("position", coordinate_position("best.coordinates"))
        .select("ident", "best.name", elevation, "position.*", "versions")
    )


def airports_by_port(airports: DataFrame) -> DataFrame:
    """Return one row per ``port`` code with its ``airports`` count and minimum airport record.

    Airports can share a code and records can be duplicated, so joining the raw records would fan
    out arrivals.
    """
    return (
        filter_airports_with_id(airports)
        .filter("iata_code IS NOT NULL")
        .groupBy(col("iata_code").alias("port"))
        .agg(
            min_row("ident", "name", "type").alias("best"),
            count_distinct("ident").alias("n"),
        )
        .selectExpr("port", "n AS airports", "best.ident", "best.name", "best.type")
    )
