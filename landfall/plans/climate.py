"""Extract temperature sites, parse their readings and compute monthly means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, isnotnull, when

from landfall.functions.dates import iso_date, month_start
from landfall.functions.geo import parse_compass_position
from landfall.functions.text import ColumnOrName, folded, in_list, number
from landfall.operators.columns import evaluate_once

SITE_KEY = ("city", "country", "latitude", "longitude")

# Lowercase spellings of the United States used in the temperature source.
US_ALIASES = ("usa", "us", "united states of america", "united states")


def is_domestic(country: ColumnOrName) -> Column:
    """Return whether a country is the US, ignoring case and surrounding whitespace."""
    return in_list(folded(country), US_ALIASES)


def distinct_sites(temperatures: DataFrame) -> DataFrame:
    """Return the distinct sites with a ``position``, which is null for invalid coordinates."""
    sites = temperatures.select(*SITE_KEY).toDF(*SITE_KEY).distinct()
    return sites.withColumn(
        "position", evaluate_once(parse_compass_position("latitude", "longitude"))
    )


def parse_readings(temperatures: DataFrame) -> DataFrame:
    """Parse each row into its site, ``day`` and ``temperature`` (null if either fails to parse).

    Drop the nulls after aggregating: a filter here would make Spark parse each row twice.
    """
    readings = temperatures.select(*SITE_KEY, iso_date("obs_date"), "avg_temp").toDF(
        *SITE_KEY, "day", "text"
    )
    return readings.withColumn(
        "temperature", when(isnotnull("day"), number("text"))
    ).drop("text")


def monthly_means(temperatures: DataFrame) -> DataFrame:
    """Average ``temperature`` per site and ``month_start``, omitting months with no valid reading."""
    return (
        parse_readings(temperatures)
        .groupBy(*SITE_KEY, month_start("day").alias("month_start"))
        .agg(avg("temperature").alias("temperature"))
        .filter("temperature IS NOT NULL")
    )


def monthly_temperatures(temperatures: DataFrame) -> DataFrame:
    """Return monthly means per site after dropping exact duplicates; revised readings all count."""
    return monthly_means(temperatures.distinct())


def port_city_months(temperatures: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the US site count and mean temperature per normalized port ``city`` and month.

    The few hundred port entries are broadcast to filter the readings before any shuffle.
    """
    port_cities = broadcast(ports.select(folded("port_city").alias("port_city")))
    port_readings = temperatures.filter(is_domestic("Country")).join(
        port_cities, folded("City") == col("port_city"), "left_semi"
    )
    return (
        monthly_temperatures(port_readings)
        .groupBy(folded("city").alias("city"), "month_start")
        .agg(count("*").alias("sites"), avg("temperature").alias("temperature"))
    )
