"""Reports on temperature gaps, anomalies, trends, travel correlation and sites near airports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, count, expr, lead, month, year

from landfall.functions.dates import to_month_index
from landfall.functions.geo import coordinate_position
from landfall.functions.text import folded
from landfall.operators.columns import evaluate_once
from landfall.operators.proximity import join_nearest_within_radius
from landfall.plans.airports import filter_airports_with_id
from landfall.plans.climate import (
    SITE_KEY,
    monthly_means,
    monthly_temperatures,
    parse_readings,
    distinct_sites,
)
from landfall.reports.countries import monthly_arrivals_by_country

MIN_YEARS = 5
MIN_PAIRED_MONTHS = 6

# Floating-point tolerance: summation order alone can shift means of equal readings by this much.
TEMPERATURE_NOISE = 1e-12


def temperature_gaps(temperatures: DataFrame) -> DataFrame:
    """Find each site's gaps: consecutive months with no reading between two observed months."""
    observed_months = monthly_means(temperatures).withColumnRenamed(
        "month_start", "month"
    )
    next_month = lead("month").over(Window.partitionBy(*SITE_KEY).orderBy("month"))
    return (
        observed_months.withColumn("next_month", next_month)
        .select(
            *SITE_KEY,
            add_months("month", 1).alias("gap_start"),
            add_months("next_month", -1).alias("gap_end"),
            (to_month_index("next_month") - to_month_index("month") - 1).alias(
                "months"
            ),
        )
        .filter("months > 0")
    )


def temperature_anomalies(
    temperatures: DataFrame, threshold_degrees: float = 5.0
) -> DataFrame:
    """Find months more than ``threshold_degrees`` from the site's mean for that calendar month.

    The baseline requires at least five years of data.
    """
    calendar_month_window = Window.partitionBy(*SITE_KEY, "calendar_month")
    return (
        monthly_temperatures(temperatures)
        .withColumn("calendar_month", month("month_start"))
        .select(
            *SITE_KEY,
            "month_start",
            "temperature",
            avg("temperature").over(calendar_month_window).alias("normal"),
            count("*").over(calendar_month_window).cast("int").alias("years"),
        )
        .filter(
            f"years >= {MIN_YEARS} AND abs(temperature - normal) > {threshold_degrees}"
        )
    )


def temperature_trend(temperatures: DataFrame) -> DataFrame:
    """Compute each site's trend per decade, using only complete years to avoid seasonal bias."""
    complete_years = (
        monthly_temperatures(temperatures)
        .groupBy(*SITE_KEY, year("month_start").alias("year"))
        .agg(avg("temperature").alias("mean"), count("*").alias("months"))
        .filter("months = 12")
    )
    return (
        complete_years.groupBy(*SITE_KEY)
        .agg(
            expr("CAST(count(*) AS INT) AS years"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("avg(mean) AS mean_temp"),
            expr("10 * regr_slope(mean, year) AS trend_per_decade"),
        )
        .filter(f"years >= {MIN_YEARS}")
    )


def temperature_coverage(deduplicated_readings: DataFrame) -> DataFrame:
    """Summarize a stored table's readings, sites and temperature range per country and year."""
    return (
        parse_readings(deduplicated_readings)
        .groupBy(*SITE_KEY, year("day").alias("year"))
        .agg(
            *[
                expr(f"{name}(temperature) AS {name}")
                for name in ("count", "sum", "min", "max")
            ]
        )
        .filter("count > 0")
        .groupBy("country", "year")
        .agg(
            expr("sum(count) AS readings"),
            expr("count(*) AS sites"),
            expr("min(min) AS min_temp"),
            expr("max(max) AS max_temp"),
            expr("sum(sum) / sum(count) AS mean_temp"),
        )
    )


def home_climate_correlation(
    arrivals: DataFrame, label_lines: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Correlate monthly arrivals from each country with that country's mean temperature."""
    country_arrivals = (
        monthly_arrivals_by_country(arrivals, label_lines)
        .groupBy(folded("country").alias("country"), "month_start")
        .agg(F.sum("arrivals").alias("count"))
    )
    country_temperatures = (
        monthly_temperatures(temperatures)
        .groupBy(folded("country").alias("country"), "month_start")
        .agg(avg("temperature").alias("temperature"))
    )
    # Spark's corr fails with a divide-by-zero error when a series is constant.
    correlation_expr = f"""if(
        max(temperature) - min(temperature) > {TEMPERATURE_NOISE} AND max(count) > min(count),
        covar_pop(count, temperature) / (stddev_pop(count) * stddev_pop(temperature)),
        NULL
    )"""
    return (
        country_arrivals.join(country_temperatures, ["country", "month_start"])
        .groupBy("country")
        .agg(
            expr("CAST(count(*) AS INT) AS months"),
            expr("sum(count) AS arrivals"),
            expr("avg(temperature) AS mean_temp"),
            expr(f"{correlation_expr} AS correlation"),
        )
        .filter(f"months >= {MIN_PAIRED_MONTHS}")
    )


def airport_nearest_site(
    airports: DataFrame, temperatures: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Find the nearest temperature site for each open US airport with valid coordinates.

    The site columns are null if there is no site within ``radius_km``.
    """
    airport_positions = (
        filter_airports_with_id(airports)
        .select("ident", "coordinates")
        .distinct()
        .withColumn("position", evaluate_once(coordinate_position("coordinates")))
        .filter("position IS NOT NULL")
    )
    sites = distinct_sites(temperatures).withColumnsRenamed(
        {name: f"site_{name}" for name in SITE_KEY}
    )
    return join_nearest_within_radius(airport_positions, sites, radius_km).drop(
        "position"
    )
