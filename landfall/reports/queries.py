"""Entry points that run each report on a snapshot of the raw sources in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.build import build_temp_lake
from landfall.operators.rows import preview
from landfall.plans import airports, cities
from landfall.plans.star import dim_countries, fact_immigration, traveller_rows
from landfall.reports import climate, countries, daily, ports, sketches, star, stays
from landfall.sources.parquet import stage_table
from landfall.sources.raw import Snapshot
from landfall.sources.scratch import materialize, scratch_path


def arrivals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary lake and count arrivals by year, month and country of residence."""
    lake = build_temp_lake(Snapshot(spark, data_dir), *star.STAR_TABLES)
    return star.stored_arrivals_by_country(lake)


def arrivals_sql(
    spark: SparkSession, data_dir: str, statement: str = star.KNOWN_RESIDENCE_SQL
) -> DataFrame:
    """Run a SQL query on the star schema. The default counts arrivals with a known residence."""
    lake = build_temp_lake(Snapshot(spark, data_dir), *star.STAR_TABLES)
    return star.run_sql(
        spark, {table: lake.read(table) for table in star.STAR_TABLES}, statement
    )


def join_inner_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join arrivals to their traveller attributes and country of residence."""
    snapshot = Snapshot(spark, data_dir)
    # Materialize the fact table so Spark can split skewed join partitions (ids with many travellers).
    fact = materialize(fact_immigration(snapshot.arrivals))
    travellers = traveller_rows(snapshot.arrivals).distinct()
    return star.join_star_schema(fact, travellers, dim_countries(snapshot.label_lines))


def arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by month and year."""
    return star.arrivals_by_month(fact_immigration(Snapshot(spark, data_dir).arrivals))


def first_groups(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of the monthly report, ordered by month and then year."""
    return arrivals_by_month(spark, data_dir).orderBy("month", "year").limit(size)


def preview_rows(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the first ``size`` rows of the fact table, ordered by arrival id."""
    return preview(
        fact_immigration(Snapshot(spark, data_dir).arrivals), ["cic_id"], size
    )


def arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival counts with a 7-day moving average and year-to-date total."""
    return daily.arrivals_by_day(fact_immigration(Snapshot(spark, data_dir).arrivals))


def port_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in each port's daily arrivals relative to its trailing 28-day baseline."""
    return daily.port_daily_spikes(Snapshot(spark, data_dir).arrivals)


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors present per destination state and day."""
    return daily.visitors_present_daily(Snapshot(spark, data_dir).arrivals)


def top_countries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten countries of residence by arrival count."""
    snapshot = Snapshot(spark, data_dir)
    return countries.top_countries_by_month(snapshot.arrivals, snapshot.label_lines)


def arrivals_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly arrivals per country."""
    snapshot = Snapshot(spark, data_dir)
    return countries.arrivals_growth(snapshot.arrivals, snapshot.label_lines)


def visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by country, visa class, age band and gender."""
    snapshot = Snapshot(spark, data_dir)
    return countries.visitor_profile(snapshot.arrivals, snapshot.label_lines)


def birth_residence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per pair of differing birth and residence countries."""
    snapshot = Snapshot(spark, data_dir)
    return countries.birth_residence_flows(snapshot.arrivals, snapshot.label_lines)


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics by visa type and mode of arrival."""
    return stays.stay_length_stats(Snapshot(spark, data_dir).arrivals)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 length of stay per port."""
    return stays.approx_stay_quantiles(Snapshot(spark, data_dir).arrivals)


def overstay_rates(
    spark: SparkSession, data_dir: str, report_day: date = date(2016, 12, 31)
) -> DataFrame:
    """Compute the rate of late or missing departures by country and visa type."""
    snapshot = Snapshot(spark, data_dir)
    return stays.overstay_rates(snapshot.arrivals, snapshot.label_lines, report_day)


def repeat_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered travellers who return in each month after their first arrival."""
    return stays.repeat_visit_cohorts(Snapshot(spark, data_dir).arrivals)


def airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passengers, flights and market share per port and airline."""
    return ports.airline_share(Snapshot(spark, data_dir).arrivals)


def port_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly air arrivals per port and join them to airports on the port code."""
    snapshot = Snapshot(spark, data_dir)
    return ports.port_airport_traffic(snapshot.arrivals, snapshot.airports)


def port_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each port to a city in the demographics data and add its arrival count."""
    snapshot = Snapshot(spark, data_dir)
    return ports.port_city_match(
        snapshot.arrivals, snapshot.label_lines, snapshot.demographics
    )


def port_month_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly port arrivals to the city's observed and long-term mean monthly temperatures."""
    snapshot = Snapshot(spark, data_dir)
    return ports.port_month_temperature(
        snapshot.arrivals, snapshot.label_lines, snapshot.temperatures
    )


def state_arrivals_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals per destination state relative to the population of its cities."""
    snapshot = Snapshot(spark, data_dir)
    return ports.state_arrivals_per_resident(snapshot.arrivals, snapshot.demographics)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per city, safe to join without double counting."""
    return cities.city_profile(Snapshot(spark, data_dir).demographics)


def airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per open US airport, with numeric coordinates and elevation."""
    return airports.airport_locations(Snapshot(spark, data_dir).airports)


def temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's ranges of consecutive months with no temperature reading."""
    return climate.temperature_gaps(Snapshot(spark, data_dir).temperatures)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to the site's climate normal for that calendar month."""
    return climate.temperature_anomalies(Snapshot(spark, data_dir).temperatures)


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature trend for each site with at least five complete years."""
    return climate.temperature_trend(Snapshot(spark, data_dir).temperatures)


def home_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate arrivals with the temperature in the country of residence."""
    snapshot = Snapshot(spark, data_dir)
    return climate.home_climate_correlation(
        snapshot.arrivals, snapshot.label_lines, snapshot.temperatures
    )


def airport_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest temperature site within 100 km of each open US airport."""
    snapshot = Snapshot(spark, data_dir)
    return climate.airport_nearest_site(snapshot.airports, snapshot.temperatures)


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and total distinct admissions per residence from staged sketches."""
    admission_sketches = sketches.build_admission_sketches(
        Snapshot(spark, data_dir).arrivals
    )
    return sketches.estimate_distinct_admissions(
        stage_table(admission_sketches, scratch_path(spark))
    )


def approx_frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which flights account for at least 0.1% of all air arrival records."""
    return sketches.frequent_flights(Snapshot(spark, data_dir).arrivals)
