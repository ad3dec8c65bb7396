"""Traffic by port of entry and destination state, enriched with airport, city and climate data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    month,
    year,
)

from landfall.functions.dates import month_start
from landfall.functions.text import folded, without_leading_zeros
from landfall.plans.airports import airports_by_port
from landfall.plans.arrivals import IS_AIR_ARRIVAL, current_arrivals
from landfall.plans.cities import city_figures, match_closest_cities
from landfall.plans.climate import port_city_months
from landfall.plans.codes import build_port_lookup


def airline_share(arrivals: DataFrame) -> DataFrame:
    """Compute passengers, flights and share per port and airline, plus port concentration (HHI)."""
    flights = (
        current_arrivals(
            arrivals, "port", "airline", "mode", "arrival_date", "flight_number"
        )
        .filter(IS_AIR_ARRIVAL)
        .dropna(subset=["port", "airline"])
        .withColumn("flight_number", without_leading_zeros("flight_number"))
        .groupBy("port", "airline", "arrival_date", "flight_number")
        .count()
    )
    port_window = Window.partitionBy("port")
    return (
        flights.groupBy("port", "airline")
        .agg(
            expr("sum(count) AS passengers"),
            expr("count(arrival_date, flight_number) AS flights"),
        )
        .withColumn("share", col("passengers") / F.sum("passengers").over(port_window))
        .withColumn("concentration", F.sum(expr("share * share")).over(port_window))
    )


def port_airport_traffic(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Count yearly air arrivals per port, joined to one airport even if several share the code."""
    traffic = (
        current_arrivals(arrivals, "port", "mode", "arrival_date", "airline")
        .filter(IS_AIR_ARRIVAL)
        .dropna(subset=["port", "arrival_date"])
        .groupBy("port", year("arrival_date").alias("year"))
        .agg(count("*").alias("arrivals"), count_distinct("airline").alias("airlines"))
    )
    return traffic.join(airports_by_port(airports), "port", "left").selectExpr(
        *traffic.columns, "coalesce(airports, 0) AS airports", "ident", "name", "type"
    )


def port_city_match(
    arrivals: DataFrame, label_lines: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Fuzzy-match each port's label to a city name and add the port's arrival count."""
    ports = build_port_lookup(label_lines)
    matches = match_closest_cities(
        ports.withColumn("port_city", folded("port_city")), city_figures(demographics)
    ).selectExpr("port", "city AS matched_city", "edits", "population")
    traffic = (
        current_arrivals(arrivals, "port")
        .groupBy("port")
        .agg(count("*").alias("arrivals"))
    )
    return (
        ports.join(matches, "port", "left")
        .join(traffic, "port", "left")
        .fillna(0, ["arrivals"])
    )


def port_month_temperature(
    arrivals: DataFrame, label_lines: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Join monthly port arrivals to the city's observed and long-term mean monthly temperatures."""
    ports = build_port_lookup(label_lines)
    traffic = (
        current_arrivals(arrivals, "port", "arrival_date")
        .dropna()
        .groupBy("port", month_start("arrival_date").alias("month_start"))
        .agg(count("*").alias("arrivals"))
        .join(broadcast(ports), "port")
        .withColumns(
            {"city": folded("port_city"), "calendar_month": month("month_start")}
        )
    )
    monthly_temperatures = port_city_months(temperatures, ports)
    normals = monthly_temperatures.groupBy(
        "city", month("month_start").alias("calendar_month")
    ).agg(
        expr("sum(temperature * sites) / sum(sites) AS normal"),
        # Collect one map entry per year so the readings are aggregated and joined only once.
        expr(
            "map_from_entries(collect_list((month_start, (sites, temperature)))) AS years"
        ),
    )
    return traffic.join(normals, ["city", "calendar_month"], "left").selectExpr(
        "port",
        "month_start",
        "port_city",
        "arrivals",
        "coalesce(years[month_start].sites, 0) AS sites",
        "years[month_start].temperature AS temperature",
        "normal",
    )


def state_arrivals_per_resident(
    arrivals: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute each state's arrivals per 100,000 city residents and its foreign-born share."""
    state_arrivals = (
        current_arrivals(arrivals, "address")
        .dropna()
        .groupBy(col("address").alias("state_code"))
        .agg(count("*").alias("arrivals"))
    )
    filter_clause = "FILTER (WHERE population > 0 AND foreign_born IS NOT NULL)"
    state_demographics = (
        city_figures(demographics)
        .groupBy("state_code")
        .agg(
            expr("count(*) AS cities"),
            expr("sum(population) FILTER (WHERE population > 0) AS population"),
            expr(
                f"sum(foreign_born) {filter_clause} / sum(population) {filter_clause} AS share"
            ),
        )
    )
    return state_arrivals.join(state_demographics, "state_code", "full").selectExpr(
        "state_code",
        "coalesce(arrivals, 0) AS arrivals",
        "coalesce(cities, 0) AS cities",
        "population",
        "share AS foreign_born_share",
        "1e5 * coalesce(arrivals, 0) / population AS arrivals_per_100k",
    )
