"""Aggregate demographics, which repeat each city's metrics per race, to one typed row per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    length,
    levenshtein,
    sequence,
)

from landfall.functions.text import folded, number, whole_number
from landfall.operators.rows import asc_nulls_last, first_per_key

MAX_EDITS = 2
CITY_KEY = ("city", "state_code")
METRIC_COLUMNS = ("foreign_born", "veterans", "median_age", "household_size")


def city_figures(demographics: DataFrame) -> DataFrame:
    """Return each metric's maximum valid value per normalized ``city`` and ``state_code``."""
    cities = (
        _cast_demographics(demographics).groupBy(*CITY_KEY).agg(*_max_metric_exprs())
    )
    return cities.selectExpr(*CITY_KEY, "male + female AS population", *METRIC_COLUMNS)


def city_profile(demographics: DataFrame) -> DataFrame:
    """Return city metrics with the foreign-born share and the largest racial group."""
    race_metrics = (
        _cast_demographics(demographics)
        .groupBy(*CITY_KEY, "race")
        .agg(
            *_max_metric_exprs(), expr("max(if(race IS NULL, NULL, people)) AS people")
        )
    )
    cities = race_metrics.groupBy(*CITY_KEY).agg(
        *_max_metric_exprs(),
        expr("CAST(count(people) AS INT) AS races"),
        expr(
            "min_by(race, (-people, race)) FILTER (WHERE people IS NOT NULL) AS largest_race"
        ),
        expr("max(people) AS largest_race_count"),
    )
    return cities.withColumn("population", expr("male + female")).selectExpr(
        *CITY_KEY,
        "population",
        *METRIC_COLUMNS,
        "if(population > 0, foreign_born / population, NULL) AS foreign_born_share",
        "races",
        "largest_race",
        "largest_race_count",
    )


def match_closest_cities(
    ports: DataFrame, cities: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match each ``port_city`` to the closest city by Levenshtein distance (``edits``).

    The label file limits the number of ports, so they are broadcast to avoid shuffling the cities.
    Names are compared only within a state and when their lengths differ by at most ``max_edits``.
    """
    name_length = length("port_city")
    candidate_lengths = explode(
        sequence(name_length - max_edits, name_length + max_edits)
    )
    ports_by_length = ports.withColumns(
        {"state_code": col("port_state"), "length": candidate_lengths}
    )
    candidates = (
        cities.withColumn("length", length("city"))
        .join(broadcast(ports_by_length), ["state_code", "length"])
        .withColumn("edits", levenshtein("city", "port_city", max_edits))
        .filter("edits >= 0")
    )
    return first_per_key(
        candidates.drop("length"), ["port"], asc_nulls_last(["edits", "city"])
    )


def _cast_demographics(demographics: DataFrame) -> DataFrame:
    return demographics.select(
        folded("City").alias("city"),
        col("State Code").alias("state_code"),
        whole_number("Male Population").alias("male"),
        whole_number("Female Population").alias("female"),
        whole_number("Foreign-born").alias("foreign_born"),
        whole_number("Number of Veterans").alias("veterans"),
        number("Median Age").alias("median_age"),
        number("Average Household Size").alias("household_size"),
        col("Race").alias("race"),
        whole_number("Count").alias("people"),
    ).dropna(subset=CITY_KEY)


def _max_metric_exprs() -> list[Column]:
    return [
        expr(f"max({name}) AS {name}") for name in ("male", "female", *METRIC_COLUMNS)
    ]
