"""Builders for the ten star schema tables, each a pure function of its raw source."""

from pyspark.sql import DataFrame

from landfall.operators.rows import (
    distinct_with_ids,
    deduplicate_by_key,
    stored_distinct_with_ids,
)
from landfall.operators.sieve import reduce_duplicates
from landfall.plans.airports import filter_open_us_airports
from landfall.plans.arrivals import (
    rename_known_columns,
    with_lake_names,
    convert_sas_dates,
)
from landfall.plans.codes import build_port_lookup
from landfall.schemas import source_columns
from landfall.sources.extracts import select_valid_records
from landfall.sources.labels import code_labels, country_lines

FACT_COLUMNS = source_columns("fact_immigration")


def select_fact_columns(arrivals: DataFrame) -> DataFrame:
    """Select the fact table columns, leaving dates as SAS day counts."""
    return with_lake_names(arrivals).select(*FACT_COLUMNS)


def choose_fact_rows(candidates: DataFrame) -> DataFrame:
    """Deduplicate by ``cic_id``, keeping the row that sorts first so rebuilds are deterministic."""
    return deduplicate_by_key(candidates, ["cic_id"])


def fact_immigration(arrivals: DataFrame, stored: bool = False) -> DataFrame:
    """Build one row per arrival id (null counts as one): period, parsed dates, mode and visa type.

    With ``stored``, arrivals are scanned more than once so that only duplicates are shuffled.
    """
    candidates = select_fact_columns(arrivals)
    if stored:
        return convert_sas_dates(
            reduce_duplicates(candidates, ["cic_id"], choose_fact_rows)
        )
    return convert_sas_dates(choose_fact_rows(candidates))


def facts_from_extracts(lines: DataFrame) -> DataFrame:
    """Return the fact columns, file name and line number of each valid extract line."""
    records = rename_known_columns(select_valid_records(lines))
    return convert_sas_dates(records.select("file_name", "line_no", *FACT_COLUMNS))


def traveller_rows(arrivals: DataFrame) -> DataFrame:
    """Select the traveller columns of every record."""
    return with_lake_names(arrivals).select(*source_columns("dim_immigrants"))


def flight_rows(arrivals: DataFrame) -> DataFrame:
    """Select the flight columns of every record."""
    return with_lake_names(arrivals).select(*source_columns("dim_flight_details"))


def dim_immigrants(arrivals: DataFrame, stored: bool = False) -> DataFrame:
    """Return the distinct personal attributes per arrival, keeping all conflicting versions.

    ``stored`` works as in ``fact_immigration`` and does not affect the output rows or ids.
    """
    travellers = traveller_rows(arrivals)
    return (
        stored_distinct_with_ids(travellers)
        if stored
        else distinct_with_ids(travellers)
    )


def dim_flight_details(arrivals: DataFrame, stored: bool = False) -> DataFrame:
    """Return distinct flight numbers and airlines per arrival, built like ``dim_immigrants``."""
    flights = flight_rows(arrivals)
    return stored_distinct_with_ids(flights) if stored else distinct_with_ids(flights)


def dim_countries(label_lines: DataFrame, span: range | None = None) -> DataFrame:
    """Return country names by code, from a line range of the label file."""
    return distinct_with_ids(
        code_labels(country_lines(label_lines, span)).toDF("code", "country")
    )


def dim_cities(label_lines: DataFrame, span: range | None = None) -> DataFrame:
    """Return the city and state of each port code, from a line range of the label file."""
    return distinct_with_ids(
        build_port_lookup(label_lines, span).toDF("code", "city", "state")
    )


def city_demography(demographics: DataFrame) -> DataFrame:
    """Return the distinct population counts per city and race, as strings."""
    return _distinct_rows(demographics, "city_demography")


def city_stats(demographics: DataFrame) -> DataFrame:
    """Return the distinct median ages, household sizes and group counts per city, as strings."""
    return _distinct_rows(demographics, "city_stats")


def airports_dim(airports: DataFrame) -> DataFrame:
    """Return the distinct names and codes of open US airports."""
    return _distinct_rows(filter_open_us_airports(airports), "airports_dim")


def airports_stats(airports: DataFrame) -> DataFrame:
    """Return the distinct elevations and coordinates of open US airports, as strings."""
    return _distinct_rows(filter_open_us_airports(airports), "airports_stats")


def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """Drop exact duplicates from the temperature source, regardless of its schema."""
    return temperatures.distinct()


def _distinct_rows(source: DataFrame, table: str) -> DataFrame:
    return source.select(*source_columns(table)).distinct()
