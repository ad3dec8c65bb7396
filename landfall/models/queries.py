"""Entry points that run the models on a snapshot of the raw sources in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from landfall.models import (
    destination,
    flows,
    forecast,
    gap_filling,
    linkage,
    places,
    segments,
    stay_length,
)
from landfall.sources.raw import Snapshot
from landfall.sources.scratch import scratch_path


def link_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traveller ID to each arrival, so that people can be counted instead of trips."""
    return linkage.link_travellers(Snapshot(spark, data_dir).arrivals)


def airport_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports listed under multiple identifiers within 500 metres of each other."""
    return linkage.airport_duplicate_clusters(Snapshot(spark, data_dir).airports)


def conform_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each port, city, temperature site and airport to a conformed place."""
    return places.conform_places(Snapshot(spark, data_dir))


def place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conformed place with its port, city, temperature site and airport counts."""
    return places.build_place_dimension(conform_places(spark, data_dir))


def allocate_unknown_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrivals by residence and state, allocating incomplete records proportionally."""
    return flows.allocate_unknown_flows(Snapshot(spark, data_dir).arrivals)


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five demographic segments."""
    return segments.city_segments(Snapshot(spark, data_dir).demographics)


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual length of each held-out stay."""
    return stay_length.predict_stay_lengths(
        Snapshot(spark, data_dir).arrivals
    ).predictions


def destination_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination state of each arrival that is held out or missing a state."""
    return destination.predict_destinations(
        Snapshot(spark, data_dir).arrivals
    ).predictions


def arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual arrivals per port for the last 28 days of data."""
    return forecast.forecast_arrivals(Snapshot(spark, data_dir).arrivals).predictions


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature for each site's missing and held-out months."""
    temperatures = Snapshot(spark, data_dir).temperatures
    return gap_filling.fill_temperature_gaps(
        temperatures, scratch_path(spark)
    ).predictions
