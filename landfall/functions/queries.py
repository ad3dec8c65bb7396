"""Queries that apply the column functions to a snapshot of the raw sources in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lower

from landfall.functions import dates, text
from landfall.operators.rows import union_with_label
from landfall.sources.raw import Snapshot


def sas_days_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw SAS arrival and departure values with the converted dates."""
    return Snapshot(spark, data_dir).arrivals.select(
        "cicid",
        "arrdate",
        "depdate",
        dates.sas_days_to_date("arrdate").alias("arrival_date"),
        dates.sas_days_to_date("depdate").alias("departure_date"),
    )


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct country names in the temperature data with lowercase and normalized forms."""
    spellings_df = (
        Snapshot(spark, data_dir)
        .temperatures.selectExpr("Country AS spelling")
        .distinct()
    )
    return spellings_df.select(
        "spelling",
        lower("spelling").alias("lowered"),
        text.folded("spelling").alias("folded"),
    )


def split_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each airport's coordinates into longitude and latitude strings."""
    return Snapshot(spark, data_dir).airports.select(
        "ident",
        text.split_field("coordinates", 0).alias("longitude_text"),
        text.split_field("coordinates", 1).alias("latitude_text"),
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visa type, label key and label value after stripping whitespace and quotes."""
    snapshot = Snapshot(spark, data_dir)
    entries_df = snapshot.label_lines.filter("contains(line, '=')")
    values_by_source = {
        "visatype": snapshot.arrivals.selectExpr("visatype AS value"),
        "label_entry": entries_df.selectExpr("explode(split(line, '=')) AS value"),
    }
    stripped_df = union_with_label(values_by_source, "origin").withColumn(
        "value", text.strip_quotes("value")
    )
    return stripped_df.groupBy("origin", "value").agg(count("*").alias("row_count"))
