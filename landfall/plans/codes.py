"""Lookups that map the country and port codes of arrival records to names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by

from landfall.functions.text import number, split_field
from landfall.sources.labels import (
    code_labels,
    country_lines,
    parse_entries,
    port_lines,
)


def build_country_lookup(label_lines: DataFrame) -> DataFrame:
    """Map each numeric ``code`` to one ``country``, with at most one row per country line."""
    return (
        parse_entries(country_lines(label_lines))
        .groupBy(number("code").alias("code"))
        .agg(max_by("label", "line_no").alias("country"))
    )


def with_country(
    df: DataFrame,
    label_lines: DataFrame,
    code_col: str = "res",
    output_col: str = "country",
) -> DataFrame:
    """Add the country name for each code, or null if unmatched. No rows are dropped or duplicated.

    The line range limits the size of the lookup, so it is always safe to broadcast.
    """
    return df.join(
        broadcast(build_country_lookup(label_lines).toDF(code_col, output_col)),
        code_col,
        "left",
    )


def build_port_lookup(label_lines: DataFrame, span: range | None = None) -> DataFrame:
    """Map each ``port`` code to the ``port_city`` and ``port_state`` in its ``CITY, ST`` label.

    There is at most one row per line of the range, 659 by default.
    """
    return code_labels(port_lines(label_lines, span)).select(
        col("code").alias("port"),
        split_field("label", 0).alias("port_city"),
        split_field("label", 1).alias("port_state"),
    )
