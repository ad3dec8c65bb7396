"""Reports on the lake's star schema: the fact table and its traveller and country dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from landfall.functions.text import NUMBER_PATTERN
from landfall.operators.joins import join_numeric_code
from landfall.sources.lake import Lake

STAR_TABLES = ("fact_immigration", "dim_immigrants", "dim_countries")

KNOWN_RESIDENCE_SQL = f"""
SELECT f.year, f.month, c.country, count(f.cic_id) AS number_of_arrivals
FROM fact_immigration f
JOIN dim_immigrants i ON i.cic_id = f.cic_id
JOIN dim_countries c ON c.code RLIKE r'{NUMBER_PATTERN}' AND try_cast(c.code AS DOUBLE) = i.res
GROUP BY f.year, f.month, c.country
"""


def arrivals_by_country(
    fact: DataFrame,
    immigrants: DataFrame,
    countries: DataFrame,
    *extra_group_columns: str,
) -> DataFrame:
    """Count arrivals by year, month and country of residence (null if unknown).

    An id counts once per matching traveller row. Traveller rows are pre-aggregated by id and
    residence to avoid join skew from ids with many rows. ``extra_group_columns`` lists additional
    fact columns to group by.
    """
    traveller_counts = (
        immigrants.filter("cic_id IS NOT NULL")
        .groupBy("cic_id", "res")
        .agg(count("*").alias("travellers"))
    )
    group_columns = "year", "month", *extra_group_columns
    arrivals = fact.select("cic_id", *group_columns).join(
        traveller_counts.hint("merge"), "cic_id", "left"
    )
    counts_by_code = arrivals.groupBy(*group_columns, "res").agg(
        expr("sum(coalesce(travellers, 1)) AS arrivals")
    )
    return (
        join_numeric_code(counts_by_code, "res", countries, "country")
        .groupBy(*group_columns, "country")
        .agg(F.sum("arrivals").alias("number_of_arrivals"))
    )


def stored_arrivals_by_country(lake: Lake) -> DataFrame:
    """Run ``arrivals_by_country`` on the tables stored in the lake."""
    return arrivals_by_country(*map(lake.read, STAR_TABLES))


def join_star_schema(
    fact: DataFrame, immigrants: DataFrame, countries: DataFrame
) -> DataFrame:
    """Inner-join each arrival to all of its traveller rows with a known country of residence."""
    travellers = join_numeric_code(immigrants, "res", countries, "country", "inner")
    return fact.join(travellers, "cic_id").select(
        *("cic_id", "year", "month", "arrival_date", "visatype"),
        *("res", "age", "gender", "address", "country"),
    )


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register each table as a temporary view under its name and run the SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def arrivals_by_month(fact: DataFrame) -> DataFrame:
    """Count non-null arrival ids by month and year, excluding rows with a null month or year."""
    return (
        fact.dropna(subset=["month", "year"])
        .groupBy("month", "year")
        .agg(count("cic_id").alias("number_of_arrivals"))
    )
