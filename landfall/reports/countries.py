"""Arrival reports by country. Arrivals are deduplicated to the latest version of each record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
)

from landfall.functions.dates import to_month_index, month_start
from landfall.functions.text import folded
from landfall.plans.arrivals import current_arrivals
from landfall.plans.codes import with_country

CUBE_DIMENSIONS = ("month_start", "country", "mode", "visatype")


def monthly_arrivals_by_country(
    arrivals: DataFrame, label_lines: DataFrame
) -> DataFrame:
    """Count dated arrivals by ``country`` of residence (null if unmapped) and ``month_start``."""
    dated_arrivals = current_arrivals(arrivals, "res", "arrival_date").filter(
        "arrival_date IS NOT NULL"
    )
    return (
        with_country(dated_arrivals, label_lines)
        .groupBy("country", month_start("arrival_date").alias("month_start"))
        .agg(count("*").alias("arrivals"))
    )


def top_countries_by_month(
    arrivals: DataFrame, label_lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top ``top_n`` countries per month with their share of the monthly total.

    The total includes arrivals with an unmapped country.
    """
    month_window = Window.partitionBy("month_start")
    rank = row_number().over(month_window.orderBy(desc("arrivals"), "country"))
    return (
        monthly_arrivals_by_country(arrivals, label_lines)
        .withColumn("share", col("arrivals") / F.sum("arrivals").over(month_window))
        .filter("country IS NOT NULL")
        .select("month_start", rank.alias("place"), "country", "arrivals", "share")
        .filter(col("place") <= top_n)
    )


def arrivals_growth(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly arrivals per country."""
    country_window = Window.partitionBy("country").orderBy("month_no")
    prior_period_columns = {
        name: coalesce(
            F.sum("arrivals").over(country_window.rangeBetween(-lag, -lag)), lit(0)
        )
        for name, lag in (("previous_month", 1), ("previous_year", 12))
    }
    return (
        monthly_arrivals_by_country(arrivals, label_lines)
        .filter("country IS NOT NULL")
        .withColumn("month_no", to_month_index("month_start"))
        .withColumns(prior_period_columns)
        .drop("month_no")
        .selectExpr(
            "*",
            "try_divide(arrivals - previous_month, previous_month) AS month_growth",
            "try_divide(arrivals - previous_year, previous_year) AS year_growth",
        )
    )


def visitor_profile(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Count arrivals by country, visa class and ten-year age band, pivoted by gender."""
    age_band_sql = "if(age BETWEEN 0 AND 120, least(CAST(floor(age) DIV 10 * 10 AS INT), 80), NULL)"
    # Pre-aggregate on the raw values so gender is normalized once per group instead of per row.
    profile_counts = (
        current_arrivals(arrivals, "res", "visa", "age", "gender")
        .groupBy("res", "visa", expr(age_band_sql).alias("age_band"), "gender")
        .count()
        .withColumn("gender", folded("gender"))
    )
    country_total = F.sum("arrivals").over(Window.partitionBy("country"))
    return (
        with_country(profile_counts, label_lines)
        .groupBy("country", "visa", "age_band")
        .agg(
            expr("sum(if(gender = 'f', count, 0)) AS female"),
            expr("sum(if(gender = 'm', count, 0)) AS male"),
            expr("sum(if(gender IN ('f', 'm'), 0, count)) AS other"),
            expr("sum(count) AS arrivals"),
        )
        .withColumn("share", col("arrivals") / country_total)
    )


def birth_residence_flows(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Count arrivals per pair of differing birth and residence countries, and its reverse pair."""
    counts_by_code = (
        current_arrivals(arrivals, "cit", "res").groupBy("cit", "res").count()
    )
    flows = with_country(counts_by_code, label_lines, "cit", "birth_country")
    flows = with_country(flows, label_lines, "res", "residence")
    pair_columns = "birth_country", "residence"
    bidirectional_total = F.sum("arrivals").over(
        Window.partitionBy(least(*pair_columns), greatest(*pair_columns))
    )
    residence_total = F.sum("arrivals").over(Window.partitionBy("residence"))
    return (
        flows.dropna(subset=pair_columns)
        .groupBy(*pair_columns)
        .agg(F.sum("count").alias("arrivals"))
        .withColumn("reverse_arrivals", bidirectional_total - col("arrivals"))
        .withColumn("share_of_residence", col("arrivals") / residence_total)
        .filter("birth_country <> residence")
    )


def arrivals_cube(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Count arrivals for all 16 grouping sets of month, country, mode and visa type.

    ``rolled_up`` is a bitmask of the omitted dimensions, from 8 for month to 1 for visa type.
    Rows are pre-aggregated at the finest grain, so the cube expands only those counts 16x.
    """
    latest_arrivals = current_arrivals(
        arrivals, "arrival_date", "res", "mode", "visatype"
    )
    base_counts = latest_arrivals.groupBy(
        month_start("arrival_date").alias("month_start"), "res", "mode", "visatype"
    ).count()
    return (
        with_country(base_counts, label_lines)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("arrivals"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "arrivals")
    )
