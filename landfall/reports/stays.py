"""Reports on length of stay, overstays and repeat visits."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from landfall.functions.dates import month_first_date, to_month_index, month_start
from landfall.functions.text import trim_whitespace
from landfall.operators.ranks import histogram, percentiles
from landfall.plans.arrivals import current_arrivals, with_stay_length
from landfall.plans.codes import with_country

# Accuracy for percentile_approx: the relative rank error per port is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def stay_length_stats(arrivals: DataFrame) -> DataFrame:
    """Compute arrival counts and length-of-stay statistics by visa type and mode.

    The mean and exact quantiles cover completed stays only.
    """
    latest_arrivals = current_arrivals(
        arrivals, "visatype", "mode", "arrival_date", "departure_date"
    )
    return (
        histogram(with_stay_length(latest_arrivals), ["visatype", "mode"], "days")
        .groupBy("visatype", "mode")
        .agg(
            expr("sum(rows) AS arrivals"),
            expr("coalesce(max(total), 0) AS completed"),
            expr("sum(CAST(days AS DOUBLE) * rows) / max(total) AS mean_days"),
            *percentiles("days", {"median_days": 50, "p90_days": 90}),
            expr("max(days) AS max_days"),
        )
    )


def approx_stay_quantiles(arrivals: DataFrame) -> DataFrame:
    """Count completed stays per port and estimate their p50, p90 and p99 length in days."""
    latest_arrivals = current_arrivals(
        arrivals, "port", "arrival_date", "departure_date"
    )
    quantiles = percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_stay_length(latest_arrivals)
        .filter("days IS NOT NULL")
        .groupBy("port")
        .agg(count("*").alias("stays"), quantiles.alias("days"))
        .selectExpr(
            "port",
            "stays",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def overstay_rates(
    arrivals: DataFrame, label_lines: DataFrame, report_day: date
) -> DataFrame:
    """Compute overstay rates by country and visa type as of ``report_day``.

    Only visitors due to leave before that date are included. They count as overstays if they
    left late or had no recorded departure by then.
    """
    latest_arrivals = current_arrivals(
        arrivals, "res", "visatype", "departure_date", "max_stay_date"
    )
    due_departures = latest_arrivals.select(
        "res",
        "visatype",
        month_first_date("max_stay_date").alias("until"),
        when(col("departure_date") <= report_day, col("departure_date")).alias(
            "left_on"
        ),
    ).filter(col("until") < report_day)
    return (
        with_country(due_departures, label_lines)
        .groupBy("country", "visatype")
        .agg(
            expr("count(*) AS due"),
            expr("count_if(left_on > until) AS left_late"),
            expr("count_if(left_on IS NULL) AS not_departed"),
        )
        .selectExpr("*", "(left_late + not_departed) / due AS overstay_rate")
    )


def repeat_visit_cohorts(arrivals: DataFrame) -> DataFrame:
    """Compute monthly return rates for cohorts of registered travellers by first arrival month."""
    traveller_months = (
        current_arrivals(arrivals, "INS_number", "arrival_date")
        .select(trim_whitespace("INS_number"), month_start("arrival_date"))
        .toDF("traveller", "month")
        .filter("traveller <> '' AND month IS NOT NULL")
        .groupBy("traveller", "month")
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("traveller"))
        )
    )
    month_offset = to_month_index("month") - to_month_index("cohort_month")
    # Every traveller arrives in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("travellers").over(Window.partitionBy("cohort_month"))
    return (
        traveller_months.groupBy("cohort_month", month_offset.alias("months_later"))
        .agg(count("*").alias("travellers"), F.sum("count").alias("arrivals"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "travellers / cohort_size AS share")
    )
