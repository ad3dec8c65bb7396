"""Daily time series. Windows run over daily aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    lead,
    lit,
    unix_date,
    when,
)

from landfall.plans.arrivals import current_arrivals
from landfall.sources.scratch import materialize

AVERAGE_DAYS = 7
BASELINE_DAYS = 28


def arrivals_by_day(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily arrival counts with a 7-day moving average and year-to-date total.

    The window is partitioned by year. Each partition also includes the last six days of the
    previous year, so the moving average is correct across year boundaries.
    """
    dated_arrivals = fact.filter("cic_id IS NOT NULL AND arrival_date IS NOT NULL")
    daily_counts = materialize(dated_arrivals.groupBy("arrival_date").count())
    start_sql = f"greatest(unix_date(first), unix_date(make_date(year, 1, 1)) - {AVERAGE_DAYS - 1})"
    end_sql = "least(unix_date(last), unix_date(make_date(year, 12, 31)))"
    date_spine = (
        daily_counts.selectExpr(
            "min(arrival_date) AS first", "max(arrival_date) AS last"
        )
        .selectExpr("*", "explode(sequence(year(first), year(last))) AS year")
        .selectExpr("year", f"explode(sequence({start_sql}, {end_sql})) AS day")
        .selectExpr("year", "date_from_unix_date(day) AS arrival_date")
    )
    year_window = Window.partitionBy("year").orderBy("arrival_date")
    is_in_year = expr("year(arrival_date) = year")
    return (
        date_spine.join(daily_counts, "arrival_date", "left")
        .withColumn("arrivals", expr("coalesce(count, 0)"))
        .withColumns(
            {
                "avg_7_days": avg("arrivals").over(
                    year_window.rowsBetween(1 - AVERAGE_DAYS, 0)
                ),
                "year_to_date": F.sum(when(is_in_year, col("arrivals"))).over(
                    year_window
                ),
            }
        )
        .filter(is_in_year)
        .selectExpr(
            "arrival_date",
            "weekofyear(arrival_date) AS iso_week",
            "weekday(arrival_date) + 1 AS weekday",
            "arrivals",
            "avg_7_days",
            "year_to_date",
        )
    )


def daily_arrivals_by_port(arrivals: DataFrame) -> DataFrame:
    """Count deduplicated arrivals by ``port`` and ``arrival_date``, excluding null keys."""
    return (
        current_arrivals(arrivals, "port", "arrival_date")
        .dropna()
        .groupBy("port", "arrival_date")
        .agg(count("*").alias("arrivals"))
    )


def port_daily_spikes(
    arrivals: DataFrame, spike_factor: int = 3, min_arrivals: int = 10
) -> DataFrame:
    """Flag days that reach ``min_arrivals`` and exceed ``spike_factor`` times the port's baseline.

    The baseline is the mean of the preceding 28 days, and is null until the dataset has that
    much history.
    """
    daily_counts = materialize(daily_arrivals_by_port(arrivals))
    first_arrival_date = daily_counts.select(F.min("arrival_date")).scalar()
    baseline_window = (
        Window.partitionBy("port")
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        daily_counts.withColumn(
            "has_history", datediff("arrival_date", first_arrival_date) >= BASELINE_DAYS
        )
        .withColumn("before", coalesce(F.sum("arrivals").over(baseline_window), lit(0)))
        .selectExpr(
            *daily_counts.columns,
            f"if(has_history, before / {BASELINE_DAYS}, NULL) AS baseline",
            # Compare integers so rounding error cannot flag a day exactly at the threshold.
            f"""has_history AND arrivals >= {min_arrivals}
                AND arrivals * {BASELINE_DAYS} > {spike_factor} * before AS is_spike""",
        )
    )


def visitors_present_daily(arrivals: DataFrame) -> DataFrame:
    """Count the visitors present per destination state and day, up to the last arrival date.

    Each stay contributes +1 on its arrival date and -1 on its departure date. The running sum of
    these deltas gives a state's visitor count without exploding each stay into daily rows.
    """
    latest_arrivals = current_arrivals(
        arrivals, "address", "arrival_date", "departure_date"
    )
    daily_deltas = (
        latest_arrivals.filter("arrival_date IS NOT NULL")
        .withColumn("stays", expr("if(departure_date <= arrival_date, 0, 1)"))
        .selectExpr(
            "address AS state",
            """stack(2, arrival_date, stays, stays, departure_date, -stays, NULL)
               AS (day, step, arrived)""",
        )
        .filter("day IS NOT NULL")
        .groupBy("state", "day")
        .agg(F.sum("step").alias("step"), F.sum("arrived").alias("arrived"))
    )
    daily_deltas = materialize(daily_deltas)
    last_arrival_date = (
        daily_deltas.filter("arrived IS NOT NULL").select(F.max("day")).scalar()
    )
    state_window = Window.partitionBy("state").orderBy("day")
    return (
        daily_deltas.withColumn("end", date_add(last_arrival_date, 1))
        .filter("day < end")
        .withColumn("present", F.sum("step").over(state_window))
        .withColumn("next_step", coalesce(lead("day").over(state_window), "end"))
        .filter("present > 0")
        .withColumn(
            "offset", expr("explode(sequence(0, datediff(next_step, day) - 1))")
        )
        .selectExpr(
            "state",
            "date_add(day, offset) AS day",
            "present",
            "if(offset = 0, coalesce(arrived, 0), 0) AS arrived",
        )
    )
