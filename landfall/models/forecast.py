"""Forecast daily arrivals per port over a four-week horizon.

Most ports have too few arrivals for reliable daily counts, so the forecast starts from a national
weekly level and day-of-week seasonality, allocated by each port's long-run share. It is then
adjusted by the port's own recent level and seasonality, which get more weight at higher volumes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    lit,
)

from landfall.models.holdout import DECIMALS, EvaluationResult, evaluate
from landfall.reports.daily import daily_arrivals_by_port
from landfall.sources.scratch import materialize

HORIZON_DAYS = 28

# Weekly exponential decay factors for the recent and long-run weighted sums.
RECENT_DECAY = 0.4
LONG_RUN_DECAY = 0.95

# Shrinkage strength: the arrival count at which observed and expected values get equal weight.
CREDIBLE_ARRIVALS = 200

# The smoothed level differs from last week's total by at most this fraction, or by one Poisson
# standard deviation if that is smaller.
MAX_LEVEL_SHIFT = 0.1


def forecast_arrivals(arrivals: DataFrame) -> EvaluationResult:
    """Forecast the last 28 days of data from the preceding history, for each port seen in it.

    The seasonal naive baseline repeats each port's last seven days before the test period.
    """
    daily = materialize(daily_arrivals_by_port(arrivals))
    (last_day,) = daily.selectExpr("max(unix_date(arrival_date))").first()
    first_test_day = date_sub(date_from_unix_date(lit(last_day)), HORIZON_DAYS - 1)
    daily = daily.withColumn("offset", datediff("arrival_date", first_test_day))
    history = daily.filter("offset < 0").selectExpr(
        "*",
        "(-1 - offset) DIV 7 AS weeks_ago",
        "pmod(offset, 7) AS weekday",
        f"arrivals * pow({RECENT_DECAY}, weeks_ago) AS recent",
        f"arrivals * pow({LONG_RUN_DECAY}, weeks_ago) AS long_run",
    )
    actual = daily.filter("offset >= 0").select("port", "offset", "arrivals")
    predictions = (
        _compute_forecasts(history)
        .join(actual, ["port", "offset"], "left")
        .withColumn("day", date_add(first_test_day, col("offset")))
        .selectExpr(
            "port", "day", "coalesce(arrivals, 0) AS actual", "forecast", "baseline"
        )
    )
    return evaluate(
        predictions, "summed absolute error", "sum(abs(actual - {}))", "forecast"
    )


def _compute_forecasts(history: DataFrame) -> DataFrame:
    port_totals = history.groupBy("port").agg(
        expr("sum(recent) AS recent"),
        expr("sum(long_run) AS long_run"),
        expr(f"{_sum_per_weekday_sql('long_run')} AS weekdays"),
        expr(f"{_sum_per_weekday_sql('if(weeks_ago = 0, arrivals, 0)')} AS last_week"),
    )
    days = port_totals.withColumn(
        "nation", _compute_national_profile(history).scalar()
    ).selectExpr("*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS offset")
    shares = days.selectExpr(
        "*",
        "coalesce(try_divide(long_run, nation.long_run), 0) AS port_share",
        "coalesce(try_divide(nation.weekdays[offset % 7], nation.long_run), 0) AS day_share",
    )
    level_factor = _shrunk_ratio_sql("recent", "port_share * nation.recent")
    weekday_factor = _shrunk_ratio_sql("weekdays[offset % 7]", "day_share * long_run")
    forecast = (
        f"nation.level * port_share * day_share * {level_factor} * {weekday_factor}"
    )
    return shares.selectExpr(
        "port",
        "offset",
        f"round({forecast}, {DECIMALS}) AS forecast",
        "last_week[offset % 7] AS baseline",
    )


def _compute_national_profile(history: DataFrame) -> DataFrame:
    """Return a single struct with the national weekly ``level`` and totals across all ports."""
    totals = history.selectExpr(
        "sum(if(weeks_ago = 0, arrivals, 0)) AS last_week",
        f"(1 - pow({RECENT_DECAY}, max(weeks_ago) + 1)) / (1 - {RECENT_DECAY}) AS recent_weeks",
        "sum(recent) AS recent",
        "sum(long_run) AS long_run",
        f"{_sum_per_weekday_sql('long_run')} AS weekdays",
    )
    margin = f"least({MAX_LEVEL_SHIFT}D * last_week, sqrt(last_week))"
    level = f"least(greatest(recent / recent_weeks, last_week - {margin}), last_week + {margin})"
    return totals.selectExpr(f"struct({level} AS level, recent, long_run, weekdays)")


def _shrunk_ratio_sql(observed: str, expected: str) -> str:
    """Build SQL for the observed-to-expected ratio, shrunk towards 1 for small counts."""
    return f"(({observed} + {CREDIBLE_ARRIVALS}) / ({expected} + {CREDIBLE_ARRIVALS}))"


def _sum_per_weekday_sql(expression: str) -> str:
    """Build SQL for an array of per-weekday sums, starting at the first test day's weekday."""
    sums = ", ".join(
        f"sum(if(weekday = {weekday}, {expression}, 0))" for weekday in range(7)
    )
    return f"array({sums})"
