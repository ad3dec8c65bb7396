"""Impute missing monthly temperatures for each site.

Each site is fitted with a robust regression on an annual harmonic, a trend and calendar-month
effects, with outliers down-weighted. Residuals from the months adjacent to a gap then adjust the
estimate according to the site's residual autocorrelation. Each site is one group with one row per
month, so the date range bounds task memory.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.dates import to_month_index
from landfall.models.holdout import DECIMALS, EvaluationResult, evaluate
from landfall.plans.climate import SITE_KEY, monthly_temperatures
from landfall.sources.parquet import write_table
from landfall.sources.scratch import workspace

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hold out one month in ten, staggered by year so that all seasons and years are represented.
HOLDOUT_CONDITION = "(year(month_start) + month(month_start)) % 10 = 0"
SERIES_SCHEMA = ", ".join(
    [*(f"{name} string" for name in SITE_KEY), "month bigint"]
    + [f"{name} double" for name in ("actual", "estimate", "baseline")]
)
# Ridge penalties for the intercept, the cosine and sine terms, and the trend per decade.
RIDGE_PENALTIES = (0, 0.01, 0.01, 10)
MONTH_PENALTIES = (0.1, 3, 30, 1000)
OUTLIER_SPREADS, REWEIGHTINGS = 2.5, 4


def fill_temperature_gaps(
    temperatures: DataFrame, path: str, mode: str = "error"
) -> EvaluationResult:
    """Write each site's monthly series with missing months imputed and flagged as ``estimated``.

    The returned predictions cover missing and held-out months; held-out months are excluded from
    training. The baseline is the site's mean for that calendar month. A site with only held-out
    months keeps its observed values and gets no estimates.
    """
    monthly = monthly_temperatures(temperatures).select(
        *SITE_KEY,
        (to_month_index("month_start") - 1).alias("month"),
        "temperature",
        expr(f"{HOLDOUT_CONDITION} AS held_out"),
    )
    imputed = monthly.groupBy(*SITE_KEY).applyInArrow(
        _impute_site_series, SERIES_SCHEMA
    )
    month_start = expr("make_date(month DIV 12, month % 12 + 1, 1)")
    with workspace(temperatures.sparkSession) as materialize:
        series = materialize(imputed.withColumn("month_start", month_start))
        filled = series.selectExpr(
            *SITE_KEY,
            "month_start",
            "coalesce(actual, estimate) AS temperature",
            "actual IS NULL AS estimated",
        )
        write_table(filled.where("temperature IS NOT NULL"), path, mode)
        targets = series.where(
            f"estimate IS NOT NULL AND (actual IS NULL OR {HOLDOUT_CONDITION})"
        )
        predictions = targets.select(
            *SITE_KEY, "month_start", "actual", "estimate", "baseline"
        )
        return evaluate(
            predictions, "mean absolute error", "avg(abs({} - actual))", "estimate"
        )


def _impute_site_series(site: pa.Table) -> pa.Table:
    """Return one ``SERIES_SCHEMA`` row for every month from the site's first to its last."""
    site = site.sort_by("month")
    months = site["month"].to_numpy()
    values = site["temperature"].to_numpy()
    span = np.arange(months[0], months[-1] + 1, dtype=np.int64)
    actual, estimate, baseline = np.full((3, len(span)), np.nan)
    actual[months - span[0]] = values
    train_idx = months[~site["held_out"].to_numpy()] - span[0]
    if len(train_idx):
        y_train = actual[train_idx].round(2 * DECIMALS)
        estimate = _estimate_temperatures(span, train_idx, y_train).round(DECIMALS)
        counts, sums = (
            np.bincount(span[train_idx] % 12, weights, 12)
            for weights in (None, y_train)
        )
        baseline = np.where(counts, sums / np.maximum(counts, 1), y_train.mean())[
            span % 12
        ]
    key_cols = {name: pa.repeat(site[name][0], len(span)) for name in SITE_KEY}
    data = {"month": span, "actual": actual, "estimate": estimate, "baseline": baseline}
    return pa.table(
        key_cols | {name: pa.array(v, from_pandas=True) for name, v in data.items()}
    )


def _estimate_temperatures(
    span: np.ndarray, train_idx: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Estimate the temperature of each month in ``span`` from values ``y`` at ``train_idx``."""
    train_months = span[train_idx]
    angle = span % 12 * np.pi / 6
    decades = (span.clip(train_months[0], train_months[-1]) - train_months.mean()) / 120
    features = np.column_stack(
        [
            np.ones(len(span)),
            np.cos(angle),
            np.sin(angle),
            decades,
            np.eye(12)[span % 12],
        ]
    )
    weights = np.ones(len(train_idx))
    for _ in range(REWEIGHTINGS):
        fitted = features @ _fit_ridge(features[train_idx], y, weights)
        residuals = y - fitted[train_idx]
        cutoff = OUTLIER_SPREADS * np.median(np.abs(residuals)) + 10.0**-DECIMALS
        weights = cutoff / np.maximum(np.abs(residuals), cutoff)

    anomalies = np.zeros(len(span) + 2)
    anomalies[train_idx + 1] = weights * residuals
    adj_sum = anomalies[:-2] + anomalies[2:]
    ar_coef = (
        adj_sum[train_idx]
        @ anomalies[train_idx + 1]
        / (adj_sum[train_idx] @ adj_sum[train_idx] + cutoff**2)
    )
    return fitted + np.clip(ar_coef, 0, 0.5) * adj_sum


def _fit_ridge(features: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted ridge coefficients for the best calendar-month penalty.

    The penalty is selected by generalised cross-validation, with degrees of freedom counted twice
    so that a month deviates from the annual harmonic only on strong evidence.
    """
    weighted = features.T * weights
    gram, moments = weighted @ features, weighted @ y
    penalties = np.array(
        [np.diag([*RIDGE_PENALTIES, *[penalty] * 12]) for penalty in MONTH_PENALTIES]
    )
    inverses = np.linalg.inv(gram + penalties)
    coefs = inverses @ moments
    residual_dof = np.maximum(len(y) - 2 * np.einsum("pij,ji->p", inverses, gram), 1)
    return coefs[np.argmin((y - coefs @ features.T) ** 2 @ weights / residual_dof**2)]
