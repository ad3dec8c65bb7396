"""Holdout split and evaluation utilities shared by the predictive models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Hold out the end of every month so that the training and test sets both cover all seasons.
TRAINING_CONDITION = "coalesce(day(arrival_date) <= 24, false)"

# Floating-point sums depend on row order, so predictions are rounded to this many decimal places.
DECIMALS = 4


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions, with holdout scores for the model and a simple baseline."""

    predictions: DataFrame
    measure: str
    score: float | None
    baseline_score: float | None


def evaluate(
    df: DataFrame, metric: str, metric_sql: str, prediction_col: str
) -> EvaluationResult:
    """Materialize ``df``, then compute and log the metric for ``prediction_col`` and ``baseline``.

    ``metric_sql`` is a SQL aggregate with a ``{}`` placeholder for the column to score.
    """
    df = materialize(df)
    scores = df.selectExpr(
        metric_sql.format(prediction_col), metric_sql.format("baseline")
    ).first()
    logger.info("held-out %s of %s: %s (baseline: %s)", metric, prediction_col, *scores)
    return EvaluationResult(df.drop("baseline"), metric, *scores)
