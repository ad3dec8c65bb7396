"""Predict length of stay from features known on arrival."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from landfall.models.holdout import (
    DECIMALS,
    TRAINING_CONDITION,
    EvaluationResult,
    evaluate,
)
from landfall.operators.joins import join_null_safe
from landfall.operators.ranks import histogram, percentiles
from landfall.plans.arrivals import current_arrivals, with_stay_length
from landfall.session import bounded_tasks
from landfall.sources.scratch import materialize

FEATURES = {
    "visa_type": "coalesce(visatype, '')",
    "visa_class": "visa",
    "mode": "mode",
    "residence": "res",
    "age_band": "floor(age / 10)",
    "season": "month(arrival_date)",
}

# Feature hashing keeps the model size fixed despite invalid codes, and handles unseen values.
NUM_HASH_FEATURES = 1024

# Regularisation strength, roughly equivalent to this many extra stays with zero effect.
PRIOR_STAYS = 50


def predict_stay_lengths(arrivals: DataFrame) -> EvaluationResult:
    """Train on completed stays that began by the 24th of a month and evaluate on the rest.

    The baseline is the training median for the visa type. Stay lengths are skewed and feature
    effects are multiplicative, so a log-scale ridge regression estimates each stay's ratio to the
    baseline. The prediction is that ratio times the visa type's effect-adjusted median, since
    medians minimise absolute error. With little data, predictions shrink towards the baseline.
    """
    with bounded_tasks(arrivals.sparkSession, arrivals):
        stays = materialize(_completed_stays(arrivals))
    stays = _with_effects(_with_type_median(stays, "days", "baseline"))
    # Round to limit the cardinality of the histogram used to compute the median.
    stays = materialize(
        stays.withColumn("plain", expr("round(log1p(days) - effect, 3)"))
    )
    prediction_sql = (
        f"round(greatest(0, expm1(level + effect)), {DECIMALS}) AS predicted_days"
    )
    test_df = _with_type_median(stays, "plain", "level").filter("NOT trains")
    scored = test_df.selectExpr(
        "cic_id", "days AS actual_days", prediction_sql, "baseline"
    )
    return evaluate(
        scored, "mean absolute error", "avg(abs(actual_days - {}))", "predicted_days"
    )


def _completed_stays(arrivals: DataFrame) -> DataFrame:
    input_cols = "visatype", "visa", "mode", "res", "age", "arrival_date"
    stays = with_stay_length(
        current_arrivals(arrivals, "cic_id", *input_cols, "departure_date")
    )
    return stays.filter("days IS NOT NULL").selectExpr(
        "cic_id",
        "visatype",
        "days",
        f"{TRAINING_CONDITION} AS trains",
        *[f"{expression} AS {name}" for name, expression in FEATURES.items()],
    )


def _with_effects(stays: DataFrame) -> DataFrame:
    """Fit on the training set and add ``effect``, each stay's predicted log ratio to baseline."""
    train_df = stays.filter("trains")
    cols = list(FEATURES)
    # Aggregate stays with identical features into one weighted row; least squares is unaffected.
    weighted_df = materialize(
        train_df.groupBy(*cols).agg(
            expr("avg(log1p(days) - log1p(baseline)) AS label"),
            expr("count(*) AS stays"),
        )
    )
    num_stays, label_range = weighted_df.selectExpr(
        "sum(stays)", "max(label) - min(label)"
    ).first()
    if not label_range:
        return stays.withColumn("effect", lit(0.0))
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=cols,
        categoricalCols=cols,
        outputCol="features",
    )
    regression = LinearRegression(
        weightCol="stays",
        predictionCol="effect",
        solver="normal",
        standardization=False,
        regParam=PRIOR_STAYS / num_stays,
    )
    return (
        Pipeline(stages=[hasher, regression])
        .fit(weighted_df)
        .transform(stays)
        .drop("features")
    )


def _with_type_median(stays: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the training median per visa type, using the overall median for unseen types."""
    stacked = stays.filter("trains").selectExpr(
        value_col, "stack(2, false, visatype, true, NULL) AS (overall, type)"
    )
    medians = materialize(
        histogram(stacked, ["overall", "type"], value_col)
        .groupBy("overall", col("type").alias("visatype"))
        .agg(*percentiles(value_col, {output_col: 50}))
    )
    overall_median = medians.filter("overall").select(output_col).scalar()
    type_medians = medians.filter("NOT overall").select("visatype", output_col)
    joined = join_null_safe(stays, type_medians, ["visatype"], "left")
    return joined.withColumn(output_col, coalesce(output_col, overall_median, lit(0.0)))
