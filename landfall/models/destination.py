"""Impute missing destination states for arrivals.

Some visitors stay near their port of entry while others go where their compatriots live, and visa
type is a strong predictor of which. The model is a decision list: each context (a feature
combination such as port and visa type) maps to its most frequent training state, and the matching
rule with the highest support score is applied. Training is one aggregation, regardless of the
number of states.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, xxhash64

from landfall.models.holdout import TRAINING_CONDITION, EvaluationResult, evaluate
from landfall.plans.arrivals import current_arrivals
from landfall.session import bounded_tasks
from landfall.sources.scratch import materialize

CONTEXT_COLUMNS = {
    "anyone": (),
    "by_port": ("port",),
    "by_residence": ("res",),
    "by_port_and_visa": ("port", "visatype"),
    "by_residence_and_visa": ("res", "visatype"),
}

# Smoothing pseudocount added to each context's total so that small samples do not dominate.
PRIOR_MISSES = 10


def predict_destinations(arrivals: DataFrame) -> EvaluationResult:
    """Predict the destination state of every arrival outside the training set.

    The training set is arrivals up to the 24th of each month that have a two-letter state code.
    The baseline is the port's most frequent training state.
    """
    features = "port", "res", "visatype"
    visits = current_arrivals(arrivals, "cic_id", "arrival_date", "address", *features)
    visits = visits.selectExpr(
        "cic_id",
        *features,
        r"if(address RLIKE r'\A[A-Z]{2}\z', address, NULL) AS actual_state",
        f"actual_state IS NOT NULL AND {TRAINING_CONDITION} AS trains",
    )
    with bounded_tasks(arrivals.sparkSession, arrivals):
        visits = materialize(visits)
    rules = materialize(_fit_rules(visits.filter("trains")))

    inference_df = visits.filter("NOT trains")
    for name in CONTEXT_COLUMNS:
        inference_df = _join_context_rule(inference_df, rules, name)
    predictions = inference_df.selectExpr(
        "cic_id",
        "actual_state",
        f"greatest({', '.join(CONTEXT_COLUMNS)}).state AS predicted_state",
        "coalesce(if(port IS NULL, NULL, by_port.state), anyone.state) AS baseline",
    )
    return evaluate(
        predictions,
        "accuracy",
        "avg(CAST({} = actual_state AS INT))",
        "predicted_state",
    )


def _hash_context(name: str) -> Column:
    return xxhash64(lit(name), *CONTEXT_COLUMNS[name])


def _join_context_rule(visits: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Add each visit's rule for the named context, or null if it was not seen in training."""
    if not CONTEXT_COLUMNS[name]:
        global_rule = rules.filter(col("context") == _hash_context(name)).select("rule")
        return visits.withColumn(name, global_rule.scalar())
    rule_lookup = rules.toDF("context", name)
    return visits.withColumn("context", _hash_context(name)).join(
        rule_lookup, "context", "left"
    )


def _fit_rules(train_df: DataFrame) -> DataFrame:
    """Fit one ``rule`` per ``context``: a struct of its support score and most frequent state."""
    counts = (
        train_df.withColumn(
            "context", explode(array(*map(_hash_context, CONTEXT_COLUMNS)))
        )
        .groupBy("context", col("actual_state").alias("state"))
        .count()
    )
    support = f"max(count) / (sum(count) + {PRIOR_MISSES}) AS support"
    rule = f"struct({support}, min_by(state, (-count, state)) AS state) AS rule"
    return counts.groupBy("context").agg(expr(rule))
