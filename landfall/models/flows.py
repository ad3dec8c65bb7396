"""Estimate residence-to-state flows when the origin or destination is often missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from landfall.plans.arrivals import current_arrivals


def allocate_unknown_flows(arrivals: DataFrame, iterations: int = 10) -> DataFrame:
    """Allocate arrivals with a missing residence or state across their candidate flows.

    Uses expectation-maximisation on a two-way contingency table: each iteration allocates the
    incomplete records in proportion to the previous estimates. Arrivals are aggregated once, and
    all iterations operate on one row per (residence, state) pair.
    """
    res_window = Window.partitionBy("res")
    state_window = Window.partitionBy("state")
    flows = (
        current_arrivals(arrivals, "res", "address")
        .groupBy("res", col("address").alias("state"))
        .agg(count("*").alias("observed"))
        .withColumn(
            "no_state", F.sum(expr("if(state IS NULL, observed, 0)")).over(res_window)
        )
        .withColumn(
            "no_res", F.sum(expr("if(res IS NULL, observed, 0)")).over(state_window)
        )
        .filter("res IS NOT NULL AND state IS NOT NULL")
        .withColumn("estimated", col("observed").cast("double"))
    )
    estimate = expr(
        "observed + no_state * estimated / of_res + no_res * estimated / of_state"
    )
    marginals = [
        ("of_state", F.sum("estimated").over(state_window)),
        ("of_res", F.sum("estimated").over(res_window)),
    ]
    for _ in range(iterations):
        for name, marginal in marginals:
            flows = flows.withColumn(name, marginal)
        flows = flows.withColumn("estimated", estimate)
        # Start the next iteration with the current partitioning to halve the number of shuffles.
        marginals.reverse()
    return flows.select("res", "state", "observed", "estimated")
