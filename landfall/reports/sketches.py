"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from landfall.functions.dates import month_start
from landfall.functions.sketches import distinct_sketch_sql
from landfall.functions.text import without_leading_zeros
from landfall.plans.arrivals import (
    IS_AIR_ARRIVAL,
    HAS_ADMISSION_NUMBER,
    with_lake_names,
    convert_sas_dates,
)
from landfall.sources.scratch import materialize

FLIGHT = ("port", "airline", "flight_number")
FLIGHT_SHARDS = 64

# The count error of a frequent-items sketch is at most this factor * row count / counter count.
FREQUENT_ITEMS_ERROR = 3.5


def build_admission_sketches(arrivals: DataFrame) -> DataFrame:
    """Build a record count and HLL sketch of valid admission numbers per residence and month.

    Sketches are mergeable, so the output of multiple batches can be appended to one table.
    """
    return (
        convert_sas_dates(with_lake_names(arrivals))
        .filter("arrival_date IS NOT NULL")
        .filter(HAS_ADMISSION_NUMBER)
        .groupBy("res", month_start("arrival_date").alias("month_start"))
        .agg(
            count("*").alias("records"),
            expr(distinct_sketch_sql("admission_number")).alias("sketch"),
        )
    )


def estimate_distinct_admissions(admission_sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct admissions per residence by month, year and overall."""
    month_sql = "CAST(month_start AS STRING)"
    periods = expr(f"explode(array(left({month_sql}, 7), left({month_sql}, 4), 'all'))")
    return (
        admission_sketches.withColumn("period", periods)
        .groupBy("res", "period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
        )
    )


def frequent_flights(arrivals: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the flights that account for at least ``min_share`` of all air arrival records.

    False positives are possible, but never below ``min_share / 2``. The count error is at most
    ``min_share / 4`` of the total. Flights are hash-sharded across sketches so that merging runs
    in parallel.
    """
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    flights = (
        with_lake_names(arrivals)
        .filter(IS_AIR_ARRIVAL)
        .withColumn("flight_number", without_leading_zeros("flight_number"))
        .dropna(subset=FLIGHT)
        .select(to_json(array(*FLIGHT)).alias("flight"))
    )
    shards = materialize(
        flights.groupBy(
            pmod(xxhash64("flight"), lit(FLIGHT_SHARDS)).alias("shard")
        ).agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(flight, {top_k}, {max_items_tracked}) AS leaders"),
        )
    )
    total_records = shards.select(F.sum("rows")).scalar()
    return (
        shards.select(inline("leaders"), total_records.alias("total_records"))
        .filter(col("count") >= 0.75 * min_share * col("total_records"))
        .selectExpr(
            *[
                f"from_json(item, 'array<string>')[{i}] AS {name}"
                for i, name in enumerate(FLIGHT)
            ],
            "count AS records",
            "total_records",
        )
    )
