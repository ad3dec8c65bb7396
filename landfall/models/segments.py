"""Segment cities by running k-means on standardised demographic features.

A single k-means run can converge to a poor local optimum, so the best of several restarts is used.
Each iteration is one aggregation shared by all runs, and only centroids and totals are collected.
"""

import json
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, inline, lit, parse_json

from landfall.plans.cities import CITY_KEY, city_figures
from landfall.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = {
    "age": "median_age",
    "household": "household_size",
    "foreign_share": "try_divide(foreign_born, population)",
    "veteran_share": "try_divide(veterans, population)",
}
RESTARTS = 10
MAX_ITERATIONS = 100

# A run has converged when at most this fraction of cities would be reassigned.
CONVERGENCE_THRESHOLD = 0.01


@dataclass
class _KMeansRun:
    """State of one restart: current and previous centroids, cost and convergence flag."""

    number: int
    centres: list
    previous: list | None = None
    cost: float = np.inf
    settled: bool = False


def city_segments(
    demographics: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` to each city with a positive population and no missing features."""
    features = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    cities = city_figures(demographics).filter("population > 0")
    cities = materialize(cities.selectExpr(*CITY_KEY, "population", *features).dropna())
    cities, num_cities = _standardize_features(cities)
    runs = _init_centroids(cities, num_segments, seed)
    for _ in range(MAX_ITERATIONS):
        if active_runs := [run for run in runs if not run.settled]:
            _run_lloyd_iteration(cities, active_runs, num_cities)
    # Compare costs as float32 so that order-dependent rounding errors do not decide the best run.
    best_run = min(runs, key=lambda run: np.float32(run.cost))
    if not best_run.settled:
        logger.warning("the segments have not settled after %d passes", MAX_ITERATIONS)
    with_centroids = cities.select("*", _explode_runs([best_run]))
    return with_centroids.selectExpr(
        *CITY_KEY,
        "population",
        f"{_nearest_centroid_sql('centres')}.segment AS segment",
    )


def _standardize_features(cities: DataFrame) -> tuple[DataFrame, int]:
    stats = [
        f"(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in FEATURES
    ]
    num_cities, *stats = cities.selectExpr("count(*)", *stats).first()
    scaled = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    }
    return cities.withColumns(scaled), num_cities


def _init_centroids(
    cities: DataFrame, num_segments: int, seed: int
) -> list[_KMeansRun]:
    """Initialise with k-means++, weighting cities by squared distance to the nearest centroid.

    Weighted sampling selects the city with the smallest exponential variate divided by its weight.
    """
    runs = [_KMeansRun(run_id, []) for run_id in range(RESTARTS)]
    for step in range(num_segments):
        row_hash = f"xxhash64({', '.join(CITY_KEY)}, run, {step}, {seed})"
        variate = f"-log1p(-shiftrightunsigned({row_hash}, 11) / pow(2, 53))"
        weight = f"coalesce({_nearest_centroid_sql('centres')}.distance, 1)"
        sample = expr(
            f"min_by(array({', '.join(FEATURES)}), try_divide({variate}, {weight}))"
        )
        new_centroids = (
            cities.select("*", _explode_runs(runs)).groupBy("run").agg(sample)
        )
        for run_id, centroid in new_centroids.collect():
            if centroid:
                runs[run_id].centres.append(centroid)
    return runs


def _run_lloyd_iteration(
    cities: DataFrame, runs: list[_KMeansRun], num_cities: int
) -> None:
    """Run one iteration of Lloyd's algorithm over all cities, updating each run in place."""
    nearest = (
        f"{_nearest_centroid_sql('centres')} AS now",
        f"{_nearest_centroid_sql('previous')}.segment AS was",
    )
    cluster_stats = (
        cities.select(*FEATURES, _explode_runs(runs))
        .selectExpr(*FEATURES, "run", *nearest)
        .groupBy("run", "now.segment")
        .agg(
            expr("count_if(NOT now.segment <=> was) AS moved"),
            F.sum("now.distance").alias("cost"),
            array(*(F.round(avg(name), 9) for name in FEATURES)).alias("mean"),
        )
        .collect()
    )
    for run in runs:
        run_stats = [row for row in cluster_stats if row.run == run.number]
        run.cost = sum(row.cost for row in run_stats)
        run.settled = (
            sum(row.moved for row in run_stats) <= CONVERGENCE_THRESHOLD * num_cities
        )
        if run.settled:
            run.centres = run.previous
        else:
            means = {row.segment: row.mean for row in run_stats}
            run.previous = run.centres
            run.centres = [
                means.get(segment, old) for segment, old in enumerate(run.centres)
            ]


def _explode_runs(runs: list[_KMeansRun]) -> Column:
    """Generate one row per run with its ``run`` ID, ``centres`` and ``previous`` centroids."""
    rows = [
        {"run": run.number, "centres": run.centres, "previous": run.previous}
        for run in runs
    ]
    centroids_type = "array<array<double>>"
    schema = f"array<struct<run: int, centres: {centroids_type}, previous: {centroids_type}>>"
    return inline(parse_json(lit(json.dumps(rows))).cast(schema))


def _nearest_centroid_sql(centroids_col: str) -> str:
    """Build SQL for the nearest centroid's squared ``distance`` and ``segment`` index."""
    diffs = [f"({name} - centre[{axis}])" for axis, name in enumerate(FEATURES)]
    squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
    candidate = f"named_struct('distance', {squared_distance}, 'segment', number)"
    return f"array_min(transform({centroids_col}, (centre, number) -> {candidate}))"
