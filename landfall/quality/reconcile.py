"""Row count reconciliation: each source row is an exact duplicate, filtered out, merged or stored."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from landfall.functions.text import quoted
from landfall.operators.rows import union_by_name, union_with_label
from landfall.operators.sieve import split_duplicate_candidates
from landfall.plans.airports import IS_OPEN_US_AIRPORT
from landfall.plans.arrivals import with_lake_names
from landfall.quality.checks import warn_on_failures
from landfall.schemas import source_columns
from landfall.session import bounded_tasks
from landfall.sources.lake import Lake
from landfall.sources.raw import Sources
from landfall.sources.scratch import materialize

RECONCILED_TABLES = (
    "fact_immigration",
    "dim_immigrants",
    "dim_flight_details",
    "city_demography",
    "city_stats",
    "airports_dim",
    "airports_stats",
    "dim_temperature",
)
COUNTS = ("source_rows", "distinct_rows", "kept_rows", "expected_rows", "stored_rows")


def reconcile(sources: Sources, lake: Lake) -> DataFrame:
    """Compare expected and stored row counts per table, logging a warning for each mismatch.

    Expected counts are computed from the sources independently of the table builders, so a
    builder bug, or a missing or duplicated file, shows up as a mismatch.
    """
    arrival_grains = {"fact_immigration": ["cic_id"]}
    arrival_grains |= _grains("dim_immigrants", "dim_flight_details")
    duplicate_candidates, singletons = split_duplicate_candidates(
        with_lake_names(sources.arrivals), ["cic_id"]
    )
    stored_counts = {
        name: lake.read(name).selectExpr("count(*) AS stored_rows")
        for name in RECONCILED_TABLES
    }
    counts = union_by_name(
        [
            _source_counts(duplicate_candidates, arrival_grains),
            _count_singletons(singletons, arrival_grains),
            _source_counts(
                sources.demographics, _grains("city_demography", "city_stats")
            ),
            _source_counts(
                sources.airports,
                _grains("airports_dim", "airports_stats"),
                IS_OPEN_US_AIRPORT,
            ),
            _source_counts(
                sources.temperatures, {"dim_temperature": sources.temperatures.columns}
            ),
            union_with_label(stored_counts),
        ]
    )
    totals = counts.groupBy("table_name").agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )
    report = totals.selectExpr(
        "table_name",
        "source_rows",
        "source_rows - distinct_rows AS copies",
        "distinct_rows - kept_rows AS filtered_out",
        "kept_rows - expected_rows AS merged",
        "stored_rows",
        "stored_rows = expected_rows AS balanced",
    )
    with bounded_tasks(lake.spark, sources.arrivals):
        report = materialize(report)
    warn_on_failures(
        report.withColumnRenamed("balanced", "passed"), "table does not balance"
    )
    return report


def _grains(*tables: str) -> dict[str, list[str]]:
    return {table: source_columns(table) for table in tables}


def _count_singletons(singletons: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Count records with a unique id once in every source metric, as they need no deduplication."""
    count_exprs = [f"count(*) AS {name}" for name in COUNTS if name != "stored_rows"]
    return singletons.selectExpr(*count_exprs).withColumn(
        "table_name", explode(lit(list(tables)))
    )


def _source_counts(
    source: DataFrame, grains: Mapping[str, Sequence[str]], filter_expr: str = "true"
) -> DataFrame:
    """Compute a source's totals once for all its tables, plus each table's expected row count."""
    row_frequencies = source.groupBy(*map(quoted, source.columns)).agg(
        count("*").alias("_copies")
    )
    totals = row_frequencies.selectExpr(
        "coalesce(sum(_copies), 0) AS source_rows",
        "count(*) AS distinct_rows",
        f"count_if({filter_expr}) AS kept_rows",
    ).withColumn("table_name", explode(lit(list(grains))))
    filtered_source = source.filter(filter_expr)
    expected_counts = {
        table: filtered_source.select(*map(quoted, grain))
        .distinct()
        .selectExpr("count(*) AS expected_rows")
        for table, grain in grains.items()
    }
    return union_by_name([totals, union_with_label(expected_counts)])
