"""Build the data lake, either in full or as four independent loads.

Failed key, presence and non-empty checks only log warnings because the tables are still usable. A
schema mismatch fails the job because all downstream consumers depend on the declared schemas.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from landfall.concurrency import run_concurrently
from landfall.operators.rows import union_by_name
from landfall.plans import star
from landfall.plans.airports import filter_open_us_airports
from landfall.quality.audit import audit_lake
from landfall.quality.checks import (
    check_unique_keys,
    check_value_present,
    table_sizes,
    warn_on_failures,
)
from landfall.reports.star import stored_arrivals_by_country
from landfall.schemas import LAKE_TABLES
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.delivery_log import BUILT, Delivery, DeliveryLog
from landfall.sources.labels import report_malformed_lines
from landfall.sources.lake import SAVE_MODES, Lake
from landfall.sources.parquet import stage_table
from landfall.sources.raw import RawFiles, FileOptions, SourcePaths, Sources
from landfall.sources.scratch import materialize

REPORT_FOLDER = "reports/arrivals_by_country"
DUPLICATE_KEYS = "repeated keys"

# Maps each lake table to its builder function and input source.
TABLE_BUILDERS = {
    "fact_immigration": (partial(star.fact_immigration, stored=True), "arrivals"),
    "dim_immigrants": (partial(star.dim_immigrants, stored=True), "arrivals"),
    "dim_flight_details": (partial(star.dim_flight_details, stored=True), "arrivals"),
    "dim_countries": (star.dim_countries, "label_lines"),
    "dim_cities": (star.dim_cities, "label_lines"),
    "city_demography": (star.city_demography, "demographics"),
    "city_stats": (star.city_stats, "demographics"),
    "airports_dim": (star.airports_dim, "airports"),
    "airports_stats": (star.airports_stats, "airports"),
    "dim_temperature": (star.dim_temperature, "temperatures"),
}
ARRIVAL_TABLES = ("fact_immigration", "dim_immigrants", "dim_flight_details")
LOOKUP_TABLES = ("dim_countries", "dim_cities")


@dataclass(frozen=True, kw_only=True)
class BuildOptions(FileOptions):
    """File read options plus the save ``mode`` for existing tables (see ``Lake.save``).

    The individual loaders receive already opened sources, which retain their own read options.
    """

    mode: str = "error"


DEFAULT_OPTIONS = BuildOptions()


@dataclass(frozen=True)
class BuildResult:
    """Result of a lake build. ``tables`` records whether each table was built or kept."""

    tables: DataFrame
    audit: DataFrame
    arrivals_by_country: DataFrame


def build_lake(
    spark: SparkSession,
    paths: SourcePaths,
    root: str,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> BuildResult:
    """Build and audit the ten tables from the five raw sources, then report arrivals by country."""
    sources = RawFiles(spark, paths, options)
    lake = Lake(spark, root)
    written_tables = save_tables(sources, lake, *LAKE_TABLES, options=options)
    audit_df = audit_lake(spark, root)

    keys_by_table = {
        "fact_immigration": lake.read("fact_immigration").select("cic_id"),
        "airports": _get_distinct_open_airports(sources).select("ident"),
    }
    with bounded_tasks(spark, sources.arrivals):
        report_df, *_ = run_concurrently(
            spark,
            [
                partial(store_report, lake, SAVE_MODES[options.mode]),
                partial(
                    warn_on_failures, check_unique_keys(keys_by_table), DUPLICATE_KEYS
                ),
                partial(_warn_if_no_us_temperatures, lake),
            ],
        )
    action = when(col("table_name").isin(written_tables), "built").otherwise("kept")
    sizes_df = table_sizes({table: lake.read(table) for table in LAKE_TABLES})
    return BuildResult(sizes_df.withColumn("action", action), audit_df, report_df)


def store_report(lake: Lake, mode: str) -> DataFrame:
    """Write the arrivals-by-country report under the lake root."""
    path = filesystem.child(lake.root, REPORT_FOLDER)
    return stage_table(stored_arrivals_by_country(lake), path, mode)


def plan_tables(sources: Sources, *tables: str) -> dict[str, DataFrame]:
    """Return lazy DataFrames for the given lake tables, opening only the required sources."""
    builders = {table: TABLE_BUILDERS[table] for table in tables}
    source_names = sorted({source for _, source in builders.values()})
    source_dfs = run_concurrently(
        sources.spark, [partial(getattr, sources, name) for name in source_names]
    )
    dfs_by_source = dict(zip(source_names, source_dfs))
    return {
        table: builder(dfs_by_source[source])
        for table, (builder, source) in builders.items()
    }


def save_tables(
    sources: Sources, lake: Lake, *tables: str, options: BuildOptions = DEFAULT_OPTIONS
) -> list[str]:
    """Build and save the given tables with one save mode, and return the names of those written."""
    table_dfs = plan_tables(sources, *tables)
    if set(tables) & set(LOOKUP_TABLES):
        report_malformed_lines(sources.label_lines, options.strict)
    arrival_dfs = [sources.arrivals] if set(tables) & set(ARRIVAL_TABLES) else []
    with bounded_tasks(lake.spark, *arrival_dfs):
        written_tables = lake.save(table_dfs, options.mode)
    if arrival_dfs:
        delivery_log = DeliveryLog(lake)
        # An interrupted run may have written the tables without updating the delivery log.
        if set(written_tables) & set(ARRIVAL_TABLES) or not delivery_log.events:
            delivery_log.record(BUILT, describe_delivery(sources, "build"))
    return written_tables


def describe_delivery(sources: Sources, name: str) -> Delivery:
    """Return the delivery log metadata for the arrivals source."""
    if not isinstance(sources, RawFiles):
        return Delivery(name)
    path = filesystem.qualify_path(sources.spark, sources.paths.arrivals)
    return Delivery(name, path, sources.arrivals.count())


def build_temp_lake(sources: Sources, *tables: str, partitioned: bool = False) -> Lake:
    """Build a temporary lake containing the given tables.

    Tables are unpartitioned by default because a single full scan gains nothing from partitioning.
    """
    lake = Lake.temporary(sources.spark, partitioned)
    save_tables(sources, lake, *tables)
    return lake


def load_immigration(
    sources: Sources, lake: Lake, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the fact table and its four dimensions, and return their key uniqueness report."""
    key_columns = dict.fromkeys(ARRIVAL_TABLES, "cic_id") | dict.fromkeys(
        LOOKUP_TABLES, "code"
    )
    save_tables(sources, lake, *key_columns, options=options)
    keys_by_table = {
        table: lake.read(table).select(key) for table, key in key_columns.items()
    }
    with bounded_tasks(lake.spark, *keys_by_table.values()):
        report_df = materialize(check_unique_keys(keys_by_table))
    warn_on_failures(
        report_df.filter("table_name = 'fact_immigration'"), DUPLICATE_KEYS
    )
    return report_df


def load_city_data(
    sources: Sources, lake: Lake, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write both city tables, and return row counts and distinct city counts per state."""
    save_tables(sources, lake, "city_demography", "city_stats", options=options)
    cities_df = union_by_name(
        lake.read(table).selectExpr(
            "`State Code` AS state_code", "City", f"'{table}' AS origin"
        )
        for table in ("city_demography", "city_stats")
    )
    return cities_df.groupBy("state_code").agg(
        expr("count_if(origin = 'city_demography') AS demography_rows"),
        expr("count_if(origin = 'city_stats') AS stats_rows"),
        expr("count(DISTINCT City) AS cities"),
    )


def load_airport_data(
    sources: Sources, lake: Lake, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write both airport tables, and report key uniqueness for them and the filtered source."""
    tables = "airports_dim", "airports_stats"
    save_tables(sources, lake, *tables, options=options)
    dfs_to_check = {"filtered": _get_distinct_open_airports(sources)} | {
        table: lake.read(table) for table in tables
    }
    report_df = materialize(
        check_unique_keys(
            {name: df.select("ident") for name, df in dfs_to_check.items()}
        )
    )
    warn_on_failures(report_df.filter("table_name = 'filtered'"), DUPLICATE_KEYS)
    return report_df


def load_temperatures(
    sources: Sources, lake: Lake, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and return the deduplicated temperature table, warning if it has no US rows."""
    save_tables(sources, lake, "dim_temperature", options=options)
    _warn_if_no_us_temperatures(lake)
    return lake.read("dim_temperature")


def _get_distinct_open_airports(sources: Sources) -> DataFrame:
    return filter_open_us_airports(sources.airports).distinct()


def _warn_if_no_us_temperatures(lake: Lake) -> None:
    countries_df = lake.read("dim_temperature").select("Country")
    warn_on_failures(check_value_present(countries_df), "no US temperatures")
