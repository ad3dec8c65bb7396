"""Run checks and profiles on a snapshot of the raw sources in ``data_dir``.

Checks of stored tables first build those tables in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.build import ARRIVAL_TABLES, LOOKUP_TABLES, build_temp_lake
from landfall.plans import star
from landfall.quality import audit, checks, profiles, quarantine
from landfall.quality.keys import SOURCE_KEYS, get_foreign_key_relations
from landfall.quality.reconcile import RECONCILED_TABLES, reconcile
from landfall.schemas import CSV_SEPARATORS, LAKE_TABLES
from landfall.session import bounded_tasks
from landfall.sources.raw import Snapshot
from landfall.sources.scratch import materialize, scratch_path


def audit_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary lake and audit each table's schema and row count."""
    lake = build_temp_lake(Snapshot(spark, data_dir), *LAKE_TABLES, partitioned=True)
    report = audit.audit_lake(spark, lake.root)
    return report.select(
        "table_name", "found_schema", "schema_ok", "row_count", "passed"
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary lake and check column names, types and order against the declared schemas."""
    lake = build_temp_lake(Snapshot(spark, data_dir), *LAKE_TABLES, partitioned=True)
    report = audit.diagnose(lake, count_rows=False)
    return report.selectExpr("table_name", "found_schema", "schema_ok AS passed")


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary lake and check that each table has rows."""
    lake = build_temp_lake(Snapshot(spark, data_dir), *LAKE_TABLES)
    return checks.check_not_empty({table: lake.read(table) for table in LAKE_TABLES})


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's declared key is unique."""
    snapshot = Snapshot(spark, data_dir)
    keys = dict.fromkeys(ARRIVAL_TABLES, "cic_id") | SOURCE_KEYS
    lake = build_temp_lake(snapshot, *keys)
    key_dfs = {table: lake.read(table).select(key) for table, key in keys.items()}
    key_dfs["arrivals_raw"] = snapshot.arrivals.select("cicid")
    with bounded_tasks(spark, *key_dfs.values()):
        return materialize(checks.check_unique_keys(key_dfs).drop("key_count"))


def check_value_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the temperature data includes the US under any of its aliases."""
    return checks.check_value_present(
        star.dim_temperature(Snapshot(spark, data_dir).temperatures)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that dimension rows reference existing fact rows and codes exist in their lookups."""
    snapshot = Snapshot(spark, data_dir)
    lake = build_temp_lake(snapshot, *ARRIVAL_TABLES, *LOOKUP_TABLES)
    port_relation = snapshot.arrivals.select("i94port"), lake.read("dim_cities").select(
        "code"
    )
    relations = get_foreign_key_relations(lake) | {"port": port_relation}
    with bounded_tasks(spark, *(child for child, _ in relations.values())):
        return materialize(checks.check_foreign_keys(relations))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a fresh load, counting source rows as duplicate, filtered out, merged or stored."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile(snapshot, build_temp_lake(snapshot, *RECONCILED_TABLES))


def quarantine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid arrival records with all their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    staged = quarantine.quarantine_arrivals(
        snapshot.arrivals, snapshot.label_lines, scratch_path(spark)
    )
    return staged.rejected.selectExpr(
        "cicid AS cic_id", "dtadfile AS date_logged", "reasons"
    )


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the analysts' extracts with location and rejection reason."""
    lines = Snapshot(spark, data_dir).table("extract_lines")
    return quarantine.quarantine_extract_lines(lines, scratch_path(spark)).rejected


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and maximum length in the four tabular sources."""
    snapshot = Snapshot(spark, data_dir)
    table_names = "arrivals_raw", *CSV_SEPARATORS
    return profiles.missing_values({name: snapshot.table(name) for name in table_names})


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the coded arrival columns, with their frequencies."""
    return profiles.value_frequencies(Snapshot(spark, data_dir).arrivals)


def flag_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased countries in the temperature data, with US aliases flagged."""
    return profiles.country_spellings(Snapshot(spark, data_dir).temperatures)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each arrival column per reporting month."""
    return profiles.column_cardinality(Snapshot(spark, data_dir).arrivals)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and their conflicting columns to show what deduplication would drop."""
    return profiles.duplicate_conflicts(Snapshot(spark, data_dir).arrivals)


def logging_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each port's logging delay and how many arrivals a month-end load would miss."""
    return profiles.logging_delay(Snapshot(spark, data_dir).arrivals)
