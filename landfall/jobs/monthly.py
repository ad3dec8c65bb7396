"""Monthly maintenance of an existing lake: append a delivery or roll back a bad one.

Both jobs update the lake's delivery log, refresh its stored report and validate the lake.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from landfall.concurrency import run_concurrently
from landfall.jobs.build import ARRIVAL_TABLES, describe_delivery, store_report
from landfall.jobs.incremental import (
    DIMENSION_BUILDERS,
    FACT_TABLE,
    PERIOD,
    append_delivery,
)
from landfall.operators.joins import join_null_safe, filter_to_batch_key_range
from landfall.operators.rows import deduplicate_by_key, union_by_name, union_with_label
from landfall.operators.sieve import split_by_bloom_filter, split_by_keys
from landfall.plans.arrivals import with_lake_names, convert_sas_dates
from landfall.plans.star import FACT_COLUMNS
from landfall.quality.audit import audit_lake
from landfall.quality.checks import raise_on_failures
from landfall.quality.keys import check_lake_keys
from landfall.schemas import LAKE_TABLES, source_columns
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.delivery_log import (
    APPENDED,
    BUILT,
    WITHDRAWN,
    Delivery,
    DeliveryLog,
)
from landfall.sources.lake import Lake
from landfall.sources.raw import RawFiles, SourcePaths
from landfall.sources.scratch import Store, workspace

logger = logging.getLogger(__name__)

ID_COLUMNS = ("cic_id",)
CORRECTED_FOLDER = "_withdrawals"
CHANGED_IDS = "changed_ids"


def extend_lake(lake: Lake, path: str, name: str) -> DataFrame:
    """Append the arrivals at ``path`` as a named delivery and return ``compute_table_growth``.

    A lake with an incompatible layout is rejected before any write. Existing files are never
    modified, and appending the same delivery again adds no rows.
    """
    sources = _open_arrival_source(lake.spark, path)
    baseline = {
        table: lake.read_to_extend(table, LAKE_TABLES[table])
        for table in ARRIVAL_TABLES
    }
    with bounded_tasks(lake.spark, sources.arrivals):
        append_delivery(sources.arrivals, lake, name)
    DeliveryLog(lake).record(APPENDED, describe_delivery(sources, name))
    _refresh_and_validate(lake)
    return compute_table_growth(lake, baseline)


def compute_table_growth(lake: Lake, baseline: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null cells and rows added since ``baseline``, per arrival table and period.

    Dimension rows take the period of their arrival. ``baseline`` holds earlier snapshots of the
    full tables. Data files are immutable, so only rows from newer files are compared with it.
    """

    def build_row_metrics(table: str, keys: Sequence[str]) -> DataFrame:
        df = lake.read(table)
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
        count_exprs = "1 AS row_count", f"{null_count_expr} AS null_cells"
        if table not in baseline:
            return df.selectExpr(*keys, *count_exprs, "1 AS new_rows")
        added = _get_added_rows(df, baseline[table]).selectExpr(*keys, "1 AS new_rows")
        return union_by_name(
            [df.selectExpr(*keys, *count_exprs, "0 AS new_rows"), added]
        )

    periods = lake.read(FACT_TABLE).select(*ID_COLUMNS, *PERIOD).hint("merge")
    dimensions = union_with_label(
        {table: build_row_metrics(table, ID_COLUMNS) for table in DIMENSION_BUILDERS}
    )
    facts = union_with_label({FACT_TABLE: build_row_metrics(FACT_TABLE, PERIOD)})
    row_metrics = union_by_name(
        [facts, join_null_safe(dimensions, periods, ID_COLUMNS, "left")]
    )
    totals = [
        F.sum(name).alias(name) for name in ("row_count", "null_cells", "new_rows")
    ]
    return row_metrics.groupBy("table_name", *PERIOD).agg(*totals)


def roll_back_delivery(lake: Lake, name: str) -> DataFrame:
    """Roll back a delivery from the arrival tables and return the ids that changed.

    Only the ids in that delivery are recomputed, using the other deliveries' source files, which
    must still exist at their original paths. Remaining dimension rows keep their surrogate keys.

    The corrected tables are staged under ``_withdrawals`` before they overwrite the originals, so
    an interrupted rollback can be resumed by rerunning it. Once it completes, a rerun is a no-op.
    """
    log = DeliveryLog(lake)
    if all(delivery.name != name for delivery in log.loaded()):
        if (WITHDRAWN, Delivery(name)) not in log.events:
            raise ValueError(f"{lake.root} holds no delivery named {name!r}")
        return lake.read(FACT_TABLE).select(*ID_COLUMNS).limit(0)
    if all(action != BUILT for action, _ in log.events):
        raise ValueError(
            f"{lake.root} has no record of the arrivals that it was built from"
        )

    rollback_id = f"{len(log.events)}-{quote(name, safe='').replace('%', '+')}"
    staging = Lake(
        lake.spark, filesystem.child(lake.root, CORRECTED_FOLDER, rollback_id), False
    )
    if not all(map(staging.is_complete, (*ARRIVAL_TABLES, CHANGED_IDS))):
        stored = [
            lake.read_to_extend(table, LAKE_TABLES[table]) for table in ARRIVAL_TABLES
        ]
        with bounded_tasks(lake.spark, *stored), workspace(lake.spark) as materialize:
            staging.save(
                _rebuild_without_delivery(lake, log.loaded(), name, materialize),
                "overwrite",
            )
    tables = {table: staging.read(table) for table in ARRIVAL_TABLES}
    with bounded_tasks(lake.spark, *tables.values()):
        lake.save(tables, "overwrite")
    _refresh_and_validate(lake)
    log.record(WITHDRAWN, Delivery(name))
    return staging.read(CHANGED_IDS)


def flag_changed_arrivals(lake: Lake, changed_ids: DataFrame) -> DataFrame:
    """Return the fact table with each id's row count per dimension and a ``changed`` flag."""
    dimension_ids = {
        table: lake.read(table).select(*ID_COLUMNS) for table in DIMENSION_BUILDERS
    }
    labelled_ids = union_with_label(dimension_ids | {CHANGED_IDS: changed_ids})
    counts = labelled_ids.groupBy(*ID_COLUMNS).agg(
        expr("count_if(table_name = 'dim_immigrants') AS immigrant_rows"),
        expr("count_if(table_name = 'dim_flight_details') AS flight_rows"),
        expr(f"any(table_name = '{CHANGED_IDS}') AS changed"),
    )
    fact_with_counts = join_null_safe(lake.read(FACT_TABLE), counts, ID_COLUMNS, "left")
    return fact_with_counts.fillna(
        {"immigrant_rows": 0, "flight_rows": 0, "changed": False}
    )


def _get_added_rows(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the rows added to a stored table since the ``baseline`` snapshot."""
    old_files = {file.rpartition("/")[2] for file in baseline.inputFiles()}
    new_file_rows = df.filter(~col("_metadata.file_name").isin(*old_files)).select(
        *df.columns
    )
    existing_rows, _ = split_by_bloom_filter(
        baseline, new_file_rows.select(*ID_COLUMNS)
    )
    return join_null_safe(new_file_rows, existing_rows, df.columns, "left_anti")


def _rebuild_without_delivery(
    lake: Lake, deliveries: Sequence[Delivery], name: str, materialize: Store
) -> dict[str, DataFrame]:
    """Return the three arrival tables without a delivery, plus ids with deleted or updated rows."""
    records = union_by_name(
        _read_delivery_records(lake.spark, delivery).withColumns(
            {"load_no": lit(load_no), "withdrawn": lit(delivery.name == name)}
        )
        for load_no, delivery in enumerate(deliveries)
    )
    affected_ids = materialize(
        records.filter("withdrawn").select(*ID_COLUMNS).distinct()
    )
    in_range = filter_to_batch_key_range(
        records.filter("NOT withdrawn"), affected_ids, *ID_COLUMNS
    )
    remaining = materialize(split_by_keys(in_range, affected_ids)[0])
    first_loaded = deduplicate_by_key(
        remaining.select("load_no", *FACT_COLUMNS), ID_COLUMNS
    ).drop("load_no")
    rebuilt = {
        table: remaining.select(*source_columns(table)).distinct()
        for table in DIMENSION_BUILDERS
    }
    rebuilt[FACT_TABLE] = materialize(convert_sas_dates(first_loaded))

    tables, changed_id_dfs = {}, []
    for table, rows in rebuilt.items():
        stored = lake.read_to_extend(table, LAKE_TABLES[table])
        affected, unaffected = split_by_keys(stored, affected_ids)
        stale = materialize(
            join_null_safe(materialize(affected), rows, rows.columns, "left_anti")
        )
        changed_id_dfs.append(stale.select(*ID_COLUMNS))
        if table == FACT_TABLE:
            tables[table] = unaffected.unionByName(rows)
        else:
            _, tables[table] = split_by_keys(stored, stale.select("id"))
    return tables | {CHANGED_IDS: union_by_name(changed_id_dfs).distinct()}


def _open_arrival_source(spark: SparkSession, path: str) -> RawFiles:
    return RawFiles(spark, SourcePaths(arrivals=path))


def _read_delivery_records(spark: SparkSession, delivery: Delivery) -> DataFrame:
    if delivery.path is None:
        raise ValueError(f"the delivery {delivery.name!r} was not loaded from files")
    records = _open_arrival_source(spark, delivery.path).arrivals
    if records.count() != delivery.records:
        raise ValueError(
            f"{delivery.path} has changed since it was loaded as {delivery.name!r}"
        )
    return with_lake_names(records)


def _refresh_and_validate(lake: Lake) -> None:
    def check_keys() -> None:
        required_checks = check_lake_keys(lake).filter("required")
        raise_on_failures(required_checks, f"the lake at {lake.root} has broken keys")

    steps = (
        [partial(store_report, lake, "overwrite")]
        if lake.is_complete("dim_countries")
        else []
    )
    if missing_tables := sorted(LAKE_TABLES.keys() - set(lake.table_names())):
        logger.warning(
            "%s is not audited, since it lacks %s", lake.root, ", ".join(missing_tables)
        )
    else:
        steps += [partial(audit_lake, lake.spark, lake.root), check_keys]
    with bounded_tasks(lake.spark, *map(lake.read, ARRIVAL_TABLES)):
        run_concurrently(lake.spark, steps)
