"""Daily load of deduplicated records into a landing table partitioned by logged date."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from landfall.concurrency import run_concurrently
from landfall.functions.dates import month_start, year_first_date
from landfall.operators.columns import rename_positional
from landfall.operators.rows import union_by_name
from landfall.operators.sieve import reduce_duplicates
from landfall.schemas import DATE, RAW_ARRIVALS_SCHEMA, RAW_NAMES
from landfall.session import bounded_tasks, defaults
from landfall.sources import filesystem
from landfall.sources.parquet import read_or_empty, write_table

LOGGED_DATE = StructField("logged_date", DATE)
PARTITION_COLUMNS = ("logged_month", "logged_date")

# Per-file overhead dominates a backfill of low-volume days, so even small tasks are worthwhile.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def logged_days(arrivals: DataFrame) -> list[date]:
    """Return the distinct logged dates, sorted. With one row per day, they are safe to collect."""
    raw_dates = rename_positional(arrivals, RAW_NAMES).select("dtadfile").distinct()
    return sorted(
        day
        for (day,) in raw_dates.select(year_first_date("dtadfile")).dropna().collect()
    )


class LandingTable:
    """A landing table with daily partitions, undated records and a manifest of loaded days.

    A day is added to the manifest only after its records are written, so the next run reloads
    any day that an interrupted run left incomplete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dated_path = filesystem.child(root, "dated")
        self.undated_path = filesystem.child(root, "undated")
        self.loaded_days_path = filesystem.child(root, "loaded_days")

    def catch_up(self, arrivals: DataFrame, end_date: date) -> list[date]:
        """Load every missing day up to and including ``end_date``, and return those days.

        The first run therefore acts as the backfill. New records without a logged date are
        appended to a separate directory.
        """
        add_undated = partial(self._add_undated, arrivals)
        available, loaded, _ = run_concurrently(
            self.spark, [partial(logged_days, arrivals), self.loaded_days, add_undated]
        )
        missing = [day for day in available if day <= end_date and day not in loaded]
        self.load_days(arrivals, missing)
        return missing

    def load_days(self, arrivals: DataFrame, days: Collection[date]) -> None:
        """Load the given days, overwriting only their partitions."""
        if not days:
            return
        # Filter on the raw string, not a parsed date, so predicate pushdown can skip other days.
        date_literals = ", ".join(
            f"'{day.isoformat().replace('-', '')}'" for day in days
        )
        records = rename_positional(arrivals, RAW_NAMES).filter(
            f"dtadfile IN ({date_literals})"
        )
        records = reduce_duplicates(records, ["cicid"], lambda df: df.distinct())
        dated = records.withColumn("logged_date", year_first_date("dtadfile"))
        dated = dated.withColumn("logged_month", month_start("logged_date"))
        with bounded_tasks(self.spark, arrivals), defaults(
            self.spark, SMALL_PARTITION_CONF
        ):
            write_table(
                dated,
                self.dated_path,
                "overwrite",
                PARTITION_COLUMNS,
                keep_other_partitions=True,
            )

        manifest_rows = self.spark.sql(f"SELECT explode(array({date_literals})) AS day")
        manifest_rows = manifest_rows.select(
            year_first_date("day").alias("logged_date")
        )
        write_table(manifest_rows, self.loaded_days_path, "append")

    def loaded_days(self) -> set[date]:
        """Return the days recorded as loaded in the manifest."""
        manifest_rows = read_or_empty(
            self.spark, self.loaded_days_path, StructType([LOGGED_DATE])
        )
        return {day for (day,) in manifest_rows.distinct().collect()}

    def read(self) -> DataFrame:
        """Read all records with their ``logged_date``, which is null for undated records."""
        dated = read_or_empty(
            self.spark, self.dated_path, StructType([*RAW_ARRIVALS_SCHEMA, LOGGED_DATE])
        )
        return union_by_name([dated, self._undated()])

    def activity(self) -> DataFrame:
        """Count records, distinct arrivals and corrections per logged date."""
        return (
            self.read()
            .groupBy("logged_date")
            .agg(
                expr("count(*) AS row_count"),
                expr("count(DISTINCT cicid) AS arrivals"),
                expr("count_if(entdepu = 'U') AS corrections"),
            )
        )

    def _undated(self) -> DataFrame:
        return read_or_empty(self.spark, self.undated_path, RAW_ARRIVALS_SCHEMA)

    def _add_undated(self, arrivals: DataFrame) -> None:
        undated = rename_positional(arrivals, RAW_NAMES).filter(
            year_first_date("dtadfile").isNull()
        )
        write_table(undated.subtract(self._undated()), self.undated_path, "append")
