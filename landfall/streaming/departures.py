"""Match departure notices to the open records they close, regardless of which is received first.

Lateness is unbounded, so a stream-stream join could never evict its state. Instead, each distinct
event is stored in the sightings table with its first batch id, and a batch looks up only its own
arrival ids. A match is assigned to the batch that completed it, so a replay writes the same rows
to the same partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import year_first_date
from landfall.plans.arrivals import with_lake_names, convert_sas_dates
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.parquet import write_table
from landfall.sources.scratch import workspace
from landfall.sources.versioned import VersionedTables
from landfall.streaming.feeds import start

SIGHTINGS_TABLE = "sightings"
SIGHTING_COLUMNS = ("cic_id", "logged", "departure_date")
MATCHES_FOLDER = "matches"
MAX_WAIT_DAYS = 90
BAND_DAYS = 30


def match_departures(
    arrivals: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Match open records to notices logged up to 90 days later, appending each pair once."""
    events_df = (
        convert_sas_dates(with_lake_names(arrivals))
        .select(
            "cic_id", year_first_date("date_logged").alias("logged"), "departure_date"
        )
        .filter("cic_id IS NOT NULL AND logged IS NOT NULL")
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        tables = VersionedTables(batch_df.sparkSession, root)
        combined_df = batch_df.withColumn("batch", lit(batch_id))
        if SIGHTINGS_TABLE in tables:
            combined_df = combined_df.unionByName(
                tables.read_ids(SIGHTINGS_TABLE, batch_df)
            )
        output_path = filesystem.child(root, MATCHES_FOLDER, f"batch={batch_id}")
        with bounded_tasks(batch_df.sparkSession, batch_df), workspace(
            batch_df.sparkSession
        ) as materialize:
            deduplicated_df = materialize(
                combined_df.groupBy(*SIGHTING_COLUMNS).agg(
                    F.min("batch").alias("batch")
                )
            )
            tables.put(
                SIGHTINGS_TABLE,
                deduplicated_df.filter(f"batch = {batch_id}"),
                SIGHTING_COLUMNS,
            )
            write_table(
                _match_departures_in_batch(deduplicated_df, batch_id),
                output_path,
                "overwrite",
            )
        tables.commit()

    return start(events_df.writeStream.foreachBatch(append_matches), root, every)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Read the matches appended by ``match_departures``."""
    return spark.read.parquet(filesystem.child(root, MATCHES_FOLDER)).drop("batch")


def _match_departures_in_batch(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Return a batch's matches, joining on id and date bin to avoid comparing distant events."""
    epoch_day_sql = "unix_date(logged)"
    open_records_df = events_df.filter("departure_date IS NULL").selectExpr(
        "cic_id",
        "logged AS opened_on",
        "batch AS opening_batch",
        f"""explode(sequence(
                floor({epoch_day_sql} / {BAND_DAYS}), floor(({epoch_day_sql} + {MAX_WAIT_DAYS}) / {BAND_DAYS})
            )) AS band""",
    )
    notices_df = events_df.filter("departure_date IS NOT NULL").selectExpr(
        "*", "logged AS noticed_on", f"floor({epoch_day_sql} / {BAND_DAYS}) AS band"
    )
    return (
        notices_df.join(open_records_df.hint("merge"), ["cic_id", "band"])
        .withColumn("wait_days", datediff("noticed_on", "opened_on"))
        .filter(f"wait_days BETWEEN 0 AND {MAX_WAIT_DAYS}")
        .filter(f"greatest(batch, opening_batch) = {batch_id}")
        .select("cic_id", "opened_on", "noticed_on", "departure_date", "wait_days")
    )
