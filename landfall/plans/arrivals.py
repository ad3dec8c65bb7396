"""Map arrival records to the data lake schema and select the latest version of each arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from landfall.functions.dates import sas_days_to_date
from landfall.operators.columns import rename_positional
from landfall.operators.rows import asc_nulls_last, first_per_key
from landfall.operators.sieve import reduce_duplicates_balanced
from landfall.schemas import LAKE_NAMES, RAW_NAMES

DAY_COUNT_COLUMNS = ("arrival_date", "departure_date")
IS_AIR_ARRIVAL = "mode = 1"

# Zero is a sentinel for an unknown admission number. NaN sorts above infinity and is also excluded.
HAS_ADMISSION_NUMBER = "admission_number > 0 AND admission_number < double('inf')"


def with_lake_names(arrivals: DataFrame) -> DataFrame:
    """Rename the 28 source columns by position. The two date columns remain SAS day counts."""
    return rename_positional(arrivals, LAKE_NAMES)


def rename_known_columns(arrivals: DataFrame) -> DataFrame:
    """Rename any raw arrival columns that are present, leaving other columns unchanged."""
    return arrivals.withColumnsRenamed(dict(zip(RAW_NAMES, LAKE_NAMES)))


def convert_sas_dates(records: DataFrame) -> DataFrame:
    """Convert any SAS day-count columns that are present to dates."""
    date_cols = [name for name in DAY_COUNT_COLUMNS if name in records.columns]
    return records.withColumns({name: sas_days_to_date(name) for name in date_cols})


def get_tie_breaker_columns(columns: Sequence[str]) -> list[str]:
    """Return the tie-breakers needed to select ``columns`` from versions logged on the same day.

    Ties go to the minimum record in column order. Records that match up to the last requested
    column produce the same output, so later columns need not be read, shuffled or compared.
    """
    candidates = [name for name in LAKE_NAMES if name not in ("cic_id", "date_logged")]
    last_index = max(
        (candidates.index(name) for name in columns if name in candidates), default=-1
    )
    return candidates[: last_index + 1]


def latest_versions(
    records: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("cic_id",),
) -> DataFrame:
    """Return the latest logged record for each non-null id, selecting only ``columns`` if given."""
    columns = columns or records.columns
    order_by = [
        desc_nulls_last("date_logged"),
        *asc_nulls_last(get_tie_breaker_columns(columns)),
    ]
    return first_per_key(records.filter("cic_id IS NOT NULL"), keys, order_by).select(
        *columns
    )


def latest_stored_versions(
    stored: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("cic_id",),
) -> DataFrame:
    """Apply ``latest_versions`` to a materialized table, shuffling and sorting only duplicate ids.

    Eagerly scans the keys once so that task count, rather than task size, grows with the input.
    """
    records = stored.filter("cic_id IS NOT NULL")
    return reduce_duplicates_balanced(
        records, keys, lambda df, group_cols: latest_versions(df, columns, group_cols)
    )


def current_arrivals(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest version of each arrival, with SAS dates converted.

    ``arrivals`` is either the raw records or the stored table that deliveries are merged into. The
    latter, detected by its date type, is already deduplicated and is read without a shuffle.
    """
    if ("arrival_date", "date") in arrivals.dtypes and tuple(
        arrivals.columns
    ) == LAKE_NAMES:
        return arrivals.select(*columns)
    return convert_sas_dates(latest_stored_versions(with_lake_names(arrivals), columns))


def with_stay_length(arrivals: DataFrame) -> DataFrame:
    """Add the stay length as ``days``; null if the departure is missing or precedes the arrival."""
    days_sql = "if(departure_date >= arrival_date, datediff(departure_date, arrival_date), NULL)"
    return arrivals.withColumn("days", expr(days_sql))
