"""Profile the raw sources for value distributions, missing values and conflicting duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    lower,
)

from landfall.functions.dates import month_start, year_first_date
from landfall.functions.sketches import distinct_sketch_sql
from landfall.functions.text import in_list, quoted, trim_whitespace
from landfall.operators.joins import join_lookup
from landfall.operators.rows import deduplicate_by_key, union_by_name, union_with_label
from landfall.plans.arrivals import with_lake_names, convert_sas_dates
from landfall.plans.climate import US_ALIASES
from landfall.schemas import STRING

CODED_ARRIVAL_COLUMNS = (
    "i94port",
    "i94addr",
    "visa_office",
    "entdepa",
    "entdepd",
    "entdepu",
    "matflag",
    "gender",
    "airline",
    "visatype",
)


def value_frequencies(
    df: DataFrame, columns: Sequence[str] = CODED_ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the frequency of each value, including null, in each of the given string columns."""
    total_rows = df.selectExpr("count(*)").scalar()
    return (
        df.unpivot([], list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
    )


def country_spellings(
    temperatures: DataFrame, aliases: tuple[str, ...] = US_ALIASES
) -> DataFrame:
    """Count rows and distinct spellings per lowercased country, and flag US aliases."""
    spelling_counts = temperatures.groupBy(col("Country").alias("spelling")).count()
    return (
        spelling_counts.groupBy(lower("spelling").alias("country"))
        .agg(F.sum("count").alias("row_count"), count("spelling").alias("spellings"))
        .select(
            "country",
            in_list("country", aliases).alias("is_us"),
            "row_count",
            "spellings",
        )
    )


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing count, exact distinct count and maximum length per table and column.

    Nulls, NaNs and blank strings count as missing. Columns must be string or numeric.
    """
    return union_with_label(
        {name: _profile_missing_values(df) for name, df in tables.items()}
    )


def _profile_missing_values(df: DataFrame) -> DataFrame:
    """Profile one table, grouping by value first so trim and length run once per distinct value."""
    string_columns = [field.name for field in df.schema if field.dataType == STRING]
    numeric_columns = [name for name in df.columns if name not in string_columns]
    value_counts = [
        df.unpivot([], [*map(quoted, columns)], "column_name", value_col)
        .groupBy("column_name", value_col)
        .count()
        for value_col, columns in (
            ("text", string_columns),
            ("number", numeric_columns),
        )
        if columns
    ]
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"),
        expr("CAST(NULL AS STRING) AS text"),
        expr("CAST(NULL AS DOUBLE) AS number"),
        expr("0L AS count"),
    )
    is_present = coalesce(
        trim_whitespace("text") != "", expr("number IS NOT NULL AND NOT isnan(number)")
    )
    return (
        union_by_name([*value_counts, placeholders])
        .withColumn("present", is_present)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(present, 0, count)) AS missing"),
            expr("try_divide(sum(if(present, 0, count)), sum(count)) AS missing_share"),
            expr("count_if(present) AS distinct_values"),
            expr("max(if(present, length(text), NULL)) AS max_length"),
        )
    )


def column_cardinality(arrivals: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per reporting month and raw column.

    A single scan builds a small HLL sketch per month and column; only the sketches are shuffled.
    """
    metric_exprs = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS value_count, "
        f"hll_sketch_estimate({distinct_sketch_sql(name)}) AS distinct_estimate)"
        for name in arrivals.columns
    )
    return (
        arrivals.groupBy("i94yr", "i94mon")
        .agg(expr(f"array({metric_exprs}) AS measures"))
        .selectExpr("i94yr AS year", "i94mon AS month", "inline(measures)")
    )


def duplicate_conflicts(arrivals: DataFrame) -> DataFrame:
    """Return the row count, version count and conflicting columns of each duplicate arrival id.

    Duplicates are rare, so they are found from the id column alone and only their rows are compared.
    """
    duplicate_ids = (
        arrivals.groupBy("cicid").count().filter("count > 1").select("cicid")
    )
    versions = (
        join_lookup(arrivals, duplicate_ids, ["cicid"], "left_semi")
        .groupBy(*arrivals.columns)
        .agg(count("*").alias("_copies"))
    )
    conflict_exprs = ", ".join(
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in arrivals.columns
        if name != "cicid"
    )
    return versions.groupBy(col("cicid").alias("cic_id")).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        expr(f"concat_ws(',', {conflict_exprs}) AS differing_columns"),
    )


def logging_delay(arrivals: DataFrame) -> DataFrame:
    """Summarize the delay from arrival to each id's first log date, per port and month."""
    records = convert_sas_dates(with_lake_names(arrivals)).select(
        "cic_id", year_first_date("date_logged").alias("logged"), "arrival_date", "port"
    )
    valid_records = records.filter(
        "cic_id IS NOT NULL AND logged IS NOT NULL AND arrival_date IS NOT NULL"
    )
    earliest_records = deduplicate_by_key(valid_records, ["cic_id"])
    return (
        earliest_records.withColumn("delay", datediff("logged", "arrival_date"))
        .groupBy("port", month_start("arrival_date").alias("month_start"))
        .agg(
            expr("count(*) AS arrivals"),
            expr("count_if(delay <= 0) AS on_time"),
            expr("count_if(delay BETWEEN 1 AND 7) AS within_week"),
            expr("count_if(delay > 7) AS later"),
            expr("max(delay) AS max_delay"),
            expr("count_if(logged > last_day(arrival_date)) AS missed_month_end"),
        )
    )
