"""Build one star schema from all three arrival channels: Parquet, SAS files and CSV extracts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from landfall.jobs import build
from landfall.operators.columns import rename_positional
from landfall.operators.rows import union_by_name, union_with_label
from landfall.reports.star import STAR_TABLES, arrivals_by_country
from landfall.schemas import RAW_NAMES
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.extracts import parse_extract_lines
from landfall.sources.lake import SAVE_MODES, Lake
from landfall.sources.raw import RawFiles, SourcePaths
from landfall.sources.sas import decode_files
from landfall.sources.scratch import materialize
from landfall.sources.staging import stage

# In priority order: an arrival found in several channels is attributed to the first one listed.
CHANNELS = ("parquet", "sas", "extract")
STAGING_FOLDER = "staged_arrivals"


@dataclass(frozen=True)
class ConsolidationResult:
    """The arrivals-by-country report with per-channel counts, and the rejected files and lines."""

    arrivals_by_country: DataFrame
    unreadable_files: DataFrame
    bad_lines: DataFrame


def consolidate_arrivals(
    arrivals: DataFrame,
    sas_files: DataFrame,
    extract_lines: DataFrame,
    label_lines: DataFrame,
    lake: Lake,
    options: build.BuildOptions = build.DEFAULT_OPTIONS,
) -> ConsolidationResult:
    """Union all channels into one staging table and load the star schema from it.

    Records are deduplicated to one fact row per id, regardless of channel. Unreadable files and
    malformed lines are staged alongside the valid records and do not fail the job.
    """
    if options.mode == "error":
        lake.refuse_stored([*build.ARRIVAL_TABLES, *build.LOOKUP_TABLES])
    parsed_extracts = parse_extract_lines(extract_lines).drop("row_index")
    channel_dfs = (
        rename_positional(arrivals, RAW_NAMES),
        decode_files(sas_files),
        parsed_extracts.withColumnRenamed("reason", "problem"),
    )
    staging_path = filesystem.child(lake.root, STAGING_FOLDER)
    combined = union_with_label(dict(zip(CHANNELS, channel_dfs)), "channel")
    staged = stage(combined, "problem", staging_path, SAVE_MODES[options.mode])

    sources = RawFiles(lake.spark, SourcePaths(arrivals=staging_path))
    sources.arrivals, sources.label_lines = (
        staged.accepted.select(*RAW_NAMES),
        label_lines,
    )
    build.load_immigration(sources, lake, options)
    files, lines = (
        staged.rejected.filter(col("channel") == name) for name in ("sas", "extract")
    )
    with bounded_tasks(lake.spark, staged.accepted):
        report = materialize(_build_channel_report(lake, staged.accepted))
    return ConsolidationResult(
        report,
        files.select("file_name", "problem"),
        lines.select("file_name", "line_no", "line", "problem", "bad_column"),
    )


def _build_channel_report(lake: Lake, records: DataFrame) -> DataFrame:
    fact, immigrants, countries = map(lake.read, STAR_TABLES)
    channel_rank = array_position(lit(list(CHANNELS)), col("channel"))
    ranked_ids = records.select(
        col("cicid").alias("cic_id"), channel_rank.alias("rank")
    )
    # Each id has one fact row, so one aggregation gets both its top-priority channel and period.
    attributed = (
        union_by_name([fact.select("cic_id", "year", "month"), ranked_ids])
        .groupBy("cic_id")
        .agg(*[F.min(name).alias(name) for name in ("year", "month", "rank")])
    )
    channel_counts = [
        expr(f"sum(if(rank = {rank}, number_of_arrivals, 0)) AS from_{channel}")
        for rank, channel in enumerate(CHANNELS, start=1)
    ]
    return (
        arrivals_by_country(attributed, immigrants, countries, "rank")
        .groupBy("year", "month", "country")
        .agg(F.sum("number_of_arrivals").alias("number_of_arrivals"), *channel_counts)
    )
