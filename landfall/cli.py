"""Command-line interface with one subcommand per job. See ``python -m landfall --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from landfall.catalog import QUERIES
from landfall.jobs import build, corrections, dashboard, incremental, monthly, publish
from landfall.jobs.changes import diff_lakes
from landfall.jobs.channels import consolidate_arrivals
from landfall.jobs.landing import LandingTable
from landfall.jobs.relabel import relabel_lake
from landfall.models.gap_filling import fill_temperature_gaps
from landfall.quality import quarantine
from landfall.quality.audit import audit_lake
from landfall.quality.checks import raise_on_failures
from landfall.quality.keys import check_lake_keys
from landfall.quality.reconcile import reconcile
from landfall.reports.star import run_sql
from landfall.session import create_session
from landfall.sources import sas
from landfall.sources.labels import COUNTRY_LINES, PORT_LINES
from landfall.sources.lake import SAVE_MODES, Lake
from landfall.sources.lines import read_lines
from landfall.sources.parquet import write_table
from landfall.sources.raw import RawFiles, SourcePaths, write_snapshot
from landfall.sources.versioned import VersionedTables
from landfall.streaming import dashboards, dedup, deliveries, departures, registers
from landfall.streaming.feeds import FileStreamSource

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

SOURCES = tuple(field.name for field in fields(SourcePaths))
CSV_SOURCES = ("demographics", "airports", "temperatures")
LOADERS = {
    "immigration": build.load_immigration,
    "cities": build.load_city_data,
    "airports": build.load_airport_data,
    "temperatures": build.load_temperatures,
}

# Maps each streaming job name to its job function and source reader.
STREAMING_JOBS = {
    "fact": (registers.ingest_fact, FileStreamSource.arrivals),
    "open-stays": (registers.track_open_stays, FileStreamSource.arrivals),
    "countries": (dashboards.count_by_country, FileStreamSource.arrivals),
    "port-windows": (dashboards.monitor_ports, FileStreamSource.arrivals),
    "departures": (departures.match_departures, FileStreamSource.arrivals),
    "sas-files": (deliveries.stage_deliveries, lambda source: source),
    "temperatures": (dedup.store_temperatures, FileStreamSource.temperatures),
}


def line_range(text: str) -> range:
    """Parse ``START:STOP`` as a zero-based line range, e.g. ``10:298`` for lines 10 to 297."""
    start, stop = map(int, text.split(":"))
    return range(start, stop)


CHANNEL_OPTIONS = ("arrivals", "sas-files", "extracts")
LABEL_OPTIONS = ("country-lines", "port-lines")
FILE_OPTIONS = (*LABEL_OPTIONS, "multiline")
BUILD_OPTIONS = (*FILE_OPTIONS, "mode", "strict")
STREAM_OPTIONS = (*FILE_OPTIONS, "labels", "every", "files-per-batch")
OPTIONS = {
    "arrivals": {"help": "Parquet folder of arrival records"},
    "labels": {"help": "code-label text file"},
    "demographics": {"help": "semicolon-separated city demographics"},
    "airports": {"help": "CSV airport listings"},
    "temperatures": {"help": "CSV temperature readings"},
    "sas-files": {"help": "SAS7BDAT deliveries"},
    "extracts": {"help": "analysts' CSV extracts"},
    "files": {"help": "file, folder or glob to read"},
    "lake": {"help": "root folder of the lake"},
    "old-lake": {"help": "root folder of an earlier build of the lake"},
    "snapshot": {"help": "folder with the raw sources as Parquet tables"},
    "output": {"help": "folder that the job writes to"},
    "mode": {
        "choices": SAVE_MODES,
        "default": "error",
        "help": "what to do about stored tables",
    },
    "overwrite": {"action": "store_true", "help": "replace the output if it exists"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed CSV record or label line",
    },
    "country-lines": {
        "type": line_range,
        "default": COUNTRY_LINES,
        "metavar": "START:STOP",
    },
    "port-lines": {"type": line_range, "default": PORT_LINES, "metavar": "START:STOP"},
    "multiline": {
        "action": "store_true",
        "help": "let quoted CSV values hold line ends",
    },
    "part": {"choices": LOADERS},
    "job": {"choices": STREAMING_JOBS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
    "statement": {"help": "SQL text that uses the tables by name"},
    "delivery": {"help": "name of the delivery, such as 2016-12"},
    "day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "year": {"type": int},
    "month": {"type": int},
    "rate": {"type": float, "default": 0.01},
    "seed": {"type": int, "default": 0},
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "files-per-batch": {"type": int, "default": FileStreamSource.files_per_batch},
}

COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable:
    """Register the decorated function as a subcommand that accepts the given ``OPTIONS``."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, required, optional
        return handler

    return decorator


def _open_sources(spark: SparkSession, args: Arguments) -> RawFiles:
    paths = SourcePaths(**{name: vars(args).get(name) for name in SOURCES})
    return RawFiles(spark, paths, _build_options(args))


def _build_options(args: Arguments) -> build.BuildOptions:
    option_names = [
        field.name for field in fields(build.BuildOptions) if field.name in args
    ]
    return build.BuildOptions(**{name: getattr(args, name) for name in option_names})


def _write_mode(args: Arguments) -> str:
    return "overwrite" if args.overwrite else "error"


def _write_or_return(result_df: DataFrame, args: Arguments) -> DataFrame | None:
    if not args.output:
        return result_df
    write_table(result_df, args.output, _write_mode(args))
    return None


@register_command("build", *SOURCES, "lake", optional=BUILD_OPTIONS)
def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and audit the ten tables, and show arrivals by country."""
    result = build.build_lake(
        spark, _open_sources(spark, args).paths, args.lake, _build_options(args)
    )
    return result.arrivals_by_country.orderBy("number_of_arrivals", ascending=False)


@register_command("load", "part", "lake", optional=[*SOURCES, *BUILD_OPTIONS])
def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the tables for a single source."""
    return LOADERS[args.part](
        _open_sources(spark, args), Lake(spark, args.lake), _build_options(args)
    )


@register_command("audit", "lake")
def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check that every table exists, matches its declared schema and is non-empty."""
    return audit_lake(spark, args.lake).drop("found_schema")


@register_command("check-keys", "lake")
def _check_keys(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate keys and referential integrity, failing on violations not due to source data."""
    report_df = check_lake_keys(Lake(spark, args.lake))
    raise_on_failures(
        report_df.filter("required"), f"the lake at {args.lake} has broken keys"
    )
    return report_df


@register_command("reconcile", "arrivals", *CSV_SOURCES, "lake", optional=["multiline"])
def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile source rows against the lake's tables."""
    return reconcile(_open_sources(spark, args), Lake(spark, args.lake))


@register_command("sql", "lake", "statement", optional=["output", "overwrite"])
def _sql(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a SQL query against the lake's tables."""
    lake = Lake(spark, args.lake)
    tables = {name: lake.read(name) for name in lake.table_names()}
    return _write_or_return(run_sql(spark, tables, args.statement), args)


@register_command(
    "snapshot",
    *SOURCES,
    "output",
    optional=[*FILE_OPTIONS, "sas-files", "extracts", "overwrite"],
)
def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Snapshot the raw sources as Parquet tables for the named queries."""
    sources = _open_sources(spark, args)
    write_snapshot(
        sources, args.output, _write_mode(args), args.sas_files, args.extracts
    )


@register_command("query", "name", "snapshot", optional=["output", "overwrite"])
def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named report, check or model on a snapshot."""
    return _write_or_return(QUERIES[args.name](spark, args.snapshot), args)


@register_command("stage-sas", "files", "output")
def _stage_sas(spark: SparkSession, args: Arguments) -> DataFrame:
    """Decode and stage SAS7BDAT files for the build, and show any unreadable files."""
    return sas.stage_files(sas.read_sas_files(spark, args.files), args.output).rejected


@register_command("stage-extracts", "files", "output")
def _stage_extracts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage valid CSV extract lines as arrival records, and show the rejected lines."""
    return quarantine.quarantine_extract_lines(
        read_lines(spark, args.files), args.output
    ).rejected


@register_command("quarantine", "arrivals", "labels", "output", optional=LABEL_OPTIONS)
def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split arrivals into accepted and rejected records, and count rejections by reason."""
    sources = _open_sources(spark, args)
    result = quarantine.quarantine_arrivals(
        sources.arrivals, sources.label_lines, args.output
    )
    return result.rejected.groupBy("reasons").count().orderBy("count", ascending=False)


@register_command("append", "arrivals", "lake", "delivery")
def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a delivery to the fact table and arrival dimensions, and validate the lake."""
    monthly.extend_lake(Lake(spark, args.lake), args.arrivals, args.delivery)


@register_command("withdraw", "lake", "delivery")
def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back a delivery loaded in error, even if later deliveries have been loaded."""
    changes_df = monthly.roll_back_delivery(Lake(spark, args.lake), args.delivery)
    logger.info("%d arrivals changed", changes_df.count())


@register_command("diff", "old-lake", "lake", "output", optional=["overwrite"])
def _diff(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the change sets between two lake builds, and count the changed arrivals."""
    old_lake = Lake(spark, args.old_lake)
    new_lake = Lake(spark, args.lake)
    changes_df = diff_lakes(old_lake, new_lake, args.output, _write_mode(args))
    return (
        changes_df.groupBy("table_name", "change")
        .count()
        .orderBy("table_name", "change")
    )


@register_command(
    "consolidate", *CHANNEL_OPTIONS, "labels", "lake", optional=[*LABEL_OPTIONS, "mode"]
)
def _consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load Parquet arrivals, SAS files and extracts into one star schema; show counts by source."""
    sources = _open_sources(spark, args)
    lake = Lake(spark, args.lake)
    sas_files_df = sas.read_sas_files(spark, args.sas_files)
    extract_lines_df = read_lines(spark, args.extracts)
    inputs = sources.arrivals, sas_files_df, extract_lines_df, sources.label_lines
    result = consolidate_arrivals(*inputs, lake, _build_options(args))
    return result.arrivals_by_country.orderBy("number_of_arrivals", ascending=False)


@register_command(
    "relabel", *SOURCES, "lake", "output", optional=[*FILE_OPTIONS, "overwrite"]
)
def _relabel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a new label file to the lookups, the reports, the quarantine and the enriched table."""
    lake = Lake(spark, args.lake)
    totals_df = relabel_lake(
        _open_sources(spark, args), lake, args.output, _write_mode(args)
    )
    return totals_df.orderBy("total", ascending=False)


@register_command(
    "fill-gaps", "temperatures", "output", optional=["multiline", "overwrite"]
)
def _fill_gaps(spark: SparkSession, args: Arguments) -> None:
    """Write each site's monthly temperatures with missing months imputed."""
    fill_temperature_gaps(
        _open_sources(spark, args).temperatures, args.output, _write_mode(args)
    )


@register_command("load-daily", "arrivals", "output", "last-day")
def _load_daily(spark: SparkSession, args: Arguments) -> None:
    """Backfill log dates missing from the landing table, up to --last-day."""
    loaded_days = LandingTable(spark, args.output).catch_up(
        _open_sources(spark, args).arrivals, args.last_day
    )
    logger.info("loaded %d days", len(loaded_days))


@register_command("reload-day", "arrivals", "output", "day")
def _reload_day(spark: SparkSession, args: Arguments) -> None:
    """Overwrite one log date in the landing table."""
    LandingTable(spark, args.output).load_days(
        _open_sources(spark, args).arrivals, [args.day]
    )


@register_command("load-months", "arrivals", "output", optional=["overwrite"])
def _load_months(spark: SparkSession, args: Arguments) -> None:
    """Write each arrival's latest record to a fact table partitioned by month."""
    incremental.load_fact_by_month(
        _open_sources(spark, args).arrivals, args.output, _write_mode(args)
    )


@register_command("reload-month", "arrivals", "output", "year", "month")
def _reload_month(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one monthly partition of the fact table with corrections applied."""
    incremental.reload_month(
        _open_sources(spark, args).arrivals, args.output, args.year, args.month
    )


@register_command("merge", "arrivals", "output", "delivery")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery into the table of current arrivals."""
    corrections.merge_delivery(
        _open_sources(spark, args).arrivals, args.output, args.delivery
    )


@register_command("refresh-dashboard", "arrivals", "output", "delivery")
def _refresh_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the stored arrival counts from a delivery."""
    dashboard.refresh_counts(
        _open_sources(spark, args).arrivals, args.output, args.delivery
    )
    return dashboard.read_counts(spark, args.output)


@register_command("compact", "output")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the changes written by merge or streaming jobs into one directory per table."""
    VersionedTables(spark, args.output).compact()


@register_command("publish", *SOURCES, "output", optional=[*FILE_OPTIONS, "overwrite"])
def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the wide table of enriched arrivals."""
    return publish.publish_enriched(
        _open_sources(spark, args), args.output, _write_mode(args)
    )


@register_command(
    "sample", "arrivals", "output", optional=["rate", "seed", "overwrite"]
)
def _sample(spark: SparkSession, args: Arguments) -> None:
    """Export a deterministic sample of each month as a CSV extract."""
    arrivals_df = _open_sources(spark, args).arrivals
    publish.export_sample(
        arrivals_df, args.output, args.rate, args.seed, _write_mode(args)
    )


@register_command("stream", "job", "files", "output", optional=STREAM_OPTIONS)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that land in a directory."""
    job, read_stream = STREAMING_JOBS[args.job]
    inputs = [
        read_stream(
            FileStreamSource(spark, args.files, args.files_per_batch, args.multiline)
        )
    ]
    if job is dashboards.count_by_country:
        inputs.append(_open_sources(spark, args).label_lines)
    job(*inputs, args.output, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landfall", description="Jobs of the arrivals lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand. Return exit code 1 if a check fails or an input or output is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or create_session("landfall"), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        logger.error("%s", exc)
        return 1
    if result_df is not None:
        result_df.show(truncate=False)
    return 0
