"""Readers for the lake's raw sources, from either the delivered files or a Parquet snapshot.

Both readers return the same DataFrames: raw arrivals, numbered label lines, and the three CSV
sources as string columns named after their headers, with empty fields as null.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.columns import empty_text_to_null
from landfall.schemas import CSV_SEPARATORS, HEADER_NAMES, RAW_ARRIVALS_SCHEMA
from landfall.sources.delimited import infer_types, parse_csv, read_csv
from landfall.sources.labels import (
    COUNTRY_LINES,
    PORT_LINES,
    read_label_file,
    with_ranges,
)
from landfall.sources.lake import Lake
from landfall.sources.lines import read_lines
from landfall.sources.sas import read_sas_files
from landfall.sources.staging import is_staging_folder, read_staged


@dataclass(frozen=True, kw_only=True)
class SourcePaths:
    """Paths to the source files. A job needs only the paths of the sources that it reads."""

    arrivals: str | None = None
    labels: str | None = None
    demographics: str | None = None
    airports: str | None = None
    temperatures: str | None = None


@dataclass(frozen=True, kw_only=True)
class FileOptions:
    """Options for reading the source files.

    ``multiline`` allows line breaks in quoted CSV values. The two ranges locate the country and
    port lists in the label file. With ``strict``, a malformed CSV record or label line fails the
    job before it writes anything; otherwise a warning is logged.
    """

    multiline: bool = False
    strict: bool = False
    country_lines: range = COUNTRY_LINES
    port_lines: range = PORT_LINES


class RawFiles:
    """Reader for the delivered files: a Parquet directory, a text file and three CSV sources."""

    def __init__(
        self,
        spark: SparkSession,
        paths: SourcePaths,
        options: FileOptions | None = None,
    ):
        self.spark = spark
        self.paths = paths
        self.options = options or FileOptions()

    @cached_property
    def arrivals(self) -> DataFrame:
        """Arrival records from plain Parquet or a staging directory's accepted partition."""
        path = self._path("arrivals")
        df = self.spark.read.parquet(path)
        if is_staging_folder(df):
            return read_staged(self.spark, path, RAW_ARRIVALS_SCHEMA).accepted
        return df

    @cached_property
    def label_lines(self) -> DataFrame:
        """The numbered lines of the code-label file, with country and port flags."""
        lines_df = read_label_file(self.spark, self._path("labels"))
        return with_ranges(
            lines_df, self.options.country_lines, self.options.port_lines
        )

    @cached_property
    def demographics(self) -> DataFrame:
        """City demographics, roughly one row per city and race."""
        return self._csv("demographics", CSV_SEPARATORS["demographics_raw"])

    @cached_property
    def airports(self) -> DataFrame:
        """Airports worldwide."""
        return self._csv("airports", CSV_SEPARATORS["airports_raw"])

    @cached_property
    def temperatures(self) -> DataFrame:
        """Monthly temperatures by site."""
        return self._csv("temperatures", CSV_SEPARATORS["temperature_raw"])

    def _csv(self, source: str, separator: str) -> DataFrame:
        path, options = self._path(source), self.options
        return parse_csv(
            self.spark, path, separator, options.multiline, options.strict
        ).rows

    def _path(self, source: str) -> str:
        path = getattr(self.paths, source)
        if path is None:
            raise ValueError(f"this job needs the path of the {source}")
        return str(path)


class Snapshot:
    """The sources as a folder of ``<name>.parquet`` tables, such as ``arrivals_raw.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table exactly as it is stored."""
        return Lake(self.spark, self.folder).read(name)

    def csv_source(self, name: str) -> DataFrame:
        """Read a table with its original CSV header names and empty strings converted to null."""
        return empty_text_to_null(self.table(name)).withColumnsRenamed(
            HEADER_NAMES[name]
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """Arrival records, one row per delivered version."""
        return self.table("arrivals_raw")

    @cached_property
    def label_lines(self) -> DataFrame:
        """The numbered lines of the code-label file."""
        return self.table("label_lines")

    @cached_property
    def demographics(self) -> DataFrame:
        """City demographics, roughly one row per city and race."""
        return self.csv_source("demographics_raw")

    @cached_property
    def airports(self) -> DataFrame:
        """Airports worldwide."""
        return self.csv_source("airports_raw")

    @cached_property
    def temperatures(self) -> DataFrame:
        """Monthly temperatures by site."""
        return self.csv_source("temperature_raw")


Sources = RawFiles | Snapshot


def write_snapshot(
    sources: RawFiles,
    folder: str,
    mode: str = "error",
    sas_path: str | None = None,
    extracts_path: str | None = None,
) -> None:
    """Write the source files to a Parquet snapshot so later queries need not parse them again."""
    csv_sources = {
        "demographics_raw": sources.demographics,
        "airports_raw": sources.airports,
        "temperature_raw": sources.temperatures,
    }
    tables = {"arrivals_raw": sources.arrivals, "label_lines": sources.label_lines}
    tables |= {name: _with_plain_names(df, name) for name, df in csv_sources.items()}
    if sas_path:
        tables["sas_files"] = read_sas_files(sources.spark, sas_path)
    if extracts_path:
        tables["extract_lines"] = read_lines(sources.spark, extracts_path)
    Lake(sources.spark, folder).save(tables, mode)


def register_typed_source(
    spark: SparkSession, name: str, path: str, multiline: bool = False
) -> DataFrame:
    """Register a CSV source as a typed temp view and return each column's inferred type.

    For ``airports_raw`` the view is ``airports_raw_typed``. It uses the snapshot's column names,
    which need no quoting.
    """
    raw_df = read_csv(spark, path, CSV_SEPARATORS[name], multiline)
    inferred = infer_types(_with_plain_names(raw_df, name))
    inferred.rows.createOrReplaceTempView(f"{name}_typed")
    return inferred.columns


def _with_plain_names(df: DataFrame, name: str) -> DataFrame:
    return df.withColumnsRenamed(
        {header: column for column, header in HEADER_NAMES[name].items()}
    )
