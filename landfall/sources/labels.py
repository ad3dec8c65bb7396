"""Parse the code-label file: lists of ``code = 'label'`` entries under ``value`` headings."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    last,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
)

from landfall.functions.text import empty_to_null, strip_quotes, trim_whitespace

logger = logging.getLogger(__name__)

# Zero-based line ranges of the country and port lists in the source file.
COUNTRY_LINES = range(10, 298)
PORT_LINES = range(303, 962)

HEADING_PATTERN = r"\A(?i:value)[ \t]+\$?([A-Za-z0-9_]+)\z"
LINES_PER_PAGE = 10_000


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` with its zero-based ``line_no``. The file is small, so read it whole."""
    content = regexp_replace("value", r"\A\ufeff|(\r\n|\n|\r)\z", "")
    numbered_lines = posexplode(split(content, r"\r\n|\n|\r"))
    lines_df = spark.read.text(path, wholetext=True).select(numbered_lines)
    return lines_df.selectExpr("CAST(pos AS BIGINT) AS line_no", "col AS line")


def with_ranges(
    lines_df: DataFrame, countries: range | None = None, ports: range | None = None
) -> DataFrame:
    """Add the ``in_countries`` and ``in_ports`` flags based on line ranges.

    The flags are stored with the lines, including in snapshots, so all downstream readers use the
    same ranges. If a range is omitted, the existing flag is kept, or else the default range is used.
    """
    flag_ranges = {
        "in_countries": (countries, COUNTRY_LINES),
        "in_ports": (ports, PORT_LINES),
    }
    ranges = {
        flag: default if override is None else override
        for flag, (override, default) in flag_ranges.items()
        if override is not None or flag not in lines_df.columns
    }
    return lines_df.withColumns(
        {flag: expr(_line_range_sql(r)) for flag, r in ranges.items()}
    )


def country_lines(lines_df: DataFrame, line_range: range | None = None) -> DataFrame:
    """Return the lines of the country list, as flagged by ``with_ranges``."""
    return with_ranges(lines_df, countries=line_range).filter("in_countries")


def port_lines(lines_df: DataFrame, line_range: range | None = None) -> DataFrame:
    """Return the lines of the port list, as flagged by ``with_ranges``."""
    return with_ranges(lines_df, ports=line_range).filter("in_ports")


def _line_range_sql(line_range: range) -> str:
    return f"line_no BETWEEN {line_range.start} AND {line_range.stop - 1}"


def parse_entries(lines_df: DataFrame) -> DataFrame:
    """Split each line on its first ``=`` into ``code`` and ``label``; drop lines without one."""
    parts = split("line", "=", 2)
    label = regexp_replace(trim_whitespace(get(parts, 1)), r";\z", "")
    return lines_df.filter("contains(line, '=')").withColumns(
        {"code": strip_quotes(get(parts, 0)), "label": strip_quotes(label)}
    )


def code_labels(lines_df: DataFrame) -> DataFrame:
    """Return ``code`` and ``label`` pairs, keeping the last label for duplicate codes."""
    return (
        parse_entries(lines_df)
        .groupBy("code")
        .agg(max_by("label", "line_no").alias("label"))
    )


def report_malformed_lines(lines_df: DataFrame, strict: bool = False) -> list[int]:
    """Log and return the line numbers of malformed country and port lines; raise if ``strict``."""
    in_range_df = with_ranges(lines_df).filter("in_countries OR in_ports")
    malformed_df = in_range_df.filter("NOT contains(line, '=')").select("line_no")
    line_numbers = sorted(line_no for (line_no,) in malformed_df.collect())
    if line_numbers:
        message = f"label lines without '=': {', '.join(map(str, line_numbers))}"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return line_numbers


def parse_label_lists(
    lines_df: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Parse every list in the file into ``list_name``, ``code``, ``label`` and ``line_no``.

    Lists are identified by their headings, so this keeps working when lines are added to the file.
    Headings are forward-filled within each page of lines. Only one row per page goes through a
    global window, to propagate headings from earlier pages.
    """
    heading = lower(
        empty_to_null(regexp_extract(trim_whitespace("line"), HEADING_PATTERN, 1))
    )
    paged_df = lines_df.filter(~trim_whitespace("line").startswith("/*")).withColumns(
        {"heading": heading, "page": expr(f"line_no DIV {lines_per_page}")}
    )
    last_heading = last("heading", ignorenulls=True)
    prior_pages_window = Window.orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        paged_df.groupBy("page")
        .agg(
            expr(
                "max_by(heading, line_no) FILTER (WHERE heading IS NOT NULL) AS heading"
            )
        )
        .select("page", last_heading.over(prior_pages_window).alias("carried"))
    )
    page_heading = last_heading.over(Window.partitionBy("page").orderBy("line_no"))
    filled_df = paged_df.join(carryover_df, "page").withColumn(
        "list_name", coalesce(page_heading, "carried")
    )
    return (
        parse_entries(filled_df.filter("list_name IS NOT NULL"))
        .groupBy("list_name", "code")
        .agg(
            max_by("label", "line_no").alias("label"), F.max("line_no").alias("line_no")
        )
    )
