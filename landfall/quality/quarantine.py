"""Quarantine invalid input with rejection reasons instead of dropping it or failing the load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from landfall.functions.dates import sas_days_to_date
from landfall.operators.columns import rename_positional
from landfall.plans.codes import build_port_lookup, with_country
from landfall.schemas import RAW_NAMES
from landfall.sources.extracts import parse_extract_lines
from landfall.sources.staging import StagingResult, stage

# Rejection conditions for arrival records, in the order their reasons are reported.
ARRIVAL_RULES = {
    "no_id": "cicid IS NULL OR isnan(cicid)",
    "no_arrival_date": "arrived IS NULL",
    "wrong_period": (
        "arrived IS NOT NULL AND NOT (i94yr <=> year(arrived) AND i94mon <=> month(arrived))"
    ),
    "left_before_arrival": "departed < arrived",
    "bad_age": "i94bir < 0 OR i94bir > 120",
    "unknown_residence": "residence IS NULL",
    "unknown_port": "port_city IS NULL",
}


def with_rejection_reasons(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules that is null for valid records."""
    arrivals_with_dates = rename_positional(arrivals, RAW_NAMES).withColumns(
        {
            "arrived": sas_days_to_date("arrdate"),
            "departed": sas_days_to_date("depdate"),
        }
    )
    ports = broadcast(
        build_port_lookup(label_lines).withColumnRenamed("port", "i94port")
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in ARRIVAL_RULES.items()
    )
    return (
        with_country(arrivals_with_dates, label_lines, "i94res", "residence")
        .join(ports, "i94port", "left")
        .selectExpr(
            *RAW_NAMES, f"nullif(concat_ws(',', {reason_exprs}), '') AS reasons"
        )
    )


def quarantine_arrivals(
    arrivals: DataFrame, label_lines: DataFrame, path: str, mode: str = "error"
) -> StagingResult:
    """Stage valid records for the lake build and quarantine the invalid ones."""
    staged = stage(with_rejection_reasons(arrivals, label_lines), "reasons", path, mode)
    return StagingResult(staged.accepted.drop("reasons"), staged.rejected)


def quarantine_extract_lines(
    lines: DataFrame, path: str, mode: str = "error"
) -> StagingResult:
    """Stage valid extract lines as typed records; quarantine the rest with location and reason."""
    staged = stage(parse_extract_lines(lines), "reason", path, mode)
    return StagingResult(
        staged.accepted.select(*RAW_NAMES),
        staged.rejected.select("file_name", "line_no", "line", "reason", "bad_column"),
    )
