"""Parsers for the source date formats. Invalid dates return null.

No function converts through a timestamp, so results are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    expr,
    floor,
    lit,
    rlike,
    substring,
    trunc,
    when,
)

from landfall.functions.text import ColumnOrName, as_column

SAS_EPOCH = date(1960, 1, 1)
FIRST_SAS_DAY = (date.min - SAS_EPOCH).days
LAST_SAS_DAY = (date.max - SAS_EPOCH).days


def sas_days_to_date(days: ColumnOrName) -> Column:
    """Convert days since 1960-01-01 (floored) to a date; null for NaN or outside years 1-9999."""
    days = as_column(days)
    return when(
        (days >= FIRST_SAS_DAY) & (days < LAST_SAS_DAY + 1),
        date_add(expr(f"DATE '{SAS_EPOCH}'"), floor(days).cast("int")),
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    is_well_formed = rlike(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return when(is_well_formed, as_column(text).try_cast("date"))


def year_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format, such as a record's log date."""
    return _parse_eight_digit_date(
        text, r"\A(?!0000)[0-9]{8}\z", year=1, month=5, day=7
    )


def month_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``MMddyyyy`` format, such as a visitor's admit-until date."""
    return _parse_eight_digit_date(
        text, r"\A[0-9]{4}(?!0000)[0-9]{4}\z", year=5, month=1, day=3
    )


def _parse_eight_digit_date(
    text: ColumnOrName, pattern: str, year: int, month: int, day: int
) -> Column:
    parts = substring(text, year, 4), substring(text, month, 2), substring(text, day, 2)
    return when(rlike(text, lit(pattern)), concat_ws("-", *parts).try_cast("date"))


def iso_text(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(day).cast("string")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def to_month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)
