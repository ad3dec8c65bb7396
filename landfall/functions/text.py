"""String cleaning and numeric parsing. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    ltrim,
    nullif,
    rlike,
    split,
    when,
)

ColumnOrName = Column | str

WHITESPACE = " \t\r\n"

# Plain decimals only: no exponent, plus sign, thousands separator or special values such as NaN.
NUMBER_PATTERN = r"\A[ \t\r\n]*-?[0-9]{1,15}(\.[0-9]+)?[ \t\r\n]*\z"
INTEGER_PATTERN = r"\A[ \t\r\n]*-?[0-9]{1,15}[ \t\r\n]*\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots, spaces and hyphens."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim spaces, tabs and line breaks from both ends; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def folded(text: ColumnOrName) -> Column:
    """Normalize a string by trimming and lowercasing, for matching names across sources."""
    return lower(trim_whitespace(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_quotes(text: ColumnOrName) -> Column:
    """Strip surrounding single quotes, trimming whitespace both outside and inside them."""
    return trim_whitespace(btrim(trim_whitespace(text), lit("'")))


def split_field(text: ColumnOrName, index: int, delimiter: str = ",") -> Column:
    """Split a string and return the trimmed field at a zero-based index; null if out of range."""
    return trim_whitespace(get(split(text, rf"\Q{delimiter}\E"), index))


def in_list(value: ColumnOrName, allowed: tuple[str, ...]) -> Column:
    """Check whether the value exactly matches one of ``allowed``; null input returns false."""
    return coalesce(as_column(value).isin(list(allowed)), lit(False))


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is a plain decimal number, ignoring surrounding whitespace."""
    return rlike(text, lit(NUMBER_PATTERN))


def is_integer(text: ColumnOrName) -> Column:
    """Check whether a string is a plain integer with no decimal point."""
    return rlike(text, lit(INTEGER_PATTERN))


def number(text: ColumnOrName) -> Column:
    """Parse a string as a double; null for malformed values such as ``n/a`` or ``12,400``."""
    return when(is_number(text), as_column(text).try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string as a bigint; null unless it is an integer."""
    return when(is_integer(text), as_column(text).try_cast("bigint"))


def without_leading_zeros(text: ColumnOrName) -> Column:
    """Trim and strip leading zeros so ``00123`` matches ``123``; null if the result is empty."""
    return empty_to_null(ltrim(trim_whitespace(text), lit("0")))
