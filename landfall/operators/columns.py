"""Helpers for renaming, dropping and adding columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from landfall.functions.text import quoted


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, raising ``ValueError`` if the column count differs.

    An extra or missing column would misalign all subsequent names.
    """
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def drop_leading_column(df: DataFrame) -> DataFrame:
    """Drop the first column (the row index of an exported table), regardless of its name."""
    return df.drop(df.columns[0])


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in an all-string DataFrame, matching the CSV reader."""
    return df.selectExpr(
        *[f"nullif({name}, '') AS {name}" for name in map(quoted, df.columns)]
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark cannot inline it into filters.

    Inlining would re-evaluate the expression, and can make a generated method too large for the
    JVM to compile.
    """
    return explode(array(expression))
