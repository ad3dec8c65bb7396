"""Build document keys and join an operator's results back to its input rows.

``doc_id`` may be null or duplicated, so documents are keyed on both id and text. Rows with the same
id and text are treated as one document and get the same result. Documents are ordered by id, nulls
last, and then by a hash of the text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, xxhash64

DOC_KEY_COLUMNS = ["doc", "variant"]
NULL_ID_SENTINEL = (1 << 63) - 1


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY_COLUMNS``, which are never null, followed by the given columns."""
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(isnull("doc_id"), isnull("text"), "text").alias("variant"),
        *columns,
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return struct("*").alias("row")


def join_doc_results(docs: DataFrame, doc_results: DataFrame) -> DataFrame:
    """Left-join each packed ``row`` to its document's results, which are null if there are none.

    ``doc_results`` should be materialised so that Spark knows its size and can split the join.
    """
    return select_with_doc_key(docs, pack_row()).join(
        doc_results, DOC_KEY_COLUMNS, "left"
    )


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column | str]) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, given as columns or SQL expressions.

    A result column replaces an input column of the same name, keeping its position.
    """
    pending = {
        name: (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in result_columns.items()
    }
    input_columns = [
        pending.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*input_columns, *pending.values())


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Spark would otherwise re-evaluate the expression at each reference inside a lambda function.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
