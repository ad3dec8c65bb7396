"""Small test corpora. All words, names and numbers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "line",
    "words",
    "size",
    "found",
    "rank",
    "a.b",
    "x y",
]
LONG_DOC_WORD_COUNT = 200_000


def words(count: int, seed: object, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def generate_text(
    word_count: int, seed: object, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(words(word_count, seed, alphabet))


def create_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create documents from tuples of leading column values; the remaining columns are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(num_partitions)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


EDGE_CASE_ROWS = [
    (1, None, None, "null text"),
    (2, "", "aa", "empty"),
    (3, " \t\n\r", "aa", "blank"),
    (4, generate_text(80, "twice"), "aa", "repeated row"),
    (4, generate_text(80, "twice"), "aa", "repeated row"),
    (5, generate_text(80, "twice"), None, "copy"),
    (None, generate_text(80, "twice"), "aa", "copy without id"),
    (6, generate_text(60, "one"), "aa", "shared id"),
    (6, generate_text(60, "other"), "aa", "shared id too"),
    (7, generate_text(LONG_DOC_WORD_COUNT, "long"), "aa", "long"),
    (-8, "日本語 😀 é \x00 İ", None, "unusual"),
    (None, None, None, None),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load ``EDGE_CASE_ROWS`` and add ``CONFLICTING_COLUMNS``; ``source`` labels each case."""
    return create_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_edge_case_results(result_df: DataFrame) -> dict:
    """Return rows keyed by ``source``, asserting that none was dropped, added or overwritten."""
    rows = result_df.collect()
    assert sorted(str(row.source) for row in rows) == sorted(
        str(row[3]) for row in EDGE_CASE_ROWS
    )
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    return {row.source: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
