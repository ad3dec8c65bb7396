"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, levenshtein

from landfall.functions.text import number, quoted
from landfall.sources.scratch import materialize

# With two or three numeric columns, this keeps the broadcast hash table well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a computed lookup table of any size with one row per key.

    The lookup is materialized first, so Spark knows its actual size and broadcasts it only if it
    is small. Otherwise both sides feed the join directly from a shuffle, the only plan shape in
    which adaptive query execution (AQE) can split a skewed key across tasks. AQE cannot do so when
    the lookup comes directly from an aggregation on the join key.
    """
    # AQE also skips skew handling if a downstream step could reuse the join's partitioning.
    # Prevent that by joining on temporary copies of the keys and then dropping them.
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    keyed_df = df.withColumns(
        {alias: col(quoted(key)) for key, alias in aliases.items()}
    )
    keyed_lookup = materialize(lookup).withColumnsRenamed(aliases)
    return keyed_df.join(keyed_lookup, list(aliases.values()), how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    stored: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized table and add a broadcast hint if it has at most ``max_rows`` rows.

    Assumes a few numeric columns per row. Larger tables use a shuffle join, with the same result.
    """
    return broadcast(stored) if stored.count() <= max_rows else stored


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def filter_to_batch_key_range(
    stored: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return stored rows the batch could duplicate: those whose key is null or in its key range.

    When keys increase over time, Parquet statistics let the scan skip most historical data.
    """
    min_key, max_key = batch.select(F.min(key), F.max(key)).first()
    return stored.filter(isnull(key) | col(key).between(min_key, max_key))


def join_numeric_code(
    df: DataFrame, key: str, lookup: DataFrame, label_col: str, how: str = "left"
) -> DataFrame:
    """Add ``label_col`` by joining ``key`` to the lookup's string ``code``, parsed as a number.

    Non-numeric codes match nothing, whereas an implicit cast would fail the job.
    """
    return df.join(lookup.select(number("code").alias(key), label_col), key, how)


def left_join_details(parents: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left-join unique parent rows to detail rows that may be heavily skewed on the join key.

    AQE can split skewed partitions on the right side of an inner join, but not of a left join,
    so this unions an inner join with the unmatched parents.
    """
    parents = materialize(parents)
    unmatched = parents.join(details.select(key).distinct(), key, "left_anti")
    return parents.join(details, key).unionByName(unmatched, allowMissingColumns=True)


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return string pairs within Levenshtein distance 1 from two single-column DataFrames.

    Such strings are equal after deleting at most one character from each. These deletion variants
    serve as blocking keys, each of which can be shared by only a bounded number of strings.
    """
    variants = [
        df.distinct()
        .selectExpr(name, f"explode(sequence(0, length({name}))) AS cut")
        .selectExpr(
            name, f"xxhash64(left({name}, cut) || substr({name}, cut + 2)) AS form"
        )
        for df, name in ((left, quoted(*left.columns)), (right, quoted(*right.columns)))
    ]
    candidates = variants[0].join(variants[1], "form").drop("form")
    return candidates.filter(
        levenshtein(*map(quoted, candidates.columns), 1) >= 0
    ).distinct()
