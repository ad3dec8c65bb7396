"""Bloom filter prefiltering to avoid shuffling rows that an operation cannot affect.

Keys are hashed into a broadcast Bloom filter of at most 8 MB. Rows that miss the filter definitely
match no key, and the rest go on to an exact step. Correctness never depends on the filter: beyond
roughly ten million keys, it just passes more false positives to that step.

Every function scans its input more than once, so the input should be materialized.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from landfall.functions.text import quoted
from landfall.operators.joins import join_null_safe

# The high bits of a key's hash select a block; the low bits select one bit in each of its words.
BLOCK_BITS = 18
BLOOM_WORD_MASKS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(4)
}

KEY_BUCKETS = 4096
TASK_ROWS = 500_000


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches (null-safe)."""
    key_sql = ", ".join(
        f"CAST({quoted(name)} AS {df.schema[name].dataType.simpleString()})"
        for name in keys.columns
    )
    hash_exprs = (
        f"xxhash64({key_sql}) AS _hash",
        f"shiftrightunsigned(_hash, {64 - BLOCK_BITS}) AS _block",
    )
    word_aggs = [
        expr(f"bit_or({mask}) AS {word}") for word, mask in BLOOM_WORD_MASKS.items()
    ]
    blocks = keys.selectExpr(*hash_exprs).groupBy("_block").agg(*word_aggs)
    probed = df.selectExpr("*", *hash_exprs).join(broadcast(blocks), "_block", "left")
    is_hit = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) <> 0"
        for word, mask in BLOOM_WORD_MASKS.items()
    )
    temp_cols = "_hash", "_block", *BLOOM_WORD_MASKS
    return probed.filter(is_hit).drop(*temp_cols), probed.filter(
        f"NOT ({is_hit})"
    ).drop(*temp_cols)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into exact matches for ``keys`` and non-matches (null-safe).

    The keys themselves are never broadcast. Spark estimates column size as a fraction of the
    compressed file size, so it would underestimate ten million ids from a wide table at a few MB.
    """
    candidates, unmatched = split_by_bloom_filter(df, keys)
    distinct_keys = keys.distinct().withColumn("_wanted", lit(True)).hint("merge")
    # Use a left join: Spark would push a semi or anti join below the filter and shuffle all rows.
    joined = join_null_safe(candidates, distinct_keys, keys.columns, "left")
    return (
        joined.filter("_wanted").drop("_wanted"),
        joined.filter("_wanted IS NULL").drop("_wanted").unionByName(unmatched),
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is known unique."""
    return split_by_bloom_filter(df, _find_duplicate_keys(df, keys))


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*map(quoted, keys)).agg(count("*").alias("_rows"))
    return counts.filter("_rows > 1").drop("_rows")


def reduce_duplicates(
    df: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reducer(df)``, applying the reducer only to rows whose key may be duplicated.

    ``reducer`` must process each key independently and leave rows with a unique key unchanged.
    All keys are shuffled, but full rows are shuffled only for duplicate candidates.
    """
    candidates, unique = split_duplicate_candidates(df, keys)
    reduced = reducer(candidates)
    return reduced.unionByName(unique.select(*map(quoted, reduced.columns)))


def reduce_duplicates_balanced(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Like ``reduce_duplicates``, with about ``TASK_ROWS`` rows per task under any session config.

    Eagerly counts the rows in each key-hash bucket to choose the number of partitions. Keys are
    repartitioned before counting, and rows before sorting. Buckets too large for one task, such as
    those with a hot key, skip repartitioning so that ``reducer`` can shrink them map-side.

    ``reducer`` receives the rows and the grouping columns. These include the partition id so that
    Spark recognises rows are already co-partitioned; it would not for a floating-point key alone.
    """
    key_hash = xxhash64(*map(quoted, keys))
    bucket = pmod(key_hash, lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_ids = [
        i for i, size in bucket_sizes.items() if size > total / KEY_BUCKETS + TASK_ROWS
    ]
    num_partitions = max(ceil(total / TASK_ROWS), 1)

    df = df.withColumn("_task", pmod(key_hash, lit(num_partitions)).cast("int"))
    non_skewed = df.filter(~bucket.isin(skewed_ids))
    group_cols = ["_task", *keys]
    keys_df = non_skewed.select(*map(quoted, group_cols)).repartitionById(
        num_partitions, "_task"
    )
    candidates, unique = split_by_bloom_filter(
        non_skewed, _find_duplicate_keys(keys_df, group_cols).drop("_task")
    )
    reduced = reducer(candidates.repartitionById(num_partitions, "_task"), group_cols)
    if skewed_ids:
        reduced = reduced.unionByName(
            reducer(df.filter(bucket.isin(skewed_ids)), group_cols)
        )
    return reduced.unionByName(unique.select(*map(quoted, reduced.columns))).drop(
        "_task"
    )
