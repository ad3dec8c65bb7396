"""Uniform shuffling into exactly sized shards, using a hypergeometric communication matrix.

This follows Gustedt, "Efficient sampling of random permutations" (2008). The matrix holds the
number of rows each input partition sends to each target, sampled from exactly the distribution
that a uniform permutation would produce. Each partition permutes its rows and distributes them
according to its row of the matrix, and each target permutes the rows it receives.

A target is a segment of one shard's slots, so a large shard is still processed by many tasks. The
matrix is never materialized: it is defined by seeded draws down a binary tree over the partitions,
and each partition recomputes only the draws on its own path.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    shiftright,
    xxhash64,
)

from landfall.llm.batches import counts_to_offsets
from landfall.llm.documents import unpack_row, pack_row
from landfall.sources.scratch import materialize

# monotonically_increasing_id() puts the partition id above the 33 low bits of the row number.
ROW_BITS = 33


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, segment_rows: int = 50_000
) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, larger shards come first, and slots are contiguous. The
    assignment ignores column values, so nulls, long texts and duplicates get no special handling,
    and duplicates are spread across shards. The result is deterministic for a given seed and input
    partitioning. A task permutes at most ``segment_rows`` rows at a time.
    """
    if num_shards < 1 or segment_rows < 1:
        raise ValueError("there must be at least one shard, and one row per segment")
    # Materialize the row ids so they stay stable when a task is retried after executor loss.
    indexed = materialize(
        df.select(pack_row(), monotonically_increasing_id().alias("origin"))
    )
    row_counts = dict(indexed.groupBy(shiftright("origin", ROW_BITS)).count().collect())
    partition_sizes = [
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    ]

    shard_sizes = _split_evenly(sum(partition_sizes), num_shards)
    segments_per_shard = max(1, -(-shard_sizes[0] // segment_rows))
    segment_sizes = np.array(
        [_split_evenly(size, segments_per_shard) for size in shard_sizes]
    )

    assigned = indexed.withColumn(
        "target",
        _assign_segment(counts_to_offsets(partition_sizes), segment_sizes, seed),
    )
    window = Window.partitionBy("target.shard", "target.first_slot")
    row_number = F.row_number().over(
        window.orderBy(xxhash64(lit(seed), "origin"), "origin")
    )
    return unpack_row(
        assigned,
        {"shard": "target.shard", "slot": col("target.first_slot") + row_number - 1},
    )


def write_shards(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet partitioned by ``shard``, with rows sorted by ``slot`` in file name order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode(mode).partitionBy("shard").parquet(path)


def sample_transfer_counts(
    partition_id: int,
    partition_offsets: np.ndarray,
    target_sizes: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Sample the number of rows that one input partition sends to each target."""
    low, high = 0, len(partition_offsets) - 1
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_hypergeometric(
            rng, target_sizes, partition_offsets[mid] - partition_offsets[low]
        )
        if partition_id < mid:
            high, target_sizes = mid, left_counts
        else:
            low = mid
            target_sizes = target_sizes - left_counts
    return target_sizes


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, draws: int
) -> np.ndarray:
    """Sample per-category counts without replacement (multivariate hypergeometric).

    NumPy's sampler is limited to a population of one billion. This one uses Bernoulli sampling to
    pick a uniform subset of roughly the right size, then repeats the process to correct the size.
    """
    counts = np.zeros_like(population)
    while draws:
        sample = rng.binomial(population, draws / population.sum())
        if sample.sum() > draws:
            population = sample
        else:
            counts = counts + sample
            population = population - sample
            draws = draws - sample.sum()
    return counts


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _assign_segment(
    partition_offsets: np.ndarray, segment_sizes: np.ndarray, seed: int
) -> Column:
    """Map each row's ``origin`` to its target segment, a struct of ``shard`` and ``first_slot``."""
    sizes = segment_sizes.ravel()
    segments_per_shard = segment_sizes.shape[1]
    first_slots = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel()

    def sample_targets(partition_id: int) -> np.ndarray:
        targets = np.repeat(
            np.arange(len(sizes)),
            sample_transfer_counts(partition_id, partition_offsets, sizes, seed),
        )
        return np.random.default_rng(
            [seed, partition_id, partition_id + 1]
        ).permutation(targets)

    @pandas_udf("shard int, first_slot bigint")
    def assign_targets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cached_partition_id = cached_targets = None
        for row_ids in batches:
            partition_ids, row_numbers = np.divmod(row_ids.to_numpy(), 1 << ROW_BITS)
            segment_ids = np.empty(len(row_ids), np.int64)
            for partition_id in pd.unique(partition_ids):
                if partition_id != cached_partition_id:
                    cached_partition_id = partition_id
                    cached_targets = sample_targets(partition_id)
                segment_ids[partition_ids == partition_id] = cached_targets[
                    row_numbers[partition_ids == partition_id]
                ]
            yield pd.DataFrame(
                {
                    "shard": segment_ids // segments_per_shard,
                    "first_slot": first_slots[segment_ids],
                }
            )

    return assign_targets("origin")
