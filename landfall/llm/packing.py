"""Packing of document pieces into training sequences, modelled as a cutting-stock problem.

Only a length histogram is collected to the driver, and the resulting plan has at most two patterns
per length bucket, so neither grows with the corpus. The pieces in each bucket are then ranked in
parallel, and each rank maps to a slot in a sequence.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pandas_udf,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from landfall.llm.batches import counts_to_offsets
from landfall.llm.cutting_stock import plan_bins
from landfall.llm.documents import unpack_row, pack_row
from landfall.sources.scratch import materialize


def pack_pieces(pieces: DataFrame, max_length: int = 4096, step: int = 8) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0, hold at most ``max_length`` tokens and have no gaps. Planning
    rounds lengths up to a multiple of ``step``, which adds about ``step / 2`` tokens of padding per
    piece. Pieces are never split. Ties in length are broken by input order, and duplicate rows each
    get a slot. Raises ``ValueError`` if a length is null, below 1 or above ``max_length``.
    """
    if step < 1 or max_length % step:
        raise ValueError(
            f"the step, {step}, must divide the sequence length, {max_length}"
        )
    stored = materialize(
        pieces.select(
            pack_row(),
            coalesce(ceil(col("length") / step), lit(0)).alias("size"),
            spark_partition_id().alias("block"),
            monotonically_increasing_id().alias("piece"),
        )
    )
    partition_counts = materialize(stored.groupBy("size", "block").count())
    histogram = np.array(
        sorted(partition_counts.groupBy("size").sum("count").collect()), np.int64
    )
    if not len(histogram):
        return unpack_row(stored, {"sequence_id": "0L", "offset": "0L"})
    sizes, demand = histogram.T
    if sizes[0] < 1 or sizes[-1] * step > max_length:
        raise ValueError(f"every piece must have a length from 1 to {max_length}")

    sequence_id = _rank_to_sequence_id(*plan_bins(sizes, demand, max_length // step))
    assigned = _rank_pieces_by_size(stored, partition_counts, sizes, demand).withColumn(
        "sequence_id", sequence_id
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("row.length").over(sequence_window) - col("row.length")
    return unpack_row(assigned, {"sequence_id": "sequence_id", "offset": offset})


def build_sequences(
    packed: DataFrame, max_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded length ``tokens`` and ``pieces``.

    A sequence is padded to ``max_length`` unless its length is already a power of two.
    """
    pad_hex = np.array([pad_id], "<u4").tobytes().hex()
    pad_count_sql = f"if(bit_count(tokens) = 1, 0, {max_length} - tokens)"
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(piece_struct)).alias("parts"),
            F.sum("length").alias("tokens"),
        )
        .select(
            "sequence_id",
            concat(
                expr("aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"),
                expr(f"unhex(repeat('{pad_hex}', {pad_count_sql}))"),
            ).alias("ids"),
            "tokens",
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _rank_pieces_by_size(
    stored: DataFrame,
    partition_counts: DataFrame,
    sizes: np.ndarray,
    demand: np.ndarray,
) -> DataFrame:
    """Assign each piece a global zero-based rank by size. No window exceeds one input partition."""
    size_offset = map_from_arrays(lit(sizes), lit(counts_to_offsets(demand)[:-1]))[
        col("size")
    ]
    partition_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("block")
    ) - col("count")
    start_ranks = partition_counts.select(
        "size", "block", (size_offset + partition_offset).alias("first")
    )
    local_rank = (
        row_number().over(Window.partitionBy("size", "block").orderBy("piece")) - 1
    )
    return stored.join(start_ranks, ["size", "block"]).withColumn(
        "rank", col("first") + local_rank
    )


def _rank_to_sequence_id(patterns: np.ndarray, counts: np.ndarray) -> Column:
    """Map ranks to sequence ids, using one rank range per (size, pattern) pair that has slots."""
    size_idx, pattern_idx = np.nonzero(patterns.T)
    slots = patterns[pattern_idx, size_idx]
    first_rank = counts_to_offsets(slots * counts[pattern_idx])
    first_sequence = counts_to_offsets(counts)[pattern_idx]

    @pandas_udf("bigint")
    def get_sequence_ids(ranks: pd.Series) -> pd.Series:
        range_idx = np.searchsorted(first_rank, ranks, "right") - 1
        return (
            first_sequence[range_idx]
            + (ranks - first_rank[range_idx]) // slots[range_idx]
        )

    return get_sequence_ids("rank")
