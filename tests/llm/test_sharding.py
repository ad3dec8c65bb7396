"""Test exact shard sizes and the distribution of the block-to-shard communication matrix."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm.sharding import (
    draw_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([5, 0, 3, 2])
    outcome_counts = Counter(
        tuple(draw_hypergeometric(rng, population, 4)) for _ in range(10_000)
    )
    for outcome, count in outcome_counts.items():
        expected_prob = np.prod(
            [comb(*pair) for pair in zip(population, outcome)]
        ) / comb(10, 4)
        assert sum(outcome) == 4 and count / 10_000 == pytest.approx(
            expected_prob, abs=0.015
        )


def test_transfer_counts_sampled_per_block_have_exact_row_and_column_sums():
    block_sizes = np.array([7 * 10**11, 0, 3, 2 * 10**11, 10**11 - 3])
    target_sizes = np.full(8, 10**12 // 8)
    bounds = np.cumsum([0, *block_sizes])
    matrix = np.array(
        [
            sample_transfer_counts(block, bounds, target_sizes, seed=1)
            for block in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix.min() >= 0


def test_shards_are_balanced_well_shuffled_and_reproducible(spark):
    def collect_assignments(seed):
        sharded_df = shuffle_into_shards(
            spark.range(0, 6003, 1, 5), 6, seed, segment_rows=300
        )
        return np.array(sorted(sharded_df.collect()))

    ids, shards, slots = (baseline := collect_assignments(1)).T
    assert ids.tolist() == list(range(6003))
    for shard in range(6):
        assert sorted(slots[shards == shard]) == list(range(1000 + (shard < 3)))
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.02)
    assert (np.diff(ids[np.lexsort([slots, shards])]) > 0).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert (collect_assignments(1) == baseline).all() and (
        collect_assignments(2) != baseline
    ).any()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 4), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))


def test_edge_case_rows_with_more_shards_than_rows(spark):
    sharded_df = shuffle_into_shards(
        create_edge_case_documents(spark).selectExpr("*", "'old' AS shard"), 24
    )
    collect_edge_case_results(sharded_df)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        (n, 0) for n in range(12)
    ]


def test_empty_input(spark):
    assert (
        shuffle_into_shards(create_documents_from_texts(spark, []), 3).collect() == []
    )
