"""Tests for LSH forest clusters and link counts against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import jaccard_join
from landfall.llm.jaccard_join import drop_near_duplicates, join_similar_documents
from landfall.llm.lsh_forest import DIGIT_DTYPE, Forest
from landfall.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    get_executed_plan,
    generate_text,
    words,
)


def brute_force_jaccard_join(texts):
    """Return each text's cluster id and link count by comparing all pairs."""
    token_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in token_lists
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            target_id, source_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, link_counts))


def test_matches_brute_force_when_large_bucket_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 16)
    rng = random.Random(0)
    chain_words = words(400, "chain")
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    for seed in [0] * 90 + list(range(1, 30)) * 3:
        edited_words = words(120, seed)
        for _ in range(rng.randrange(4)):
            edited_words[rng.randrange(120)] = rng.choice(["x", "X", "y"])
        texts.append(" ".join(edited_words))
    texts += [
        generate_text(8, "tie"),
        generate_text(9, "tie"),
        "two words",
        "Two  WORDS",
        "two words more",
    ]
    rng.shuffle(texts)
    rows = collect_by_doc_id(
        join_similar_documents(create_documents_from_texts(spark, texts))
    )
    assert [
        (rows[n].class_id, rows[n].n_links) for n in range(len(texts))
    ] == brute_force_jaccard_join(texts)
    assert all(
        row.is_duplicate == (row.class_id != row.doc_id) for row in rows.values()
    )


def test_finds_borderline_pair_alongside_large_near_duplicate_cluster(spark, caplog):
    caplog.set_level("INFO", jaccard_join.__name__)
    pairs = [(generate_text(44, n), generate_text(54, n)) for n in range(3000)]
    *_, signatures = Forest().sketch(
        pa.array([text for pair in pairs for text in pair])
    )
    digits = np.frombuffer(b"".join(signatures.to_pylist()), DIGIT_DTYPE).reshape(
        -1, 2, 32, 8
    )
    shares_bucket = (digits[:, 0] == digits[:, 1]).all(axis=2).any(axis=1)
    near_duplicates = [f"{generate_text(200, 'crowd')} ending{n}" for n in range(30)]
    texts = [*pairs[np.flatnonzero(~shares_bucket)[0]], *near_duplicates]
    rows = collect_by_doc_id(
        join_similar_documents(create_documents_from_texts(spark, texts))
    )
    assert [
        (rows[n].class_id, rows[n].n_links) for n in range(len(texts))
    ] == brute_force_jaccard_join(texts)
    assert rows[1].is_duplicate and "estimated recall" in caplog.text


def test_hash_collision_rate_matches_jaccard_similarity():
    pairs = [(words(104, n)[:94], words(104, n)[10:]) for n in range(200)]
    *_, signatures = Forest().sketch(
        pa.array([" ".join(text) for pair in pairs for text in pair])
    )
    digits = np.frombuffer(b"".join(signatures.to_pylist()), DIGIT_DTYPE).reshape(
        200, 2, 32, 8
    )
    collisions = digits[:, 0] == digits[:, 1]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions[:, :, :6].all(axis=2).mean() == pytest.approx(0.8**6, abs=0.02)


def test_lower_similarity_requires_shorter_prefix_for_target_recall():
    forest = Forest()
    assert forest.estimated_recall([(0.97, 500)], 8) >= forest.recall
    assert forest.estimated_recall([(0.8, 500)], 7) < forest.recall
    assert (
        forest.estimated_recall([], 7) < forest.recall <= forest.estimated_recall([], 6)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(trees=2)


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(
        join_similar_documents(create_edge_case_documents(spark))
    )
    assert {case: row[-3:] for case, row in rows.items() if row.n_links} == {
        "repeated row": (4, 2, False),
        "copy": (4, 2, True),
        "copy without id": (4, 2, True),
    }
    assert all(
        row[-3:] == (row.doc_id, 0, False) for row in rows.values() if not row.n_links
    )


def test_dropped_text_column_is_not_shuffled(spark):
    clusters_df = join_similar_documents(
        materialize(create_documents_from_texts(spark, ["a", "a"]))
    ).drop("text")
    assert "AS row#" not in get_executed_plan(clusters_df)


def test_keeps_one_row_per_cluster(spark):
    docs_df = create_edge_case_documents(spark).filter("NOT source <=> 'long'")
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_sources = sorted(
        row.source for row in docs_df.exceptAll(deduplicated_df).collect()
    )
    assert (
        dropped_sources == ["copy", "copy without id", "repeated row"]
        and deduplicated_df.columns == docs_df.columns
    )


def test_handles_empty_input(spark):
    assert (
        join_similar_documents(create_documents_from_texts(spark, [])).collect() == []
    )
