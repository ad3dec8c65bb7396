"""Test the window network's numerical correctness and its training on a synthetic grammar."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.lm_scoring import score_documents, train_masked_model
from landfall.llm.window_network import BOUNDARY_TOKEN_ID, WindowNetwork
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

TINY_NETWORK = WindowNetwork(side=4, reach=2, embedding=3, hidden=5)


def paired_words(seed):
    """Generate a text of 50 randomly sampled "leftN rightN" word pairs."""
    return " ".join(
        f"left{n} right{n}" for n in random.Random(seed).choices(range(20), k=50)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_from_texts(spark, map(paired_words, range(1500)))
    return train_masked_model(docs_df, WindowNetwork(side=18), mask_rate=1, rate=0.03)


def test_context_is_bidirectional_and_excludes_target_and_other_documents():
    contexts = TINY_NETWORK.contexts(np.array([5, 6, 7, 8]), np.array([0, 3, 3, 4]))
    expected = [
        [BOUNDARY_TOKEN_ID, BOUNDARY_TOKEN_ID, 6, 7],
        [BOUNDARY_TOKEN_ID, 5, 7, BOUNDARY_TOKEN_ID],
        [5, 6, BOUNDARY_TOKEN_ID, BOUNDARY_TOKEN_ID],
        [BOUNDARY_TOKEN_ID] * 4,
    ]
    assert contexts.tolist() == expected


def test_token_probabilities_sum_to_one():
    weights = TINY_NETWORK.initial_weights(np.arange(16), seed=0)
    log_probs = TINY_NETWORK.log_probabilities(
        weights, np.tile([1, 2, 3, 4], (16, 1)), np.arange(16)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(TINY_NETWORK.initial_weights(np.ones(16), seed=0)))
    contexts = rng.integers(16, size=(30, 4))
    targets = rng.integers(16, size=30)

    def loss(params):
        return -TINY_NETWORK.log_probabilities(params, contexts, targets).mean()

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert TINY_NETWORK.gradient(weights, contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    text = paired_words("held out")
    shuffled = " ".join(random.Random(0).sample(text.split(), 100))
    rows = collect_by_doc_id(
        score_documents(
            create_documents_from_texts(spark, [text, shuffled, generate_text(100, 1)]),
            model,
        )
    )
    # With one-sided context, every second word has 20 options, so perplexity is 4.5 at best.
    assert rows[0].pseudo_perplexity < 1.5
    assert 40 < rows[1].pseudo_perplexity < rows[2].pseudo_perplexity


def test_score_sums_log_probabilities_over_masked_positions(model):
    texts = pa.array(["left1 right1 unknown left2"])
    tokens, spelling_log_probs, _ = model.vocabulary.encode(texts)
    padded = [
        BOUNDARY_TOKEN_ID,
        BOUNDARY_TOKEN_ID,
        *tokens,
        BOUNDARY_TOKEN_ID,
        BOUNDARY_TOKEN_ID,
    ]
    expected_score = spelling_log_probs.sum()
    for i, token in enumerate(tokens):
        context = np.array([padded[i : i + 2] + padded[i + 3 : i + 5]])
        expected_score += model.network.log_probabilities(
            model.weights, context, np.array([token])
        )[0]
    assert (spelling_log_probs < 0).tolist() == [False, False, True, False]
    assert model.score(texts)[1] == pytest.approx([expected_score], rel=1e-5)


def test_words_outside_network_vocabulary_are_scored_by_frequency(spark):
    frequent_words = " ".join(f"word{n}" for n in range(32) for _ in range(200 + n))
    docs_df = create_documents_from_texts(
        spark, [frequent_words, "planets " * 98, "platens " * 7, "plentas word31"]
    )
    model = train_masked_model(docs_df, WindowNetwork(side=17), epochs=1)
    eval_df = create_documents_from_texts(
        spark, ["planets", "platens", "plentas", "tenalps"]
    )
    rows = collect_by_doc_id(
        score_documents(eval_df.union(eval_df.filter("doc_id = 1")), model)
    )
    common_score, rare_score, singleton_score, unseen_score = (
        rows[n].pseudo_log_likelihood for n in range(4)
    )
    assert np.exp(
        [common_score - singleton_score, rare_score - singleton_score]
    ) == pytest.approx([98, 7], rel=1e-3)
    assert -math.inf < unseen_score < singleton_score - 5

    tokens, *_ = model.vocabulary.encode(pa.array(["planets"]))
    (class_log_prob,) = model.network.log_probabilities(
        model.weights, np.full((1, 4), BOUNDARY_TOKEN_ID), tokens
    )
    assert math.exp(common_score - class_log_prob) == pytest.approx(
        98 / (106 + 3), rel=1e-3
    )


def test_rare_word_counts_exclude_the_scored_document(spark):
    frequent_words = " ".join(f"word{n}" for n in range(32) for _ in range(200 + n))
    docs_df = create_documents_from_texts(spark, [frequent_words, "planets " * 9])
    model = train_masked_model(docs_df, WindowNetwork(side=17), epochs=1)
    rows = collect_by_doc_id(
        score_documents(
            create_documents_from_texts(spark, ["planets " * 9, "tenalps " * 9]), model
        )
    )
    assert rows[0].pseudo_log_likelihood == pytest.approx(rows[1].pseudo_log_likelihood)


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    rows = collect_edge_case_results(
        score_documents(docs_df, train_masked_model(docs_df, epochs=1))
    )
    for case, row in rows.items():
        if case in ("null text", "empty", "blank", None):
            assert row[-3:] == (0, 0.0, None)
        else:
            assert -math.inf < row.pseudo_log_likelihood < 0
    assert rows["long"].n_tokens == LONG_DOC_WORD_COUNT
    assert rows["copy"][-3:] == pytest.approx(rows["repeated row"][-3:])


def test_empty_input(spark):
    untrained_model = train_masked_model(
        create_documents_from_texts(spark, []), epochs=1
    )
    assert (
        score_documents(
            create_documents_from_texts(spark, []), untrained_model
        ).collect()
        == []
    )
    assert (
        score_documents(create_documents_from_texts(spark, ["word"]), untrained_model)
        .first()
        .pseudo_perplexity
        > 1
    )
