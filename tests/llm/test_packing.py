"""Test the cutting-stock planner and the round trip through tokenization and sequence packing."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm import tokenizing
from landfall.llm.cutting_stock import find_best_patterns, plan_bins, solve_relaxation
from landfall.llm.packing import build_sequences, pack_pieces
from landfall.llm.tokenizing import tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)
from tests.made_up import columns

EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ ́a é x y\x1cz 12,345.6",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "  ​ 😀😀\r\n'll 'LL",
    "Kİ. ÉTÉ!! it's. a.b. ... Straße, x'S;",
    "",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_knapsack_finds_highest_value_patterns():
    sizes = np.array([3, 4, 7, 11])
    prices = np.array([0.2, -0.1, 0.55, 0.8])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(8), repeat=4)
        if sizes @ counts <= 23
    ]
    for item, pattern in enumerate(find_best_patterns(sizes, prices, 23)):
        assert pattern[item] and sizes @ pattern <= 23
        assert prices @ pattern == pytest.approx(
            max(prices @ p for p in feasible_patterns if p[item])
        )


def test_lp_relaxation_reaches_known_optimum():
    # The worked example in Chvátal, "Linear Programming" (1983), chapter 13.
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, amounts = solve_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(452.25)
    assert amounts @ patterns == pytest.approx(demand)


def test_plan_is_near_optimal_on_greedy_worst_case():
    _, counts = plan_bins(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert counts.sum() <= 9 * 10**9 + 4


@pytest.mark.parametrize(
    "smallest, largest", [(1, 128), (30, 70), (60, 128), (128, 128)]
)
def test_plan_meets_demand_exactly(smallest, largest):
    sizes = np.arange(smallest, largest + 1)
    demand = np.random.default_rng(0).integers(1, 10**6, len(sizes))
    patterns, counts = plan_bins(sizes, demand, 128)
    assert (counts @ patterns == demand).all() and (patterns @ sizes).max() <= 128


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_each_token_once_at_correct_offset(spark, name):
    texts = [generate_text(n * 7 % 150, n) for n in range(300)] + EDGE_CASE_TEXTS
    pieces_df = tokenize_documents(
        create_documents_from_texts(spark, texts), get_tokenizer_path(name), 2, 256
    )
    sequences = build_sequences(
        pack_pieces(pieces_df, 256, step=2), 256, pad_id=9
    ).collect()

    actual = {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual[piece.doc_id, piece.start] = ids[
                offset : (offset := offset + piece.length)
            ]
        assert ids[offset:] == [9] * (0 if offset.bit_count() == 1 else 256 - offset)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = {}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected |= {
            (doc_id, start): ids[start : start + 256]
            for start in range(0, len(ids), 256)
        }
    assert actual == expected
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.tokens for row in sequences) > 0.985 * 256 * len(sequences)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    word_encoder = tokenizing.WordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    for seed in 1, 2, 1, 3, 3:
        texts = pa.array([generate_text(100, seed), *EDGE_CASE_TEXTS])
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_edge_case_rows(spark):
    packed_rows = pack_pieces(
        tokenize_documents(create_edge_case_documents(spark), get_tokenizer_path(), 2)
    ).collect()
    first_pieces = [row for row in packed_rows if row.start == 0]
    assert sorted(str(row.doc_id) for row in first_pieces) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )
    assert {row.ids for row in first_pieces if row.doc_id in (1, 2, 3)} == {
        b"\x02\0\0\0"
    }
    assert sum(row.length for row in packed_rows) == sum(
        row.doc_tokens for row in first_pieces
    )
    assert max(row.offset + row.length for row in packed_rows) == 4096

    equal_length_df = create_edge_case_documents(spark).selectExpr(
        "*", "2048 AS length", "'old' AS offset"
    )
    assert {
        row.offset
        for row in collect_edge_case_results(pack_pieces(equal_length_df)).values()
    } == {0, 2048}


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 4096"):
        pack_pieces(columns(spark, length=[5, length]))


def test_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_documents(
            create_documents_from_texts(spark, []), get_tokenizer_path(), 2
        )
    )
    assert build_sequences(packed_df).collect() == []
