"""Test the queries on a stored corpus against Python references and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_quality_rules import BASE_SIGNAL_COLUMNS, compute_base_signals


def read_column_by_key(data_dir, table_name, column_name):
    """Read a Parquet column into a dict keyed and sorted by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


@pytest.fixture(scope="module")
def texts(medium):
    return read_column_by_key(medium, "documents", "text")


def test_packed_pieces_have_correct_checksums_and_minimal_padding(spark, medium, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.sequence_packing(spark, medium).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})


def test_shards_are_balanced_and_contain_all_documents(spark, medium, texts):
    rows = collect_by_doc_id(queries.uniform_shards(spark, medium))
    assert {n: (row.size, row.text_crc32) for n, row in rows.items()} == {
        n: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    counts = Counter(row.shard for row in rows.values())
    assert sorted(counts) == list(range(24)) and np.ptp(list(counts.values())) <= 1


def test_jaccard_join_matches_brute_force(spark, medium, texts):
    rows = collect_by_doc_id(queries.jaccard_join(spark, medium))
    ids = list(texts)
    expected = [
        (ids[first_index], n_links)
        for first_index, n_links in brute_force_jaccard_join(list(texts.values()))
    ]
    assert [(rows[n].class_id, rows[n].n_links) for n in ids] == expected


def test_decontamination_finds_all_exact_matches_with_few_false_positives(
    spark, medium, texts
):
    items = read_column_by_key(medium, "benchmark", "text")
    exact_matches = {
        (n, item_id) for n in texts for item_id in items if items[item_id] in texts[n]
    }
    rows = queries.benchmark_decontamination(spark, medium).collect()
    detected = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        exact_matches
        and exact_matches <= detected
        and len(detected) <= 1.1 * len(exact_matches)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium):
    languages = read_column_by_key(medium, "documents", "lang")
    rows = collect_by_doc_id(queries.language_id(spark, medium))
    held_out = [n for n in languages if zlib.crc32(str(n).encode()) % 4 == 2]
    assert {n for n, row in rows.items() if row.held_out} == set(held_out)
    assert np.mean([rows[n].lang_pred == languages[n] for n in held_out]) > 0.97
    assert np.mean([rows[n].rejected for n in held_out]) < 0.03


def test_quality_rules_retain_good_documents_and_reject_most_bad_ones(spark, large):
    rows = collect_by_doc_id(queries.quality_rules(spark, large))
    quality = read_column_by_key(large, "labels", "quality")
    for doc_id, text in list(read_column_by_key(large, "documents", "text").items())[
        ::10
    ]:
        assert [
            rows[doc_id][name] for name in BASE_SIGNAL_COLUMNS
        ] == compute_base_signals(text)
    retention_rates = [
        np.mean(
            [
                rows[n].kept
                for n in quality
                if quality[n] == label and not rows[n].base_failed
            ]
        )
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.3 and retention_rates[1] > 0.98


def test_low_quality_documents_have_higher_pseudo_perplexity(spark, medium):
    rows = collect_by_doc_id(queries.pseudo_likelihood(spark, medium))
    quality = read_column_by_key(medium, "labels", "quality")
    bad_perplexities, good_perplexities = (
        np.array([rows[n].pseudo_perplexity for n in quality if quality[n] == label])
        for label in (0, 1)
    )
    assert np.median(bad_perplexities) > np.median(good_perplexities)
