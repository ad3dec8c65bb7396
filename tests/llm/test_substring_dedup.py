"""Test content-defined chunking against a bytewise reference, and duplicate passage removal."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from landfall.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_texts,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)


def get_chunks(*texts, radius=20):
    return [column.to_pylist() for column in chunk_texts(pa.array(texts), radius)]


def test_vectorized_gear_hash_matches_rolling_hash():
    data = generate_text(50, 1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_cover_each_text_and_are_independent_of_batching():
    texts = [
        generate_text(200, 1),
        "",
        "x",
        generate_text(300, 2, "日本語の文章é").replace(" ", ""),
        "a" * 500,
        "  ",
    ]
    batch_ends, _ = get_chunks(*texts)
    for text, ends in zip(texts, batch_ends):
        assert get_chunks(text)[0] == [ends]
        content = text.encode()
        assert "".join(content[a:b].decode() for a, b in zip([0, *ends], ends)) == text
    assert len(batch_ends[3]) > 50


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, 1)
    _, (digests_before, digests_after) = get_chunks(
        text, text[:5001] + "new" + text[5001:]
    )
    assert (
        len(digests_before) > 200 and len(set(digests_before) - set(digests_after)) <= 4
    )


def test_removed_spans_match_sequential_reference(spark):
    passages = [generate_text(30 + 10 * n, f"passage {n}") for n in range(5)]
    texts = [
        f"{generate_text(n, n)} {passages[n % 5]} {generate_text(9, -n)} é {passages[n % 3]}"
        for n in range(20)
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(create_documents_from_texts(spark, texts))
    )
    seen_digests = set()
    for doc_id, (ends, digests) in enumerate(zip(*get_chunks(*texts))):
        spans = []
        for start, end, digest in zip([0, *ends], ends, digests):
            if digest in seen_digests:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
                )
            seen_digests.add(digest)
        spans = [(start, end) for start, end in spans if end - start >= 96]
        content = texts[doc_id].encode()
        for start, end in reversed(spans):
            content = content[:start] + content[end:]
        assert (rows[doc_id].removed_spans, rows[doc_id].text) == (
            spans,
            content.decode(),
        )


def test_detects_all_51_word_duplicates_and_preserves_short_phrases(spark):
    phrase = generate_text(12, "phrase")
    duplicate_texts = [
        f"{generate_text(20, n)} {generate_text(51, f'p{n // 2}')} {generate_text(20, -n - 1)}"
        for n in range(300)
    ]
    clean_texts = [
        f"{generate_text(40, f'a{n}')} {phrase} {generate_text(40, f'b{n}')}"
        for n in range(50)
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(
            create_documents_from_texts(spark, duplicate_texts + clean_texts)
        )
    )
    assert {n for n, row in rows.items() if row.removed_bytes} == set(range(1, 300, 2))
    assert {n for n, row in rows.items() if row.repeated_bytes} == set(range(300))


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark).withColumn("Removed_Bytes", lit("old"))
    rows = collect_edge_case_results(remove_repeated_passages(docs_df))
    for _, text, _, case in EDGE_CASE_ROWS:
        expected = ("", len(text)) if case in ("copy", "copy without id") else (text, 0)
        assert (rows[case].text, rows[case].removed_bytes) == expected


def test_empty_input(spark):
    assert (
        remove_repeated_passages(create_documents_from_texts(spark, [])).collect() == []
    )
