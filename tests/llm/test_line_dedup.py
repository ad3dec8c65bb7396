"""Test that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from landfall.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    words,
)


def generate_near_duplicates(seed):
    """Generate texts of variable-length lines with similarities above and below the threshold."""
    rng = random.Random(seed)
    vocabulary = words(700, seed)
    originals = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 20, 45, 90, 170, 400)
    ]
    lines = [
        " ".join(rng.sample(vocabulary[:9], rng.randint(3, 8))) for _ in range(100)
    ]
    for original in originals * 25 + [originals[6]] * 150:
        edit_rate = rng.choice([0, 0.03, 0.1, 0.15, 0.3])
        retained_words = [word for word in original if rng.random() >= edit_rate]
        added_words = rng.sample(
            vocabulary, round(len(original) * edit_rate * rng.random())
        )
        lines.append(
            rng.choice([" ", ", "]).join(retained_words + added_words).capitalize()
        )
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


@pytest.mark.parametrize(
    "threshold, counters, waves", [("0.8", 4096, 2), ("0.5", 7, 1)]
)
def test_matches_all_pairs_reference(spark, threshold, counters, waves):
    texts = generate_near_duplicates(threshold)
    seen_token_sets = []
    rows = collect_by_doc_id(
        remove_similar_lines(
            create_documents_from_texts(spark, texts), float(threshold), counters, waves
        )
    )
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            tokens = set(re.findall(r"\w+", line.lower()))
            similarities = (
                Fraction(len(tokens & other), len(tokens | other))
                for other in seen_token_sets
            )
            if tokens and max(similarities, default=0) >= Fraction(threshold):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        assert (rows[doc_id].removed_lines, rows[doc_id].text) == (
            removed_indices,
            "\n".join(retained_lines),
        )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d\n\n---", "A, b c d e!\n\n---", "b c d e\nx y\ny x", "a b c z"]
    rows = collect_by_doc_id(
        remove_similar_lines(
            create_documents_from_texts(spark, texts), counters=64, waves=1
        )
    )
    assert [rows[n].text for n in range(4)] == [texts[0], "\n---", "x y", texts[3]]


def test_edge_case_rows(spark):
    rows = collect_edge_case_results(
        remove_similar_lines(create_edge_case_documents(spark), counters=64, waves=1)
    )
    for _, text, _, case in EDGE_CASE_ROWS:
        is_duplicate = case in ("copy", "copy without id")
        assert (rows[case].text, rows[case].n_removed_lines) == (
            ("", 1) if is_duplicate else (text, 0)
        )


def test_empty_input(spark):
    assert (
        remove_similar_lines(
            create_documents_from_texts(spark, []), counters=64, waves=1
        ).collect()
        == []
    )
