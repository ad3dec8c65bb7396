"""Test quality signals against a Python reference, and the cutoffs' false rejection guarantee."""

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from landfall.llm.quality_rules import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    measure_quality,
)
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)
from tests.made_up import columns

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_signals(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbols, is_repetitive = re.findall("[#*$%&|<>]", text), 100 * len(
        repeated_positions
    ) > 30 * len(words)
    counts = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return [*counts, len(repeated_positions), len(words) < 20 or is_repetitive]


def create_signals_df(spark, strata, severities):
    ids = list(range(len(strata)))
    signals_df = columns(spark, doc_id=ids, lang=strata, severity=severities)
    return signals_df.selectExpr("*", "false AS base_failed"), ids


def test_base_signals_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "é😀 ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "#|<",
        generate_text(8, 1) + "\n",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(300)]
    rows = collect_by_doc_id(measure_quality(create_documents_from_texts(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            rows[doc_id][name] for name in BASE_SIGNAL_COLUMNS
        ] == compute_base_signals(text)


def test_each_corruption_triggers_matching_rule(spark):
    # Build low-quality samples by deliberately corrupting a synthetic text.
    text = generate_text(40, 1)
    corrupted_by_rule = {
        "capitals": text.upper(),
        "symbols": text.replace(" ", " | "),
        "echoes": " ".join(f"{word} {word} {word}" for word in text.split()),
    }
    rows = collect_by_doc_id(
        measure_quality(
            create_documents_from_texts(spark, [*corrupted_by_rule.values(), text])
        )
    )
    assert [rows[n].worst_rule for n in range(3)] == list(corrupted_by_rule)
    assert min(rows[n].severity for n in range(3)) > 4 and rows[3].severity == 0


def test_binomial_cdf_matches_exact_sum():
    for successes, trials in (0, 0), (0, 59), (3, 200), (200, 200):
        terms = (
            comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, 0.05) == pytest.approx(
            sum(terms), rel=1e-9
        )
    assert binomial_cdf(5 * 10**7, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    # Good documents' severities are uniform on [0, scale], so the true false rejection rate is known.
    rng = np.random.default_rng(0)
    scales = np.repeat(np.arange(1, 13), 900)
    is_good = np.arange(len(scales)) % 3 == 0
    severities = scales * rng.uniform(
        np.where(is_good, 0, 0.5), np.where(is_good, 1, 1.2)
    )
    signals_df, ids = create_signals_df(spark, scales.astype(str), severities)
    labels_df = columns(spark, doc_id=ids, quality=is_good.astype(int))
    cutoffs = calibrate_cutoffs(signals_df, labels_df, false_rejection=0.2).collect()
    assert len(cutoffs) == 12
    for row in cutoffs:
        assert (
            0.03 < 1 - row.cutoff / int(row.stratum) <= 0.2 and row.p_value <= 0.05 / 12
        )


def test_more_strata_require_more_labels_and_cutoff_is_inclusive(spark):
    # With no false rejections, one stratum needs 59 good labels and two strata need 72 each.
    strata = [None] * 73 + ["thin"] * 72
    signals_df, ids = create_signals_df(
        spark, strata, [0.25] * 72 + [5.0] * 2 + [0.25] * 71
    )
    labels_df = columns(
        spark, doc_id=ids * 2, quality=([1] * 72 + [0] * 2 + [1] * 71) * 2
    )
    cutoffs_df = calibrate_cutoffs(signals_df.union(signals_df), labels_df)
    cutoff_by_stratum = dict(cutoffs_df.select("stratum", "cutoff").collect())
    assert cutoff_by_stratum["thin"] is None and 0.25 < cutoff_by_stratum[None] < 5

    eval_df, _ = create_signals_df(
        spark, [None, None, "thin", "new"], [cutoff_by_stratum[None], 5.0, 5.0, 5.0]
    )
    rows = collect_by_doc_id(apply_cutoffs(eval_df, cutoffs_df))
    assert [rows[n].kept for n in range(4)] == [True, False, True, True]


def test_edge_case_rows(spark):
    signals_df = measure_quality(create_edge_case_documents(spark))
    labels_df = columns(spark, doc_id=[4, 4, None, 5, 99], quality=[0, 1, 1, None, 0])
    rows = collect_edge_case_results(
        apply_cutoffs(signals_df, calibrate_cutoffs(signals_df, labels_df))
    )
    rejected_cases = {case for case, row in rows.items() if not row.kept}
    assert rejected_cases == {"null text", "empty", "blank", "unusual", None}
    assert (
        rows["long"].n_words == LONG_DOC_WORD_COUNT and rows["null text"].n_words == 0
    )


def test_empty_input(spark):
    signals_df = measure_quality(create_documents_from_texts(spark, []))
    cutoffs_df = calibrate_cutoffs(
        signals_df, columns(spark, doc_id=[1], quality=[1]).limit(0)
    )
    assert apply_cutoffs(signals_df, cutoffs_df).collect() == []
