"""Test Kneser-Ney models against a recursive reference, and accuracy on synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.kneser_ney import ALPHABET, CharacterModel, extract_char_ngrams
from landfall.llm.language_id import identify_languages, train_language_models
from tests.llm.corpus import (
    create_documents,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

LETTERS_BY_LANGUAGE = {"aa": "aaeiklmn", "bb": "aouurstn", "cc": "éèçaeist"}


def to_code_points(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def kneser_ney_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET
    lower_order_prob = kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_freqs = Counter(counts.values())
    discount = (
        count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        if count_freqs[1] and count_freqs[2]
        else 0.75
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def create_corpus(spark, start_id, num_docs):
    languages = [list(LETTERS_BY_LANGUAGE)[n % 3] for n in range(num_docs)]
    id_lang_pairs = enumerate(languages, start_id)
    return create_documents(
        spark,
        [
            (n, generate_text(25, n, LETTERS_BY_LANGUAGE[lang]), lang)
            for n, lang in id_lang_pairs
        ],
    )


def test_ngrams_contain_only_lowercase_letters_and_single_spaces():
    ngrams = extract_char_ngrams(pa.array(["  Ab, 12 É!", "42", "", "z"]), 3)
    decoded = ["".join(map(chr, ngram)) for ngram in ngrams.distinct[ngrams.codes]]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  z", " z "]
    assert ngrams.bounds.tolist() == [0, 5, 5, 5, 7]


def test_model_probabilities_match_kneser_ney_reference():
    text = generate_text(200, 1, "abcde")
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.from_counts(
        to_code_points(counts), np.array(list(counts.values()))
    )
    query_ngrams = [*list(counts)[:30], "zza", "azb", "abz", "a  "]
    expected = [kneser_ney_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(to_code_points(query_ngrams)) == pytest.approx(expected)
    for context in "ab", "zz":
        continuations = to_code_points(
            context + chr(code_point) for code_point in range(ALPHABET)
        )
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_identifies_held_out_texts_with_configured_rejection_rate(spark):
    models = train_language_models(
        create_corpus(spark, 0, 6000), false_rejection=0.05, max_grams=2000
    )
    assert all(len(model.shares[-1].hashes) <= 2000 for model in models.models)
    rows = identify_languages(create_corpus(spark, 6000, 1500), models).collect()
    assert all(row.lang_pred == row.lang and 0.99 < row.score <= 1 for row in rows)
    assert np.mean([row.rejected for row in rows]) == pytest.approx(0.05, abs=0.025)

    unknown_lang_df = create_documents_from_texts(
        spark, [generate_text(25, 1, "абвгде"), generate_text(25, 2, "aeioukrst")]
    )
    assert all(
        row.rejected for row in identify_languages(unknown_lang_df, models).collect()
    )


def test_pruned_model_is_estimated_from_all_ngrams(spark):
    text = f"{generate_text(300, 1, 'abcde')} 語"
    counts = Counter(f"  {text} "[i : i + 3] for i in range(len(text) + 1))
    full_model = CharacterModel.from_counts(
        to_code_points(counts), np.array(list(counts.values()))
    )
    docs_df = create_documents(spark, [(1, text, "aa")])
    (pruned_model,) = train_language_models(
        docs_df, order=3, calibration_share=0, max_grams=20
    ).models
    assert pruned_model.characters == len(set(text))
    for actual, expected in zip(
        pruned_model.shares[:-1], full_model.shares[:-1], strict=True
    ):
        assert actual.values == pytest.approx(expected.values)
    trigram_table = pruned_model.shares[-1]
    assert 0 < len(trigram_table.hashes) <= 20
    assert trigram_table.values == pytest.approx(
        full_model.shares[-1].get(trigram_table.hashes, 0.0)
    )
    for context in {ngram[:2] for ngram, _ in counts.most_common(5)} | {" 語"}:
        continuations = to_code_points(
            context + chr(code_point) for code_point in range(ALPHABET)
        )
        assert pruned_model.probabilities(continuations).sum() == pytest.approx(1)


def test_tie_breaks_alphabetically_even_when_all_documents_are_held_out(spark):
    docs_df = create_documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    rows = identify_languages(
        docs_df, train_language_models(docs_df, calibration_share=1)
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("yy", 0.5)}


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    for case, row in collect_edge_case_results(
        identify_languages(docs_df, train_language_models(docs_df))
    ).items():
        if case in ("null text", "empty", "blank", None):
            assert row[-4:] == ("und", 0.0, None, True)
        else:
            assert (row.lang_pred, row.score) == ("aa", 1.0)


def test_empty_input(spark):
    models = train_language_models(create_documents_from_texts(spark, []))
    assert (
        identify_languages(create_documents_from_texts(spark, []), models).collect()
        == []
    )
    assert (
        identify_languages(create_documents_from_texts(spark, ["words"]), models)
        .first()
        .lang_pred
        == "und"
    )
