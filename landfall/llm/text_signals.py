"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from landfall.llm.batches import (
    EncodedWords,
    counts_to_offsets,
    offsets_to_row_indices,
    map_text_batches,
    split_words,
    sum_per_text,
    hash_windows,
)

WHITESPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8
# Signals that count regex matches within words.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"\pL",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!",
}
REPETITION_SIGNALS = ["n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]
SIGNALS = ["n_words", "word_chars", *PATTERNS, *REPETITION_SIGNALS]


def compute_text_signals() -> Column:
    """Return a struct of ``SIGNALS`` over the full ``text``; all are 0 for null or blank text.

    Words are split on spaces, tabs and line breaks, and ``word_chars`` counts their characters.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text,
    and ``n_echoes`` counts words equal to the preceding word.
    """
    return map_text_batches(
        _compute_batch_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )


def _compute_batch_signals(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    per_word_counts = [
        pc.utf8_length(words.vocabulary),
        *(
            pc.count_substring_regex(words.vocabulary, pattern)
            for pattern in PATTERNS.values()
        ),
    ]
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(WHITESPACE)]
        for text in texts.tolist()
    ]
    # Give each text its own range of word codes so repeats are never detected across texts.
    codes = (
        offsets_to_row_indices(words.bounds) * len(words.vocabulary) + words.codes
    ).astype(np.uint64)
    equals_previous = np.zeros(len(codes), bool)
    equals_previous[1:] = codes[1:] == codes[:-1]
    return [
        np.diff(words.bounds),
        *(
            sum_per_text(counts.to_numpy()[words.codes], words.bounds)
            for counts in per_word_counts
        ),
        np.array([len(lines) for lines in lines_per_text]),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        _count_words_in_repeats(words._replace(codes=codes)),
        sum_per_text(equals_previous, words.bounds),
    ]


def _count_words_in_repeats(words: EncodedWords) -> np.ndarray:
    ngrams = pa.array(hash_windows(words.codes, REPEAT_WINDOW)).dictionary_encode()
    ngram_ids = ngrams.indices.to_numpy()
    is_repeat_start = np.zeros(len(words.codes), bool)
    is_repeat_start[: len(ngram_ids)] = np.bincount(ngram_ids)[ngram_ids] > 1
    n_started = counts_to_offsets(is_repeat_start)
    n_ended = n_started[
        np.maximum(np.arange(len(is_repeat_start)) + 1 - REPEAT_WINDOW, 0)
    ]
    return sum_per_text(n_started[1:] > n_ended, words.bounds)
