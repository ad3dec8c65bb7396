"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) stored in sorted hash arrays.

For each order, a model maps sorted n-gram hashes to discounted probabilities, and sorted context
hashes to back-off weights for the next lower order. Lookups use vectorised binary search.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.batches import (
    counts_to_offsets,
    hash_columns,
    concat_ranges,
    sum_per_text,
    hash_windows,
)

SPACE = ord(" ")
# Alphabet size of the uniform base distribution, which covers unseen characters.
ALPHABET = 1 << 16


class EncodedNgrams(NamedTuple):
    """Dictionary-encoded n-grams of a batch of texts: ``codes`` index the rows of ``distinct``."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def extract_char_ngrams(texts: pa.Array, order: int) -> EncodedNgrams:
    """Extract the n-gram ending at each character, collapsing runs of non-letters to one space.

    Texts are lower-cased and left-padded with spaces. A text with no letters yields no n-grams.
    """
    lowercased = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    )
    strings = lowercased.tolist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    is_letter = _letter_mask(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    counts = sum_per_text(
        keep_mask, counts_to_offsets([len(string) + 1 for string in strings])
    )
    offsets = counts_to_offsets(counts)

    normalised = np.where(is_letter, code_points, np.uint32(SPACE))[keep_mask]
    padded = np.insert(normalised, np.repeat(offsets[:-1], order - 1), SPACE)
    starts = concat_ranges(offsets[:-1] + (order - 1) * np.arange(len(texts)), counts)
    encoded = pa.array(hash_windows(padded, order)[starts]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[codes] = starts
    return EncodedNgrams(
        padded[distinct_starts[:, None] + np.arange(order)], codes, offsets
    )


def _letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters or combining marks."""
    lookup = np.zeros(code_points.max(initial=0) + 1, bool)
    lookup[code_points] = True
    present = np.flatnonzero(lookup)
    characters = pa.array(list(map(chr, present)), pa.string())
    lookup[present] = pc.match_substring_regex(characters, r"[\pL\pM]").tolist()
    return lookup[code_points]


class HashArray(NamedTuple):
    """A lookup table keyed by the sorted hashes of character sequences."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities and back-off weights for one language, from unigrams up."""

    shares: Sequence[HashArray]
    weights: Sequence[HashArray]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the counts of distinct n-grams, given as rows of code points."""
        if not ngrams.shape[1]:
            return cls([], [])
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffixes = ngrams[:, 1:]
        _, rows, continuation_counts = np.unique(
            _hash_rows(suffixes), return_index=True, return_counts=True
        )
        _, context_ids = np.unique(_hash_rows(ngrams[:, :-1]), return_inverse=True)
        totals = np.bincount(context_ids, counts)[context_ids]
        lower_model = cls.from_counts(suffixes[rows], continuation_counts)
        return lower_model.extended(
            ngrams, counts, totals, (counts == 1).sum(), (counts == 2).sum()
        )

    def extended(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        n1: int,
        n2: int,
    ) -> "CharacterModel":
        """Return this model extended by one order, storing only the given n-grams for that order.

        ``totals`` holds their context totals, and ``n1`` and ``n2`` are the numbers of n-grams seen
        exactly once and twice, all computed before pruning. The probability mass of pruned n-grams
        goes to the back-off weights along with the discounts.
        """
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        contexts, rows, context_ids = np.unique(
            _hash_rows(ngrams[:, :-1]), return_index=True, return_inverse=True
        )
        pruned_counts = totals[rows] - np.bincount(context_ids, counts)
        backoff_weights = (
            pruned_counts + discount * np.bincount(context_ids)
        ) / totals[rows]
        hashes = _hash_rows(ngrams)
        discounted = (counts - discount) / totals
        sort_indices = np.argsort(hashes)
        return CharacterModel(
            [*self.shares, HashArray(hashes[sort_indices], discounted[sort_indices])],
            [*self.weights, HashArray(contexts, backoff_weights)],
        )

    @property
    def characters(self) -> int:
        """The number of distinct characters seen in training."""
        return len(self.shares[0].hashes)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET)
        for order, (discounted, weights) in enumerate(
            zip(self.shares, self.weights), start=1
        ):
            suffixes = ngrams[:, -order:]
            backoff_weights = weights.get(_hash_rows(suffixes[:, :-1]), 1.0)
            probs = discounted.get(_hash_rows(suffixes), 0.0) + backoff_weights * probs
        return probs


def compute_cross_entropies(
    models: Sequence[CharacterModel], ngrams: EncodedNgrams
) -> np.ndarray:
    """Return bits per character for each text and model, or 0 for a text with no n-grams."""
    surprisals = [-np.log2(model.probabilities(ngrams.distinct)) for model in models]
    totals = np.stack(
        [sum_per_text(bits[ngrams.codes], ngrams.bounds) for bits in surprisals], axis=1
    )
    return totals / np.maximum(np.diff(ngrams.bounds), 1)[:, None]


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams.T, len(ngrams))
