"""Executor-side logic for the LSH forest (Bawa, Condie and Ganesan, 2005).

A text's label in a tree is a string of MinHash digits. Two texts with Jaccard similarity s agree
in each digit with probability s, so they share a prefix of d digits with probability s^d.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landfall.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
    utf8_bytes,
    hash_windows,
)

DIGIT_BYTES = 2
DIGIT_DTYPE = np.dtype(f">u{DIGIT_BYTES}")
LINKS_SCHEMA = "member bigint, root bigint, links bigint, pairs bigint, weakest double"
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Forest:
    """Similarity criteria and search parameters for near-duplicate detection.

    Shingles are n-grams of ``shingle_words`` lower-cased words, compared by their 64-bit hashes.
    ``recall`` is the minimum probability of finding each link, a pair with similarity at or above
    ``threshold``. The index consists of ``trees`` prefix trees over labels of ``depth`` digits.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 1 <= self.trees <= 63
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "need a threshold in (0, 1], 1 to 63 trees and a word per shingle"
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts collide at this depth in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def shortest_prefix(self) -> int:
        """Return the greatest depth that meets the recall target for links at the threshold."""
        depths = range(1, self.depth + 1)
        return max(
            depth
            for depth in depths
            if self.chance(self.threshold, depth) >= self.recall
        )

    def estimated_recall(
        self, histogram: Iterable[tuple[float, int]], depth: int
    ) -> float:
        """Estimate recall from a ``(similarity, count)`` histogram of the links found.

        A link found with probability p is weighted by 1 / p. One extra link is assumed at the
        threshold so that an empty result does not imply perfect recall.
        """
        histogram = [*histogram, (self.threshold, 1)]
        estimated_total = sum(
            count / self.chance(similarity, depth) for similarity, count in histogram
        )
        return sum(count for _, count in histogram) / estimated_total

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, pa.Array]:
        """Return the digest, size and MinHash signature (all labels) of each text's shingle set."""
        shingles, offsets = self._shingles(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        sizes = np.diff(offsets)
        n_hashes = self.trees * self.depth
        nonempty_rows = np.flatnonzero(sizes)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[nonempty_rows]
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 32, size=n_hashes) | 1
        )
        digits = np.zeros((len(texts), n_hashes), np.uint32)
        for column, multiplier in enumerate(multipliers.astype(np.uint32)):
            digits[nonempty_rows, column] = np.minimum.reduceat(
                values * multiplier, starts
            )
        signatures = to_binary_array(
            digits.astype(DIGIT_DTYPE).ravel(), np.arange(len(offsets)) * n_hashes
        )
        return digests, sizes, signatures

    def shingle_sets(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return the sorted hashes of each text's distinct shingles."""
        return (to_binary_array(*self._shingles(texts)),)

    def verify_tile(self, tile: pa.Table, depth: int) -> pa.Table:
        """Verify a tile's candidate pairs and return one ``LINKS_SCHEMA`` row per linked member.

        ``root`` represents the member's connected component within the tile, ``pairs`` counts its
        neighbours, ``links`` sums their copies, and ``weakest`` is its minimum link similarity.
        """
        a, b = self._candidates(tile, depth)
        data, offsets = utf8_bytes(tile["shingles"].combine_chunks())
        shingles = data.view(np.uint64)
        offsets = offsets // 8
        overlap = _count_shared_shingles(shingles, offsets, a, b)
        sizes = np.diff(offsets)
        similarity = overlap / (sizes[a] + sizes[b] - overlap)
        is_match = similarity >= self.threshold
        src = np.concatenate([a[is_match], b[is_match]])
        dst = np.concatenate([b[is_match], a[is_match]])

        members = tile["member"].to_numpy()
        roots = members.copy()
        link_counts = np.zeros_like(members)
        min_similarity = np.ones(len(members))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
        np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
        np.minimum.at(min_similarity, src, np.tile(similarity[is_match], 2))
        degrees = np.bincount(src, minlength=len(members))
        summary = dict(
            member=members,
            root=roots,
            links=link_counts,
            pairs=degrees,
            weakest=min_similarity,
        )
        return pa.table({name: values[degrees > 0] for name, values in summary.items()})

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.utf8_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).tolist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.codes
        ]
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        padding = self.shingle_words - 1
        lengths = np.diff(words.bounds)
        padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
        windows = hash_windows(padded, self.shingle_words)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        shingle_sets = [
            _sorted_unique(windows[start:end]) for start, end in zip(starts, ends)
        ]
        return np.concatenate(shingle_sets), counts_to_offsets(
            list(map(len, shingle_sets))
        )

    def _candidates(self, tile: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs owned by this tile that collide at this depth but no deeper.

        Each pair is assigned to the neighbourhood of its node in the first tree where it collides.
        """
        signatures, _ = utf8_bytes(tile["signature"].combine_chunks())
        order, lcp_lengths = build_sorted_tries(
            signatures.view(DIGIT_DTYPE).reshape(len(tile), self.trees, self.depth)
        )
        blocks, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)

        def find_collisions(prefix_length: int) -> np.ndarray:
            nodes = np.empty(order.shape, np.int32)
            np.put_along_axis(
                nodes, order, np.cumsum(lcp_lengths < prefix_length, axis=0), axis=0
            )
            return nodes[left, None] == nodes[None, right]

        collisions = find_collisions(depth)
        rows, columns = np.nonzero(
            collisions.any(axis=2) & ~find_collisions(depth + 1).any(axis=2)
        )
        a, b = left[rows], right[columns]
        is_owned = (
            tile["trees"].to_numpy()[a] >> collisions[rows, columns].argmax(axis=1)
        ) & 1 == 1
        is_canonical = is_owned & ((a < b) | (low[0] != high[0]))
        return a[is_canonical], b[is_canonical]


def build_sorted_tries(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's label sort order and longest common prefix (LCP) array.

    ``digits`` is indexed by member, tree and depth. Each LCP entry counts the digits shared with
    the previous label. The nodes at depth d are runs of sorted labels sharing at least d digits.
    """
    labels = digits.view(f"S{digits.shape[2] * digits.itemsize}")[:, :, 0]
    order = np.argsort(labels, axis=0)
    sorted_digits = np.take_along_axis(digits, order[:, :, None], axis=0)
    lcp_lengths = np.zeros(order.shape, np.int64)
    lcp_lengths[1:] = np.logical_and.accumulate(
        sorted_digits[1:] == sorted_digits[:-1], axis=2
    ).sum(axis=2)
    return order, lcp_lengths


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count each pair's shared shingles by multiplying incidence matrices in column chunks."""
    if not len(a):
        return np.zeros(0)
    unique_rows, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    sizes = np.diff(offsets)[unique_rows]
    values = shingles[concat_ranges(offsets[unique_rows], sizes)]
    order = np.argsort(values)
    is_repeat = np.concatenate([[False], np.diff(values[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = offsets_to_row_indices(counts_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(unique_rows), len(unique_rows)))
    chunk_size = max(MAX_MATRIX_CELLS // len(unique_rows), 1)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(unique_rows), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps[inverse[: len(a)], inverse[len(a) :]]
