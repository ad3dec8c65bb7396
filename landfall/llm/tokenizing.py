"""Tokenization of documents into pieces that fit within a training sequence."""

import json
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from landfall.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_slices,
    split_words,
    sum_per_text,
    utf8_bytes,
)

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
TOKEN_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 650_000
ENDINGS = ".,;:!?"
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
WORDS_PER_CALL = 2_000


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_length``.

    Each piece has its ``doc_id``, ``start`` offset and ``length``, the document's total token count
    (``doc_tokens``), and the ``ids`` as little-endian unsigned 32-bit integers. Other columns are
    dropped. A null or empty text yields just ``eos_id``. Every row is tokenized, including
    duplicates and rows with a null id. The tokenizer file is read on the driver and broadcast.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_class = WordEncoder if _supports_word_encoding(definition) else TextEncoder
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_class(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            for row_slice in iter_slices(batch["text"], encoder.slice_bytes):
                ids, offsets = encoder.encode(batch["text"][row_slice].fill_null(""))
                ids = np.insert(ids, offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // max_length)
                row_indices = offsets_to_row_indices(counts_to_offsets(piece_counts))
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts)
                    * max_length
                )
                lengths = np.minimum(token_counts[row_indices] - starts, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[row_indices],
                        "ids": to_binary_array(ids, counts_to_offsets(lengths)),
                    }
                )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


class TextEncoder:
    """Encodes full texts. Works with any tokenizer."""

    slice_bytes = 1 << 18

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.tolist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), counts_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(TextEncoder):
    """Encodes and caches each distinct word once, regardless of case and trailing punctuation.

    The ids match ``TextEncoder`` for tokenizers that lowercase, drop whitespace and split off
    punctuation. This saves work because a corpus has far fewer distinct words than total words.
    """

    slice_bytes = 1 << 21

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        cache_indices = self._entries(parts.dictionary.tolist())[
            parts.indices.to_numpy()
        ]
        ids, counts = _gather(
            self._ids, self._bounds, cache_indices.reshape(2, -1).T.ravel()
        )
        ids, counts = _gather(ids, counts_to_offsets(counts)[::2], words.codes)
        return ids, counts_to_offsets(sum_per_text(counts, words.bounds))

    def _entries(self, parts: list[str]) -> np.ndarray:
        """Return the cache index of each distinct part, encoding any cache misses first."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        uncached = [part for part in parts if part not in self._known]
        ids, counts = [self._ids], [np.diff(self._bounds)]
        for start in range(0, len(uncached), WORDS_PER_CALL):
            batch = uncached[start : start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        self._ids, self._bounds = np.concatenate(ids), counts_to_offsets(
            np.concatenate(counts)
        )
        self._known.update(zip(uncached, count(len(self._known))))
        return np.fromiter(map(self._known.get, parts), np.int64)

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._bounds = np.zeros(0, TOKEN_DTYPE), np.zeros(1, np.int64)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split Latin words into a lowercased stem and trailing punctuation; leave others unchanged."""
    trimmed = pc.ascii_rtrim(words, ENDINGS)
    is_latin = pc.match_substring_regex(trimmed, LATIN_WORD)
    stems = pc.if_else(is_latin, pc.ascii_lower(trimmed), words)
    data, offsets = utf8_bytes(words)
    lengths = np.diff(offsets) - pc.binary_length(stems).to_numpy()
    suffixes = to_binary_array(
        data[concat_ranges(offsets[1:] - lengths, lengths)], counts_to_offsets(lengths)
    )
    return [stems.cast(pa.string()), suffixes.cast(pa.string())]


def _gather(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the concatenated id sequences at ``indices`` and the length of each."""
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths


def _supports_word_encoding(definition: str) -> bool:
    """Check that the tokenizer has an end-of-word suffix and both encoders agree on a sample."""
    if not json.loads(definition)["model"].get("end_of_word_suffix"):
        return False
    sample = pa.array([" One  TWO,\tthree's\n\n4\r5\x0b.\x0c(six) Été?! a; b: c... "])
    encoder = WordEncoder(definition)
    return np.array_equal(
        encoder.encode(sample)[0], TextEncoder.encode(encoder, sample)[0]
    )
