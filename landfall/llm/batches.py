"""Vectorised text processing within a Spark task, in slices that limit memory usage.

The values of multiple texts are stored in one flat array, with ``offsets`` marking where each
text starts: the values of text i are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: ``codes`` index into the ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each holding at most ``max_bytes`` beyond its first text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start_indices = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(*span) for span in pairwise([*start_indices, len(texts)]))


def map_text_batches(
    batch_fn: Callable[[pa.Array], Sequence], schema: str, column: Column | str = "text"
) -> Column:
    """Apply ``batch_fn`` to slices of texts and return its results as a struct column.

    Null texts are passed to ``batch_fn`` as empty strings.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_slices(texts):
                results = zip(
                    batch_fn(texts[text_slice].fill_null("")), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(column)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = counts_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values into an Arrow binary array with one element per text."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group flat values into an Arrow list array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert per-text value counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each text's values, or 0 for a text with no values."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def hash_columns(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash of each row across several unsigned integer columns."""
    hashes = np.full(num_rows, GOLDEN_RATIO_64)
    for column in columns:
        hashes ^= column
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` unsigned integers, in order."""
    num_windows = max(len(values) - width + 1, 0)
    return hash_columns(
        (values[shift : shift + num_windows] for shift in range(width)), num_windows
    )
