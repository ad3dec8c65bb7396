"""Substring deduplication using content-defined chunking with a gear rolling hash.

The gear hash at a position depends on the preceding 32 bytes. A text is split wherever that hash is
the minimum within ``radius`` bytes on both sides (the local-extremum rule of Bjørner, Blass and
Gurevich, 2010). Cut points therefore depend only on nearby bytes: an insertion does not affect
distant ones, and a passage is split the same way wherever it appears. Unlike a bit mask on the
hash, this rule produces almost no long chunks that could cause a duplicate passage to be missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, struct, when

from landfall.llm.batches import (
    to_list_array,
    offsets_to_row_indices,
    map_text_batches,
    utf8_bytes,
)
from landfall.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    join_doc_results,
    sql_let,
    unpack_row,
)
from landfall.operators.joins import join_lookup
from landfall.sources.scratch import materialize, workspace

HASH_BITS = 32
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
NO_CUT_RANK = np.uint32(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 96
) -> DataFrame:
    """Remove passages from ``text`` that already occurred in the same or an earlier document.

    A duplicate passage is a run of chunks whose digests have all been seen before. It must be at
    least ``min_bytes`` long, so common phrases are preserved. Chunks are about ``2 * radius``
    bytes, and the defaults detect duplicates of about 50 words or more. A few words may remain at
    either end of a duplicate, where cut points depend on the surrounding text. Adds columns:

    - ``removed_spans``: each span's ``start`` and ``end``, in UTF-8 bytes of the original text;
    - ``removed_bytes``: the total length of the removed spans;
    - ``repeated_bytes``: the total length of repeated passages, including first occurrences.

    No rows are dropped. Null and empty texts are unchanged, and texts are chunked in full
    regardless of length. Null ids sort last. Rows with the same id and text count as a single
    document rather than as duplicates.
    """
    if radius < 1:
        raise ValueError(f"the radius must be at least 1, not {radius}")
    with workspace(docs.sparkSession) as store:
        chunks = _explode_chunks(store(_chunk_documents(docs, radius)))
        duplicate_digests = (
            chunks.groupBy("digest").count().filter("count > 1").select("digest")
        )
        duplicate_chunks = store(
            chunks.join(store(duplicate_digests), "digest", "left_semi")
        )
        passages = materialize(_find_duplicate_passages(duplicate_chunks, min_bytes))

    # Force a sort-merge join: the spans look small when compressed on disk, but they grow with the
    # corpus and must not be broadcast.
    joined = join_doc_results(docs, passages.hint("merge"))
    joined = joined.withColumn("removed", coalesce("removed", array()))
    output_columns = {
        "text": f"if(size(removed) = 0, row.text, {_remove_spans_sql('row.text', 'removed')})",
        "removed_spans": "removed",
        "removed_bytes": _total_length_sql("removed"),
        "repeated_bytes": "coalesce(repeated_bytes, 0)",
    }
    return unpack_row(joined, output_columns)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` after each byte, by window doubling."""
    hashes = GEAR_TABLE[data]
    width = 1
    while width < HASH_BITS:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes


def chunk_texts(texts: pa.Array, radius: int) -> tuple[pa.Array, pa.Array]:
    """Split each text into chunks and return their end offsets (in bytes) and digests."""
    data, offsets = utf8_bytes(texts)
    # Pad with spaces so each text's cut points are independent of its neighbours in the batch.
    padding = HASH_BITS + radius
    padded = np.insert(data, np.repeat(offsets, padding), ord(" "))
    text_starts = offsets[:-1] + padding * np.arange(1, len(offsets))

    cut_points = _find_local_minima(_rank_cut_points(padded), radius)
    text_indices = np.searchsorted(text_starts, cut_points, "right") - 1
    boundaries = np.union1d(cut_points - padding * (text_indices + 1), offsets)

    content = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(content[a:b]) for a, b in pairwise(boundaries.tolist())
    ]
    chunk_offsets = np.searchsorted(boundaries, offsets)
    ends = boundaries[1:] - offsets[offsets_to_row_indices(chunk_offsets)]
    return (
        to_list_array(ends.astype(np.int32), chunk_offsets),
        to_list_array(np.array(digests, np.uint64).view(np.int64), chunk_offsets),
    )


def _rank_cut_points(data: np.ndarray) -> np.ndarray:
    """Rank each byte as a chunk start (lower is better), preferring the starts of words."""
    ranks = np.full(len(data), NO_CUT_RANK)
    inside_word = (data[:-1] > ord(" ")).astype(np.uint32)
    ranks[1:] = (compute_gear_hashes(data)[:-1] >> np.uint32(1)) | (
        inside_word << np.uint32(31)
    )
    ranks[((data & 0xC0) == 0x80) | (data <= ord(" "))] = NO_CUT_RANK
    return ranks


def _find_local_minima(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return the positions with the lowest rank within ``radius``. Ties go to the first."""
    rolling_min, width = ranks, 1
    while width < radius:
        step = min(width, radius - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    centre = ranks[radius:-radius]
    is_minimum = (centre < rolling_min[: len(centre)]) & (
        centre <= rolling_min[radius + 1 :]
    )
    return np.flatnonzero(is_minimum) + radius


def _chunk_documents(docs: DataFrame, radius: int) -> DataFrame:
    schema = "ends array<int>, digests array<bigint>"
    chunks = map_text_batches(partial(chunk_texts, radius=radius), schema)
    return select_with_doc_key(docs, chunks.alias("chunks")).select(
        *DOC_KEY_COLUMNS, "chunks.*"
    )


def _explode_chunks(chunked_docs: DataFrame) -> DataFrame:
    return chunked_docs.selectExpr(
        *DOC_KEY_COLUMNS, "ends", "posexplode(digests) AS (i, digest)"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "digest",
        "coalesce(get(ends, i - 1), 0) AS start",
        "ends[i] AS end",
    )


def _find_duplicate_passages(duplicate_chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``removed`` spans (non-first occurrences) and ``repeated_bytes``."""
    position = struct(*DOC_KEY_COLUMNS, "start")
    first_occurrences = (
        duplicate_chunks.groupBy("digest")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first <> last")
        .drop("last")
    )
    span = struct("start", "end")
    return (
        join_lookup(duplicate_chunks, first_occurrences, ["digest"], "inner")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_set(span).alias("repeats"),
            collect_set(when(position > col("first"), span)).alias("later"),
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            f"{_merge_spans_sql('later', min_bytes)} AS removed",
            f"{_total_length_sql(_merge_spans_sql('repeats', min_bytes))} AS repeated_bytes",
        )
        .filter("repeated_bytes > 0")
    )


def _merge_spans_sql(spans: str, min_bytes: int) -> str:
    """Build SQL that merges adjacent spans and keeps the runs of at least ``min_bytes``.

    A run starts where no span ends, and ends where no span starts.
    """
    return f"""filter(
        zip_with(
            sort_array(array_except({spans}.start, {spans}.end)),
            sort_array(array_except({spans}.end, {spans}.start)),
            (a, b) -> named_struct('start', a, 'end', b)),
        run -> run.end - run.start >= {min_bytes})"""


def _total_length_sql(spans: str) -> str:
    return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"


def _remove_spans_sql(text: str, spans: str) -> str:
    remaining_parts = f"""zip_with(
        array_prepend({spans}.end, 0), array_append({spans}.start, length(content)),
        (a, b) -> cast(substring(content, a + 1, b - a) AS string))"""
    return sql_let(
        "content", f"cast({text} AS binary)", f"array_join({remaining_parts}, '')"
    )
