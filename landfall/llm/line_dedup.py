"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, 2008) using only DataFrame operations. When each line's
words are sorted by ascending frequency, two similar lines must share a word in their prefixes.
Candidate pairs are then pruned by length, positional and bitmap filters (for the last, see Sandes,
Teodoro and Melo, 2020). The bitmap filter is weak for long lines, so these must share several
words of an extended prefix (Wang, Li and Feng, 2012). The filters operate on 32-bit word codes.
Collisions only add candidates, so the filters produce no false negatives, and the remaining pairs
are verified against the 64-bit word hashes.

One earlier match is enough to remove a line. Large groups of near-duplicates are therefore first
compared with a few of their earliest members, and full candidate generation runs only for the
lines that are still unresolved.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from landfall.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    join_doc_results,
    sql_let,
    unpack_row,
)
from landfall.operators.joins import broadcast_if_small
from landfall.operators.rows import first_per_key, union_by_name
from landfall.session import defaults
from landfall.sources.scratch import Store, materialize, workspace

# Listing a-z first avoids the slower Unicode category lookup for most characters.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
CODE_BITS = 32
# Each word toggles one bit of a 128-bit bitmap, stored as the XOR of both halves and the upper
# half. Shifts use only the lowest six bits of the shift distance.
BITMAP_EXPRESSIONS = {
    "folded": "bits ^ shiftleft(1L, word)",
    "upper": "if(word & 64 = 0, bits, bits ^ shiftleft(1L, word))",
}
WORDS_PER_EXTRA = 64
CROWD, CROWD_KEYS, LEADERS = 16, 3, 6
SPARK_CONF = {
    # The frequency rank table is read through an uncorrelated scalar subquery.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Intermediate tables hold hashes, so dictionary encoding and heavy compression only cost time.
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 1 << 20, waves: int = 3
) -> DataFrame:
    """Remove lines from each ``text`` that match an earlier line anywhere in the corpus.

    Two lines match if their sets of lower-cased words have a Jaccard similarity of at least
    ``threshold``. The earlier line counts even if it is also removed. Adds the columns
    ``removed_lines`` (zero-based numbers of the removed lines) and ``n_removed_lines``.

    ``counters`` is the number of hash buckets used to count word frequencies, a power of two, and
    limits the data sent to each task. ``waves`` is the number of prefix join passes, each over part
    of the vocabulary, and limits peak disk usage. Neither affects the result.

    No rows are dropped. Null texts, empty texts and lines without words are left unchanged, and
    lines are compared in full regardless of length. Null ids sort last. Rows with the same id and
    text are treated as one document rather than as duplicates of each other.
    """
    bounds = _JaccardBounds(threshold)
    counter_bits = max(counters - 1, 1).bit_length()
    with workspace(docs.sparkSession) as store, defaults(docs.sparkSession, SPARK_CONF):
        lines = store(_extract_word_sets(docs))
        rank_table = store(_build_frequency_rank_table(lines, counter_bits))
        unique_lines = store(
            _deduplicate_exact_lines(lines, rank_table, counter_bits, bounds)
        )

        known_duplicates = _verify_duplicate_lines(
            _pair_hot_prefix_lines(unique_lines, store), lines, bounds, store
        )
        candidates = _candidates(unique_lines, known_duplicates, bounds, waves, store)
        duplicates = known_duplicates.union(
            _verify_duplicate_lines(candidates, lines, bounds, store)
        )
        retained_lines = unique_lines.join(
            broadcast_if_small(duplicates), "line", "left_anti"
        )
        removed_lines = materialize(_get_removed_line_numbers(lines, retained_lines))

    remaining_sql = (
        "transform(array_except(sequence(0, size(parts) - 1), removed), i -> parts[i])"
    )
    text_sql = sql_let(
        "parts", r"split(row.text, '\n')", rf"array_join({remaining_sql}, '\n')"
    )
    output_columns = {
        "text": f"if(removed IS NULL, row.text, {text_sql})",
        "removed_lines": "coalesce(removed, array())",
        "n_removed_lines": "coalesce(array_size(removed), 0)",
    }
    return unpack_row(join_doc_results(docs, removed_lines), output_columns)


class _JaccardBounds:
    """SQL bounds for a Jaccard threshold, using integer arithmetic to avoid rounding away ties."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self.top, self.bottom = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def reached(self, overlap: str, size_sum: str) -> str:
        """Return a predicate for whether sets with this overlap and size sum meet the threshold."""
        return f"({overlap}) * {self.top + self.bottom}L >= ({size_sum}) * {self.top}L"

    def extra(self, size: str) -> str:
        """Return the prefix extension in words, which is also the additional overlap required."""
        return f"({size} * {self.top}L DIV {self.bottom * WORDS_PER_EXTRA})"

    def prefix_as_larger(self, size: str) -> str:
        """Return the prefix length needed to find all matches among smaller sets."""
        return self._prefix(size, self.bottom)

    def prefix_as_smaller(self, size: str) -> str:
        """Return the prefix length for matching larger sets, which require more overlap."""
        return self._prefix(size, self.bottom + self.top)

    def _prefix(self, size: str, divisor: int) -> str:
        return f"int({size} * {self.bottom - self.top}L DIV {divisor} + 1 + {self.extra(size)})"


def _extract_word_sets(docs: DataFrame) -> DataFrame:
    """Return ``LINE_KEY_COLUMNS``, distinct hashed ``words`` and a ``line`` id per line with words."""
    hashes_sql = f"transform(regexp_extract_all(lower(content), r'{WORD_PATTERN}', 0), word -> xxhash64(word))"
    return (
        select_with_doc_key(docs, "text")
        .selectExpr(
            *DOC_KEY_COLUMNS, r"posexplode(split(text, '\n')) AS (line_no, content)"
        )
        .selectExpr(
            *LINE_KEY_COLUMNS,
            f"array_distinct({hashes_sql}) AS words",
            "monotonically_increasing_id() AS line",
        )
        .filter("size(words) > 0")
    )


def _build_frequency_rank_table(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single-row array of XOR masks that map each hash bucket to its frequency rank.

    A word's bucket is the leading bits of its code. Buckets are ranked by the summed line counts of
    their words. Replacing those bits with the rank sorts codes rarest first without new collisions.
    """
    n_buckets = 1 << counter_bits
    low_bits = CODE_BITS - counter_bits
    words = lines.selectExpr("explode(words) AS word")
    nonzero_counts = words.groupBy(
        shiftrightunsigned(F.hash("word"), low_bits).alias("counter")
    ).count()
    counts = (
        lines.sparkSession.range(n_buckets)
        .toDF("counter")
        .join(nonzero_counts, "counter", "left")
    )
    sorted_buckets = (
        f"sort_array(collect_list(coalesce(count, 0) * {n_buckets} + counter))"
    )
    signed_rank = f"entry % {n_buckets} - {n_buckets // 2}"
    xor_mask = f"shiftleft(int((entry DIV {n_buckets}) ^ ({signed_rank})), {low_bits})"
    return (
        counts.selectExpr(f"posexplode({sorted_buckets}) AS (rank, entry)")
        .selectExpr(
            f"sort_array(collect_list(entry % {n_buckets} * {n_buckets} + rank)) AS ranks"
        )
        .selectExpr(f"transform(ranks, entry -> {xor_mask}) AS flips")
    )


def _deduplicate_exact_lines(
    lines: DataFrame, rank_table: DataFrame, counter_bits: int, bounds: _JaccardBounds
) -> DataFrame:
    """Keep the earliest line per distinct word list, with its ``size``, ``prefix`` and bitmap."""

    def to_ranked_code(code: Column) -> Column:
        xor_mask = get(
            rank_table.scalar(), shiftrightunsigned(code, CODE_BITS - counter_bits)
        )
        # Spark sorts an array without boxing only if its elements are non-nullable.
        return coalesce(xor_mask.bitwiseXOR(code), lit(0))

    bitmaps = [
        f"aggregate(codes, 0L, (bits, word) -> {update_sql}) AS {name}"
        for name, update_sql in BITMAP_EXPRESSIONS.items()
    ]
    codes = transform("words", lambda word: F.hash(word))
    line_features = lines.withColumn(
        "codes", sort_array(transform(codes, to_ranked_code))
    ).selectExpr(
        "line",
        *LINE_KEY_COLUMNS,
        "xxhash64(words) AS digest",
        "size(words) AS size",
        *bitmaps,
        f"slice(codes, 1, {bounds.prefix_as_larger('size(words)')}) AS prefix",
    )
    unique_lines = first_per_key(
        line_features, ["digest", "size", *BITMAP_EXPRESSIONS], LINE_KEY_COLUMNS
    )
    return unique_lines.drop("digest")


def _pair_hot_prefix_lines(unique_lines: DataFrame, store: Store) -> DataFrame:
    """Pair lines that share a frequent prefix ending with a few of the earliest in their group."""
    keys_sql = ", ".join(
        f"hash(try_element_at(prefix, -{offset}), try_element_at(prefix, -{offset + 1}))"
        for offset in range(1, CROWD_KEYS + 1)
    )
    keyed_lines = unique_lines.selectExpr(
        "line",
        "doc",
        f"explode(slice(array({keys_sql}), 1, size(prefix) - 1)) AS crowd",
    )
    representatives_sql = ", ".join(
        f"min_by(line, if(line % {LEADERS} = {bucket}, doc, NULL))"
        for bucket in range(LEADERS)
    )
    hot_keys = store(
        keyed_lines.groupBy("crowd").count().filter(f"count >= {CROWD}").select("crowd")
    )
    hot_lines = store(keyed_lines.join(hot_keys, "crowd", "left_semi"))
    representatives = store(
        hot_lines.groupBy("crowd").agg(expr(f"array({representatives_sql}) AS leaders"))
    )
    pairs = hot_lines.join(representatives, "crowd").selectExpr(
        "line AS a", "explode(leaders) AS b"
    )
    return pairs.filter("a <> b").distinct()


def _candidates(
    unique_lines: DataFrame,
    known_duplicates: DataFrame,
    bounds: _JaccardBounds,
    waves: int,
    store: Store,
) -> DataFrame:
    """Return pairs ``(a, b)`` that pass all filters and whose later line is not a known duplicate."""
    duplicate_flags = broadcast_if_small(known_duplicates).withColumn(
        "settled", lit(True)
    )
    flagged_lines = unique_lines.join(duplicate_flags, "line", "left").fillna(
        {"settled": False}
    )
    word_counts = (
        flagged_lines.filter("settled")
        .selectExpr("explode(prefix) AS word")
        .groupBy("word")
        .count()
    )
    hot_words = broadcast_if_small(
        store(word_counts.filter(f"count >= {CROWD}").toDF("word", "crowd"))
    )
    partial_counts = union_by_name(
        store(
            _count_shared_prefix_words(
                flagged_lines, hot_words, bounds, f"pmod(word, {waves}) = {wave}"
            )
        )
        for wave in range(waves)
    )
    totals = partial_counts.groupBy("a", "b", "extra").agg(
        F.sum("count").alias("shared")
    )
    return totals.filter("shared > extra").select("a", "b")


def _count_shared_prefix_words(
    lines: DataFrame, hot_words: DataFrame, bounds: _JaccardBounds, wave_filter: str
) -> DataFrame:
    """Count shared prefix words within one wave for each pair of lines that passes all filters.

    For a word shared by many known duplicates, those lines get a separate join key that only
    unresolved lines probe. This avoids comparing them with each other inside the join.
    """

    def build_postings(prefix: str) -> DataFrame:
        exploded = lines.selectExpr("*", f"posexplode({prefix}) AS (position, word)")
        return (
            exploded.filter(wave_filter).drop("prefix").join(hot_words, "word", "left")
        )

    size_sum = "x.size + y.size"
    extra_overlap = bounds.extra("y.size")
    upper_xor = "x.upper ^ y.upper"
    hamming_distance = (
        f"bit_count({upper_xor}) + bit_count({upper_xor} ^ x.folded ^ y.folded)"
    )
    conditions = [
        "x.lane = y.lane",
        "y.size < x.size OR y.size = x.size AND y.line < x.line",
        f"y.size * {bounds.bottom}L >= x.size * {bounds.top}L",
        bounds.reached(f"shiftright({size_sum} - ({hamming_distance}), 1)", size_sum),
        bounds.reached(
            f"least(x.size - x.position, y.size - y.position) + {extra_overlap}",
            size_sum,
        ),
        "NOT x.settled AND x.doc >= y.doc OR NOT y.settled AND y.doc >= x.doc",
    ]
    # Packing the word and the flag into a single join key lets Spark use radix sort.
    larger = build_postings("prefix").selectExpr(
        "*", "2L * word + int(settled AND crowd IS NOT NULL) AS lane"
    )
    smaller = (
        build_postings(f"slice(prefix, 1, {bounds.prefix_as_smaller('size')})")
        .selectExpr(
            "*", "explode(if(settled OR crowd IS NULL, array(0), array(0, 1))) AS side"
        )
        .selectExpr("*", "2L * word + side AS lane")
    )
    joined = larger.alias("x").join(
        smaller.alias("y"), [expr(condition) for condition in conditions]
    )
    pairs = joined.selectExpr("x.line AS a", "y.line AS b", f"{extra_overlap} AS extra")
    return pairs.groupBy("a", "b", "extra").count()


def _verify_duplicate_lines(
    pairs: DataFrame, lines: DataFrame, bounds: _JaccardBounds, store: Store
) -> DataFrame:
    """Return the later ``line`` of each pair ``(a, b)`` that meets the Jaccard threshold."""
    pairs = store(pairs)
    line_ids = store(pairs.selectExpr("explode(array(a, b)) AS line").distinct())
    word_sets = store(
        lines.join(broadcast_if_small(line_ids), "line", "left_semi").select(
            "line", struct(*LINE_KEY_COLUMNS).alias("place"), "words"
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(word_sets.toDF(side, f"place_{side}", f"words_{side}"), side)
    overlap = "size(array_intersect(words_a, words_b))"
    verified = pairs.filter(bounds.reached(overlap, "size(words_a) + size(words_b)"))
    return store(verified.selectExpr("if(place_a > place_b, a, b) AS line").distinct())


def _get_removed_line_numbers(lines: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Return the line numbers missing from ``retained_lines`` for each document that has any."""
    combined = union_by_name(
        [
            lines.select(*LINE_KEY_COLUMNS),
            retained_lines.selectExpr(*DOC_KEY_COLUMNS, "line_no AS kept_no"),
        ]
    )
    line_numbers = expr(
        "sort_array(array_except(collect_set(line_no), collect_list(kept_no)))"
    )
    return (
        combined.groupBy(*DOC_KEY_COLUMNS)
        .agg(line_numbers.alias("removed"))
        .filter("size(removed) > 0")
    )
