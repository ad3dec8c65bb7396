"""Document scoring by masked pseudo-log-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities
are summed. The network is trained on the corpus itself by parameter averaging: in every epoch,
each task trains a replica on its own partition, and Spark averages the weights.

Frequent words have dedicated tokens. Any other word maps to a class token for its last byte, which
preserves endings and punctuation, and its score also includes its probability within that class:

    P(word | class) = (count + distinct * P(spelling)) / (total + distinct)

This is Witten-Bell smoothing, using the class's distinct and total word counts in the corpus.
Unseen words back off to the spelling model. The full word counts stay in a Spark table. For a
training text, ``count`` excludes its own occurrences so that junk cannot inflate its own score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, xxhash64

from landfall.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    offsets_to_row_indices,
    map_text_batches,
    iter_slices,
    split_words,
    sum_per_text,
    utf8_bytes,
)
from landfall.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    join_doc_results,
    unpack_row,
)
from landfall.llm.frequent import approx_top_k
from landfall.llm.window_network import WindowNetwork
from landfall.sources.scratch import Store, materialize, workspace

# Token id layout: the boundary token, 256 last-byte class tokens, then the frequent words.
FIRST_BYTE, FIRST_WORD = 1, 257
TOKEN_DTYPE = np.dtype("<u2")
TRAINING_BATCH, SCORING_BATCH = 2048, 2048
WORD_COUNT_SLICE_BYTES = 1 << 24


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words``, plus statistics for scoring rare words without a table lookup.

    ``spelling`` holds per-byte log-probabilities, and ``distinct`` and ``total`` hold per-class
    word counts. An empty class has a distinct count of 1, so it reduces to the spelling model.
    """

    words: pa.Array
    spelling: np.ndarray
    distinct: np.ndarray
    total: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's token id and in-class log-probability if unseen, plus text offsets."""
        return self.encode_words(split_words(texts))

    def encode_words(
        self, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``encode``, for texts that are already split into words."""
        vocab_ids = pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        last_bytes, unseen_log_probs = self._as_unseen(words.vocabulary)
        tokens = np.where(
            vocab_ids < 0, FIRST_BYTE + last_bytes, FIRST_WORD + vocab_ids
        ).astype(TOKEN_DTYPE)
        return (
            tokens[words.codes],
            np.where(vocab_ids < 0, unseen_log_probs, 0.0)[words.codes],
            words.bounds,
        )

    def log_priors(self, words: pa.Array) -> np.ndarray:
        """Return the log of the smoothing pseudocount for each rare word."""
        last_bytes, unseen_log_probs = self._as_unseen(words)
        return unseen_log_probs + np.log(self.total + self.distinct)[last_bytes]

    def _as_unseen(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and its in-class log-probability, assuming a count of zero."""
        data, offsets = utf8_bytes(words)
        last_bytes = data[offsets[1:] - 1].astype(np.int64)
        spelling_log_probs = sum_per_text(self.spelling[data], offsets)
        spelling_log_probs += self.spelling[ord(" ")] - self.spelling[last_bytes]
        return (
            last_bytes,
            spelling_log_probs
            + np.log(self.distinct / (self.total + self.distinct))[last_bytes],
        )


@dataclass(frozen=True)
class WindowModel:
    """A trained network and its vocabulary: the part of the model that is sent to executors."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, total log-probability, rare words and their counts.

        Rare words are scored as unseen; the caller must add the adjustment for corpus counts.
        """
        words = split_words(texts)
        tokens, log_probs, offsets = self.vocabulary.encode_words(words)
        contexts = self.network.contexts(tokens, offsets)
        for start in range(0, len(tokens), SCORING_BATCH):
            batch = slice(start, start + SCORING_BATCH)
            log_probs[batch] += self.network.log_probabilities(
                self.weights, contexts[batch], tokens[batch]
            )
        vocab_size = max(len(words.vocabulary), 1)
        text_word_keys = (offsets_to_row_indices(offsets) * vocab_size + words.codes)[
            tokens < FIRST_WORD
        ]
        text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
        rare_offsets = np.searchsorted(
            text_word_keys, np.arange(len(offsets)) * vocab_size
        )
        rare_words = to_list_array(
            words.vocabulary.take(text_word_keys % vocab_size), rare_offsets
        )
        return (
            np.diff(offsets),
            sum_per_text(log_probs, offsets),
            rare_words,
            to_list_array(counts, rare_offsets),
        )


@dataclass(frozen=True)
class MaskedModel(WindowModel):
    """The full model, with two tables that grow with the corpus and persist for the application.

    ``rare_words`` holds the count ``n`` and ``log_prior`` of every ``word`` without a dedicated
    token. ``texts`` holds the ``digest`` of every training text.
    """

    rare_words: DataFrame
    texts: DataFrame


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 3,
    mask_rate: float = 0.15,
    rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Build the vocabulary and train a masked language model on all documents in every epoch.

    As is standard, each epoch masks a new random ``mask_rate`` fraction of each text's words. The
    learning ``rate`` halves after each epoch. A corpus without words yields a spelling-only model.
    Training is deterministic for a given seed and input partitioning.
    """
    if not FIRST_WORD < network.tokens <= np.iinfo(TOKEN_DTYPE).max:
        raise ValueError(f"a side of {network.side} gives too few tokens or too many")
    with workspace(docs.sparkSession) as store:
        word_counts = store(_count_words(docs))
        vocabulary = _build_vocabulary(word_counts, network.tokens - FIRST_WORD, store)
        rare_words = materialize(_build_rare_word_table(word_counts, vocabulary))
        text_digests = materialize(docs.select(_hash_text()).distinct())

    def encode(texts: pa.Array) -> tuple[pa.Array]:
        tokens, _, offsets = vocabulary.encode(texts)
        return (to_binary_array(tokens, offsets),)

    with workspace(docs.sparkSession) as store:
        encoded = store(
            docs.select(
                map_text_batches(encode, "tokens binary")["tokens"].alias("tokens")
            )
        )
        weights = network.initial_weights(_count_tokens(encoded, network.tokens), seed)
        for epoch in range(epochs):
            weights = _train_epoch(
                encoded, network, weights, mask_rate, rate / 2**epoch, [seed, epoch]
            )
    return MaskedModel(vocabulary, network, weights, rare_words, text_digests)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every word of each ``text``, without truncation, and add these columns:

    - ``n_tokens``: the number of whitespace-separated words;
    - ``pseudo_log_likelihood``: the sum of their log-probabilities, in nats;
    - ``pseudo_perplexity``: the per-word perplexity. Lower means more similar to the corpus.

    Null or blank texts have no tokens, a log-likelihood of 0 and a null perplexity. No rows are
    dropped, and identical texts get the same scores up to rounding.
    """
    executor_model = WindowModel(model.vocabulary, model.network, model.weights)
    schema = "n bigint, total double, rare array<string>, times array<bigint>"
    score = map_text_batches(executor_model.score, schema).alias("score")
    with workspace(docs.sparkSession) as store:
        scores = select_with_doc_key(docs, _hash_text(), score).select(
            *DOC_KEY_COLUMNS, "digest", "score.*"
        )
        # Aggregate gains by a unique row id so that duplicate rows are not double-counted.
        scores = store(scores.withColumn("place", monotonically_increasing_id()))
        gains = (
            scores.selectExpr("place", "inline(arrays_zip(rare, times)) AS (word, own)")
            .join(model.rare_words, "word")
            .groupBy("place")
            .agg(
                _log_prob_gain("n").alias("by_all"),
                _log_prob_gain("n - own").alias("by_others"),
            )
        )
        total_sql = "total + coalesce(if(counted, by_others, by_all), 0) AS total"
        doc_scores = materialize(
            scores.join(gains, "place", "left")
            .join(model.texts.withColumn("counted", lit(True)), "digest", "left")
            .selectExpr(*DOC_KEY_COLUMNS, "n", total_sql)
            .dropDuplicates(DOC_KEY_COLUMNS)
        )

    output_columns = {
        "n_tokens": "n",
        "pseudo_log_likelihood": "total",
        "pseudo_perplexity": "exp(try_divide(-total, n))",
    }
    return unpack_row(join_doc_results(docs, doc_scores), output_columns)


def _hash_text() -> Column:
    return xxhash64("text").alias("digest")


def _log_prob_gain(count_sql: str) -> Column:
    """Sum the log-probability gain of a text's rare words at this count relative to zero."""
    return expr(
        f"sum(if({count_sql} > 0, own * (ln({count_sql} + exp(log_prior)) - log_prior), 0))"
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], WORD_COUNT_SLICE_BYTES):
                words = split_words(batch["text"][row_slice])
                yield pa.record_batch(
                    {"word": words.vocabulary, "n": np.bincount(words.codes)}
                )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_vocabulary(word_counts: DataFrame, size: int, store: Store) -> Vocabulary:
    """Select the most frequent words and fit the spelling model on all distinct words."""
    top_words = approx_top_k(
        word_counts.withColumn("corpus", lit(0)), ["corpus"], "word", size, store
    )
    ranked = sorted(top_words.collect(), key=lambda row: (-row.n, row.word))
    frequent_words = pa.array([row.word for row in ranked], pa.string())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_counts, distinct, total = sums = np.zeros((3, 256))
        for batch in batches:
            data, offsets = utf8_bytes(batch["word"])
            byte_counts += np.bincount(data, minlength=256)
            # A space marks the end of a word.
            byte_counts[ord(" ")] += len(batch)
            is_rare = _rare_word_mask(batch["word"], frequent_words)
            last_bytes = data[offsets[1:] - 1][is_rare]
            distinct += np.bincount(last_bytes, minlength=256)
            total += np.bincount(last_bytes, batch["n"].to_numpy()[is_rare], 256)
        yield _to_vector_batch(sums.ravel())

    sums = _sum_vectors(
        word_counts.mapInArrow(count_partition, "vector array<double>"), 3 * 256
    )
    spelling, distinct, total = sums.reshape(3, 256)
    spelling = np.log((spelling + 1) / (spelling + 1).sum())
    return Vocabulary(frequent_words, spelling, np.maximum(distinct, 1), total)


def _build_rare_word_table(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def add_log_priors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare_words = batch.filter(_rare_word_mask(batch["word"], vocabulary.words))
            yield rare_words.append_column(
                "log_prior", pa.array(vocabulary.log_priors(rare_words["word"]))
            )

    return word_counts.mapInArrow(
        add_log_priors, "word string, n bigint, log_prior double"
    )


def _rare_word_mask(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    return ~pc.is_in(words, frequent_words).to_numpy(zero_copy_only=False)


def _count_tokens(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for tokens, _ in _iter_token_slices(batches):
            counts += np.bincount(tokens, minlength=vocab_size)
        yield _to_vector_batch(counts)

    return _sum_vectors(
        encoded.mapInArrow(count_partition, "vector array<double>"), vocab_size
    )


def _train_epoch(
    encoded: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
    mask_rate: float,
    rate: float,
    seed: list[int],
) -> np.ndarray:
    """Train one replica per partition and average the replicas, weighted by example count."""

    def iter_minibatches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for tokens, offsets in _iter_token_slices(batches):
            contexts = network.contexts(tokens, offsets)
            masked = rng.permutation(
                np.flatnonzero(rng.random(len(tokens)) < mask_rate)
            )
            if len(masked):
                for indices in np.array_split(
                    masked, -(-len(masked) // TRAINING_BATCH)
                ):
                    yield contexts[indices], tokens[indices]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights, n_examples = network.train(
            weights, iter_minibatches(batches), rate
        )
        yield _to_vector_batch(
            n_examples * np.append(local_weights.astype(np.float64), 1)
        )

    total = _sum_vectors(
        encoded.mapInArrow(train_partition, "vector array<double>"), len(weights) + 1
    )
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else weights


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["tokens"]):
            data, offsets = utf8_bytes(batch["tokens"][row_slice])
            yield data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def _to_vector_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"vector": to_list_array(values, np.array([0, len(values)]))}
    )


def _sum_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum vectors element-wise, shuffling by position so that the driver collects only the sum."""
    entries = vectors.selectExpr("posexplode(vector) AS (position, value)")
    sums = entries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total
