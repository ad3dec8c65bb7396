"""Language identification using character language models, with calibrated rejection.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy in bits per
character, and is rejected if that exceeds the language's threshold. The threshold is a conformal
quantile over held-out labelled documents, so a document from the same distribution is rejected with
at most the specified probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, substring, when, xxhash64

from landfall.llm.batches import (
    to_binary_array,
    map_text_batches,
    iter_slices,
    utf8_bytes,
)
from landfall.llm.documents import unpack_row, pack_row
from landfall.llm.frequent import approx_top_k
from landfall.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    compute_cross_entropies,
)
from landfall.operators.ranks import histogram
from landfall.sources.scratch import Store, workspace

UNDETERMINED = "und"
PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}
SHARPNESS_GRID = 2.0 ** np.arange(-6, 3.5, 0.5)
STEPS_PER_BIT = 1000
CODE_POINT_DTYPE = np.dtype(np.uint32)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and rejection thresholds, plus score sharpness (inverse temperature)."""

    order: int
    languages: Sequence[str]
    models: Sequence[CharacterModel]
    limits: Sequence[float]
    sharpness: float = 1.0

    def predict(self, texts: pa.Array) -> tuple:
        """Return the ``PREDICTION_FIELDS`` values for each text."""
        if not self.languages:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)
            )
        entropies, lengths = self.measure(texts)
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_blank = lengths == 0
        return (
            np.where(is_blank, UNDETERMINED, np.array(self.languages, object)[best]),
            np.where(
                is_blank,
                0.0,
                _compute_posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            np.ma.array(min_entropy, mask=is_blank),
            is_blank | (min_entropy > np.array(self.limits)[best]),
        )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, and its character count."""
        ngrams = extract_char_ngrams(texts, self.order)
        return compute_cross_entropies(self.models, ngrams), np.diff(ngrams.bounds)


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    false_rejection: float = 0.002,
    calibration_share: float = 0.2,
    max_grams: int = 200_000,
) -> LanguageModels:
    """Train models on the rows that have a ``lang`` and a ``text`` with at least one letter.

    A ``calibration_share`` fraction is held out by text hash, so duplicates stay in the same split.
    The models are estimated from all n-grams in the remaining rows. Each keeps its ``max_grams``
    most frequent highest-order n-grams and backs off the remaining mass to the lower orders, which
    are not pruned. If a language has too few held-out documents to guarantee ``false_rejection``,
    it rejects only texts that score worse than all of them and worse than a uniform distribution
    over its characters.
    """
    hash_bucket = pmod(xxhash64("text"), lit(1000))
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.withColumn("aside", hash_bucket < 1000 * calibration_share)
    with workspace(docs.sparkSession) as store:
        counts = store(_count_ngrams_by_language(labelled, order))
        # If all rows of a rare language were held out, use them for training, not calibration.
        all_held_out = dict(counts.groupBy("lang").agg(F.min("aside")).collect())
        is_rare = col("lang").isin(
            [lang for lang, held_out in all_held_out.items() if held_out]
        )
        train_counts = counts.filter(is_rare | ~col("aside"))
        languages, models = _fit_models(train_counts, order, max_grams, store)
        uniform_entropies = [math.log2(model.characters) for model in models]
        fitted = LanguageModels(order, languages, models, uniform_entropies)
        if not languages:
            return fitted
        return _calibrate_models(
            fitted, labelled.filter(col("aside") & ~is_rare), false_rejection, store
        )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each row's language using only its full ``text``. Adds these columns:

    - ``lang_pred``: the most likely language, with ties broken alphabetically;
    - ``score``: its calibrated probability among the trained languages;
    - ``cross_entropy``: bits per character under its model;
    - ``rejected``: whether the cross-entropy exceeds that language's threshold.

    If the text is null or has no letters, or if no language was trained, the row is labelled
    ``und`` and rejected, with a score of 0 and a null cross-entropy. Duplicate rows get the same
    result.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PREDICTION_FIELDS.items()
    )
    predictions = docs.select(
        pack_row(), map_text_batches(models.predict, schema).alias("prediction")
    )
    return unpack_row(
        predictions, {name: f"prediction.{name}" for name in PREDICTION_FIELDS}
    )


def _count_ngrams_by_language(labelled: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "aside"], use_threads=False)
                .aggregate([])
            )
            for lang, held_out in zip(groups["lang"], groups["aside"]):
                mask = pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["aside"], held_out)
                )
                totals = _count_batch_ngrams(
                    batch["text"].filter(mask).fill_null(""), order
                )
                labels = [
                    pa.repeat(lang, len(totals)),
                    pa.repeat(held_out, len(totals)),
                ]
                names = ["lang", "aside", "gram", "n"]
                yield from pa.table(
                    [*labels, totals["gram"], totals["n_sum"]], names
                ).to_batches()

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, aside boolean, gram binary, n bigint"
    )
    return partial_counts.groupBy("lang", "aside", "gram").agg(F.sum("n").alias("n"))


def _count_batch_ngrams(texts: pa.Array, order: int) -> pa.Table:
    partial_counts = []
    for chunk in iter_slices(texts):
        ngrams = extract_char_ngrams(texts[chunk], order)
        ngram_bytes = to_binary_array(
            ngrams.distinct.ravel(), np.arange(len(ngrams.distinct) + 1) * order
        )
        partial_counts.append(
            pa.table({"gram": ngram_bytes, "n": np.bincount(ngrams.codes)})
        )
    return (
        pa.concat_tables(partial_counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )


def _fit_models(
    counts: DataFrame, order: int, max_grams: int, store: Store
) -> tuple[list[str], list[CharacterModel]]:
    """Return the languages and their fitted models. Spark aggregates all n-grams before pruning."""
    counts = counts.withColumn(
        "context", substring("gram", 1, (order - 1) * CODE_POINT_DTYPE.itemsize)
    )
    totals = counts.groupBy("lang", "context").agg(F.sum("n").alias("total"))
    top_k = approx_top_k(counts, ["lang"], "gram", max_grams, store)
    top_k = (
        top_k.join(totals, ["lang", "context"])
        .select("lang", "gram", "n", "total")
        .toArrow()
    )
    suffix = expr(f"substring(gram, {CODE_POINT_DTYPE.itemsize + 1}) AS gram")
    suffix_counts = (
        counts.select("lang", suffix).groupBy("lang", "gram").count().toArrow()
    )
    count_of_counts = counts.groupBy("lang").agg(
        expr("count_if(n = 1)"), expr("count_if(n = 2)")
    )
    count_of_counts = {
        lang: frequencies for lang, *frequencies in count_of_counts.collect()
    }

    def fit_model(lang: str) -> CharacterModel:
        top, lower = (
            table.filter(pc.field("lang") == lang) for table in (top_k, suffix_counts)
        )
        lower_model = CharacterModel.from_counts(
            _to_code_points(lower, order - 1), lower["count"].to_numpy()
        )
        return lower_model.extended(
            _to_code_points(top, order),
            top["n"].to_numpy(),
            top["total"].to_numpy(),
            *count_of_counts[lang],
        )

    languages = sorted(top_k["lang"].unique().tolist())
    return languages, [fit_model(lang) for lang in languages]


def _to_code_points(counts: pa.Table, order: int) -> np.ndarray:
    data, _ = utf8_bytes(counts["gram"].combine_chunks())
    return data.view(CODE_POINT_DTYPE).reshape(len(counts), order)


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropies to language probabilities with a softmax.

    Characters are far from independent, so the logits scale with the square root of text length.
    """
    scaled_diffs = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(
        lengths
    )[:, None]
    odds = np.exp(-sharpness * scaled_diffs)
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate_models(
    fitted: LanguageModels,
    calibration_docs: DataFrame,
    false_rejection: float,
    store: Store,
) -> LanguageModels:
    """Set per-language rejection thresholds and pick the sharpness with the lowest Brier score."""

    def score_batch(texts: pa.Array) -> tuple:
        entropies, lengths = fitted.measure(texts)
        scores = [
            _compute_posteriors(entropies, lengths, value).max(axis=1)
            for value in SHARPNESS_GRID
        ]
        return (
            entropies.argmin(axis=1),
            entropies.min(axis=1),
            np.stack(scores, axis=1).tolist(),
        )

    prediction = map_text_batches(
        score_batch, "best int, bits double, scores array<double>"
    ).alias("trial")
    predictions = store(
        calibration_docs.select("lang", prediction)
        .filter("trial.bits > 0")
        .select(
            "trial.best",
            "trial.scores",
            ceil(col("trial.bits") * STEPS_PER_BIT).alias("steps"),
            (lit(list(fitted.languages))[col("trial.best")] == col("lang")).alias(
                "right"
            ),
        )
    )
    rank = ceil((col("total") + 1) * (1 - false_rejection))
    quantiles = (
        histogram(predictions, ["best"], "steps")
        .groupBy("best")
        .agg(F.min(when(col("up_to") >= rank, col("steps"))), F.max("steps"))
    )
    thresholds = list(fitted.limits)
    for lang_idx, quantile, max_steps in quantiles.collect():
        thresholds[lang_idx] = (
            quantile or max(max_steps, thresholds[lang_idx] * STEPS_PER_BIT)
        ) / STEPS_PER_BIT

    losses = (
        predictions.selectExpr("right", "posexplode(scores) AS (step, score)")
        .groupBy("step")
        .agg(expr("round(avg(pow(score - int(right), 2)), 9) AS loss"))
        .select("loss", "step")
        .collect()
    )
    sharpness = SHARPNESS_GRID[min(losses).step] if losses else fitted.sharpness
    return replace(fitted, limits=thresholds, sharpness=float(sharpness))
