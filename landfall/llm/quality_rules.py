"""Quality rules with risk-controlled cutoffs, using Learn then Test (Angelopoulos et al., 2021).

Each rule is a ratio, such as capitals to letters, with a nominal limit. A document's severity is
the maximum over all rules of the ratio divided by its limit, and each stratum gets one severity
cutoff.

For each candidate cutoff, an exact binomial test on the stratum's labelled good documents checks
the false rejection rate. Cutoffs are tested in a fixed sequence, from lenient to strict, until one
fails, and the significance level is Bonferroni-corrected across strata. The guarantee therefore
holds for all passing cutoffs simultaneously, so it is safe to select the one with the fewest
errors on the labelled data.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from landfall.llm.documents import unpack_row, pack_row
from landfall.llm.text_signals import SIGNALS, compute_text_signals
from landfall.operators.joins import join_null_safe
from landfall.sources.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Rule name -> (numerator, denominator, nominal limit).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "n_letters", 0.2),
    "exclamations": ("n_exclamations", "n_words", 0.1),
    "non_letters": ("word_chars - n_letters", "word_chars", 0.4),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "echoes": ("n_echoes", "n_words", 0.15),
}
# Candidate cutoffs range from 1/16 to 16 times the nominal limits, in 16 steps per doubling.
STEPS_PER_DOUBLING, LAST_STEP = 16, 64
CUTOFFS_SCHEMA = """stratum string, cutoff double, good bigint, good_rejected bigint, bad bigint,
    bad_rejected bigint, p_value double"""


def measure_quality(
    docs: DataFrame, rules: Mapping[str, tuple[str, str, float]] = RULES
) -> DataFrame:
    """Add the ``SIGNALS`` columns, ``base_failed``, ``severity`` and ``worst_rule``.

    The base rules are fixed: a text fails if it has fewer than 20 words (including null and empty
    texts) or if over 30% of its words are in repeated n-grams. Texts are measured in full, and 0/0
    ratios count as 0. Ties for ``worst_rule`` go to the name that sorts last.
    """
    rule_severities = ", ".join(
        f"named_struct('severity', ({numerator}) / greatest({denominator}, 1) / {limit}D, 'rule', '{name}')"
        for name, (numerator, denominator, limit) in rules.items()
    )
    signals = docs.select(
        pack_row(), compute_text_signals().alias("signals")
    ).selectExpr("row", "signals.*")
    output_columns = {name: name for name in SIGNALS} | {
        "base_failed": BASE_FAILURE_CONDITION,
        "severity": "worst.severity",
        "worst_rule": "worst.rule",
    }
    return unpack_row(
        signals.withColumn("worst", expr(f"array_max(array({rule_severities}))")),
        output_columns,
    )


def calibrate_cutoffs(
    scored_docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return a ``CUTOFFS_SCHEMA`` row per labelled stratum, with its ``cutoff`` and statistics.

    With probability ``confidence``, no stratum's cutoff rejects more than ``false_rejection`` of
    its good documents that pass the base rules, assuming the labelled ones are a random sample.
    The cutoff is null if there are too few labels to validate any candidate.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null labels are ignored, and conflicting
    labels resolve to good. Ids are deduplicated within a stratum, keeping the highest severity.
    Null is treated as its own stratum.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good"))
    step = f"ceil(log2(severity) * {STEPS_PER_DOUBLING})"
    histograms = materialize(
        scored_docs.where("NOT base_failed")
        .groupBy("doc_id", col(stratum).cast("string").alias("stratum"))
        .agg(
            expr(f"max(least(greatest({step}, -{LAST_STEP}), {LAST_STEP + 1})) AS step")
        )
        .join(doc_labels.where("is_good IS NOT NULL"), "doc_id")
        .groupBy("stratum", "step")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    alpha = (1 - confidence) / max(histograms.select("stratum").distinct().count(), 1)

    def calibrate_stratum(histogram: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_select_cutoff(histogram, false_rejection, alpha)])

    return materialize(
        histograms.groupBy("stratum").applyInPandas(calibrate_stratum, CUTOFFS_SCHEMA)
    )


def apply_cutoffs(
    scored_docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add each row's ``cutoff`` and a ``kept`` flag, without filtering or deduplicating rows.

    The cutoff is inclusive. If a stratum has no cutoff, only the base rules apply.
    """
    rows = scored_docs.select(pack_row(), col(stratum).cast("string").alias("stratum"))
    joined = join_null_safe(
        rows, cutoffs.select("stratum", "cutoff"), ["stratum"], "left"
    )
    keep_condition = "NOT row.base_failed AND coalesce(row.severity <= cutoff, true)"
    return unpack_row(joined, {"kept": keep_condition, "cutoff": "cutoff"})


def binomial_cdf(successes: int, trials: int, prob: float) -> float:
    """Return the exact probability of at most ``successes`` successes in ``trials`` trials.

    Terms more than ``20 * sqrt(trials)`` from the mean are skipped: by Hoeffding's inequality
    they sum to less than the smallest floating-point number.
    """
    half_width = 20 * math.sqrt(trials)
    first = max(0, math.floor(trials * prob - half_width))
    last = min(successes, trials, math.ceil(trials * prob + half_width))
    if last < first:
        return 0.0
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(first + 1)
        - math.lgamma(trials - first + 1)
    )
    first_log_pmf = (
        log_comb + first * math.log(prob) + (trials - first) * math.log1p(-prob)
    )
    counts = np.arange(first, last)
    log_ratios = np.log((trials - counts) / (counts + 1) * prob / (1 - prob))
    return min(
        1.0,
        float(
            np.exp(first_log_pmf + np.concatenate([[0], np.cumsum(log_ratios)])).sum()
        ),
    )


def _select_cutoff(
    histogram: pd.DataFrame, false_rejection: float, alpha: float
) -> dict:
    n_good = int(histogram["good"].sum())
    n_bad = int(histogram["bad"].sum())
    summary = {"stratum": histogram["stratum"].iloc[0], "good": n_good, "bad": n_bad}
    valid_cutoffs = []
    for step in range(LAST_STEP, -LAST_STEP - 1, -1):
        good_rejected, bad_rejected = histogram.loc[
            histogram["step"] > step, ["good", "bad"]
        ].sum()
        p_value = binomial_cdf(good_rejected, n_good, false_rejection)
        if p_value > alpha:
            break
        cutoff = 2 ** (step / STEPS_PER_DOUBLING)
        valid_cutoffs.append(
            dict(
                cutoff=cutoff,
                good_rejected=good_rejected,
                bad_rejected=bad_rejected,
                p_value=p_value,
            )
        )
    if not valid_cutoffs:
        return summary | dict(
            cutoff=None, good_rejected=0, bad_rejected=0, p_value=None
        )
    net_errors = np.array(
        [row["good_rejected"] - row["bad_rejected"] for row in valid_cutoffs]
    )
    # Break ties with the median cutoff, leaving a margin against false rejects and false accepts.
    best_indices = np.flatnonzero(net_errors == net_errors.min())
    return summary | valid_cutoffs[best_indices[len(best_indices) // 2]]
