"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a nominal limit. A stratum's cutoffs are those limits times a single slack factor, chosen from a
fixed grid indexed by `rung`. At each threshold, an exact binomial test on a labelled holdout set tests the null
hypothesis "more than `max_false_rejection` of the good documents violate at least one rule". Thresholds are tested
in sequence from loosest to tightest, and `error_probability` is split evenly across strata (Bonferroni correction).
This controls the family-wise error rate, so any threshold whose null hypothesis is rejected may be selected
(Angelopoulos et al., "Learn then Test", 2021).

The guarantee applies to documents that pass the fixed base rules, and assumes the holdout set is a random sample
of each stratum.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import (
    TokenizedTexts,
    factorize,
    sliced_udf,
    split_words,
    make_struct_array,
)
from casalens.operators.joins import lookup_join
from casalens.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"

# Rule name -> (numerator signal, denominator signal, nominal limit).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "upper_word_share": ("n_upper_words", "n_words", 0.2),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeat_word_share": ("n_repeat_words", "n_words", 0.3),
    "mean_word_length": ("word_chars", "n_words", 10.0),
}
THRESHOLDS_PER_DOUBLING = 8
TIGHTEST_RUNG, LOOSEST_RUNG = -24, 48


@dataclass(frozen=True)
class RulePolicy:
    """Thresholds for the fixed base rules and risk limits for the calibrated rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_false_rejection: float = 0.05
    error_probability: float = 0.05

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.error_probability < 0.5):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, error_probability between 0 and 0.5."
            )

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive


def apply_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    policy: RulePolicy = RulePolicy(),
) -> DataFrame:
    """Return `doc_id`, `stratum`, the signals, `base_failed`, `slack`, `broken_rules` and `kept` for each input row.

    `holdout` must have one `label` per `doc_id` (1 = good). Null and empty texts have no words and fail the base
    rules, and long texts are not truncated. Null is a separate stratum, and duplicate rows get the same result.
    Rows with a null id are evaluated but excluded from calibration. Other columns are ignored, and empty input
    produces empty output.
    """
    signals_df = materialize(compute_signals(docs, stratum))
    return apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, holdout, policy), policy
    )


def compute_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Return `doc_id`, `stratum` and the `SIGNALS` columns for each row."""
    signals = sliced_udf(
        _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    nested = docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        signals("text").alias("signals"),
    )
    return nested.select("doc_id", "stratum", "signals.*")


def calibrate_cutoffs(
    signals_df: DataFrame, holdout: DataFrame, policy: RulePolicy = RulePolicy()
) -> DataFrame:
    """Compute and materialize each stratum's cutoffs, with holdout counts and an exact upper bound on the risk.

    Among thresholds that meet the risk limit, selects the one with the fewest holdout errors, preferring the loosest
    on ties. A stratum is omitted if it has too few good documents to validate any threshold, or if no threshold
    improves on keeping every document.
    """
    labelled = signals_df.where(~policy.base_failed()).join(
        holdout.select("doc_id", "label"), "doc_id"
    )
    threshold_index = F.greatest(*(_threshold_index(rule) for rule in RULES)).alias(
        "rung"
    )
    counts = F.count_if(F.col("label") == 1).alias("good"), F.count_if(
        F.col("label") == 0
    ).alias("bad")
    histogram = materialize(labelled.groupBy("stratum", threshold_index).agg(*counts))
    alpha = policy.error_probability / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(stratum_histogram: pd.DataFrame) -> pd.DataFrame:
        return _select_threshold(stratum_histogram, policy.max_false_rejection, alpha)

    thresholds = histogram.groupBy("stratum").applyInPandas(
        calibrate_stratum,
        "stratum string, rung long, n_good long, good_rejected long, bad_rejected long, risk_bound double",
    )
    slack = F.pow(2.0, F.col("rung") / THRESHOLDS_PER_DOUBLING)
    cutoffs = {f"max_{rule}": slack * limit for rule, (_, _, limit) in RULES.items()}
    return materialize(thresholds.withColumns({"slack": slack, **cutoffs}))


def apply_cutoffs(
    signals_df: DataFrame, cutoffs: DataFrame, policy: RulePolicy = RulePolicy()
) -> DataFrame:
    """Add rule results to `signals_df`. For strata without cutoffs, `slack` is null and only the base rules apply."""
    joined = lookup_join(
        signals_df,
        cutoffs.select("stratum", "rung", "slack"),
        ["stratum"],
        "doc_id",
        "left",
    )
    violations = F.array_compact(
        F.array(
            *(F.when(_threshold_index(rule) > F.col("rung"), rule) for rule in RULES)
        )
    )
    results = joined.withColumns(
        {"base_failed": policy.base_failed(), "broken_rules": violations}
    ).drop("rung")
    return results.withColumn(
        "kept", F.expr("NOT base_failed AND size(broken_rules) = 0")
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `failures`) = `alpha`, for `alpha` < 0.5."""
    if failures >= trials:
        return 1.0
    # At rates above the observed one, terms this far below `failures` are negligible in double precision.
    min_count = max(0, failures - 20 * math.isqrt(failures) - 50)
    counts = np.arange(min_count, failures + 1)
    log_binom = (
        math.lgamma(trials + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(trials - min_count + 1)
    )
    log_binom += np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-13:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _threshold_index(rule: str) -> Column:
    """Return the index of the tightest threshold at which a document passes `rule`, or `LOOSEST_RUNG` + 1 if none."""
    numerator, denominator, limit = RULES[rule]
    index = F.ceil(
        F.log2(F.try_divide(numerator, denominator) / limit) * THRESHOLDS_PER_DOUBLING
    )
    return F.least(F.greatest(index, F.lit(TIGHTEST_RUNG)), F.lit(LOOSEST_RUNG + 1))


def _select_threshold(
    histogram: pd.DataFrame, max_risk: float, alpha: float
) -> pd.DataFrame:
    n_good = int(histogram.good.sum())
    selected = []
    best_gain = 0
    for index in range(LOOSEST_RUNG, TIGHTEST_RUNG - 1, -1):
        good, bad = map(
            int, histogram.loc[histogram.rung > index, ["good", "bad"]].sum()
        )
        risk_bound = binomial_upper_bound(good, n_good, alpha)
        if risk_bound > max_risk:
            break
        if bad - good > best_gain:
            selected = [
                (histogram.stratum.iloc[0], index, n_good, good, bad, risk_bound)
            ]
            best_gain = bad - good
    return pd.DataFrame(selected)


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_lines, n_dup_lines = _line_counts(texts)
    signals = {
        "n_words": words.lengths(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeat_word_counts(words),
        "n_lines": n_lines,
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
    }
    return make_struct_array(
        **{name: signals[name].astype(np.int64) for name in SIGNALS}
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_nonblank = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    distinct_lines, line_ids = factorize(lines.flatten().filter(is_nonblank))
    rows = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    is_duplicate = pd.Index(rows * len(distinct_lines) + line_ids).duplicated()
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_duplicate], minlength=len(texts)
    )


def _repeat_word_counts(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    ngram_ids = words.rows[starts]
    for offset in range(3):
        # Factorize after each word to keep the keys collision-free and within 64 bits.
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)
