"""Document quality classification with NB-SVM (Wang and Manning, "Baselines and Bigrams", 2012).

Features are binary indicators for hashed n-grams of words and word shapes (case, punctuation and whether the
word repeats the previous one). Each indicator is scaled by its log-count ratio between good and bad documents.
The vector is then L2-normalized, so that texts of different lengths are comparable, and scored by a linear
hinge-loss model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import (
    hash_strings,
    release_memory,
    run_starts,
    mix64,
    sliced_udf,
    slice_by_size,
    sorted_distinct,
    split_words,
    sum_by,
)
from casalens.llm.svm import (
    SampleLimits,
    fit_linear_svm,
    margins_to_scores,
    collect_training_sample,
)
from casalens.operators.joins import lookup_join
from casalens.sources.scratch import materialize


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes word and shape n-grams, up to the given orders, into 2 ** `bits` features."""

    word_order: int = 2
    shape_order: int = 4
    bits: int = 18

    def indicators(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature id) pairs, sorted by text index."""
        words = split_words(texts)
        pattern_hashes = hash_strings(
            pc.replace_substring_regex(words.vocabulary, r"[\pL\pN]+", "a")
        )
        case = (
            np.asarray(pc.utf8_is_upper(words.vocabulary)) * 2
            + np.asarray(pc.utf8_is_lower(words.vocabulary)) * 4
        )
        is_run_start = run_starts(words.ids) | run_starts(words.rows)
        shapes = mix64(pattern_hashes + case.view(np.uint64))[words.ids] + is_run_start
        pairs = []
        for hashes, order in (
            (hash_strings(words.vocabulary)[words.ids], self.word_order),
            (shapes, self.shape_order),
        ):
            ngrams = np.zeros_like(hashes)
            for offset in range(order):
                last_hashes = hashes[offset:]
                ngrams = mix64(ngrams[: len(last_hashes)] ^ last_hashes)
                rows = words.rows[: len(last_hashes)]
                packed = rows << self.bits | (ngrams >> 64 - self.bits).view(np.int64)
                pairs.append(packed[rows == words.rows[offset:]])
        packed = sorted_distinct(np.concatenate(pairs))
        return packed >> self.bits, packed & 2**self.bits - 1

    def scaled(
        self, texts: pa.Array, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `indicators` pairs and their values: the feature `ratios`, L2-normalized per text."""
        rows, feature_ids = self.indicators(texts)
        values = ratios[feature_ids]
        norms = np.sqrt(sum_by(rows, values**2, len(texts)))
        return rows, feature_ids, values / np.where(norms > 0, norms, 1)[rows]


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. `smoothing` is added to every count, and `cost` weights the hinge loss."""

    features: NgramFeatures = NgramFeatures()
    smoothing: float = 1.0
    cost: float = 1.0
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over n-gram indicators scaled by their log-count ratios."""

    features: NgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_ids, values = self.features.scaled(texts, self.ratios)
        return margins_to_scores(
            sum_by(rows, values * self.weights[feature_ids], len(texts))
            + self.intercept
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the `docs` that have a `label` (1 = good) in `labels`, which must have one row per `doc_id`.

    Feature counts for the ratios are aggregated in Spark over all labelled rows. The SVM is fitted on a sample
    limited by `training.sample`. If either class is missing, returns a constant model that scores every text 0.5.
    """
    stored_labels = materialize(labels.select("doc_id", "label"))
    sample_texts, sample_labels = collect_training_sample(
        docs, stored_labels, training.sample
    )
    if len(set(sample_labels)) < 2:
        zeros = np.zeros(2**training.features.bits)
        return QualityModel(training.features, zeros, zeros, 0.0)
    labelled = lookup_join(
        docs.select("doc_id", "text"), stored_labels, ["doc_id"], "text"
    )
    model = fit_quality(
        sample_texts,
        sample_labels,
        count_features(labelled, training.features),
        training,
    )
    release_memory()
    return model


def quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Score `text` from 0 to 1 without truncating it. Higher scores mean the text is more likely to be good.

    The score depends only on the text, so duplicate rows get the same score and other columns have no effect.
    Null and empty texts have no features and are scored from the intercept alone. Empty input produces empty output.
    """
    return sliced_udf(lambda texts: pa.array(model.scores(texts)), "double")(text)


def count_features(labelled: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count the rows whose `text` contains each feature, for `label` 0 and 1. Pre-aggregates within each partition."""
    n_features = 2**features.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features, np.int64)
        for batch in batches:
            for part in slice_by_size(batch["text"]):
                rows, ids = features.indicators(batch["text"][part])
                counts += np.bincount(
                    batch["label"][part].to_numpy()[rows] * n_features + ids,
                    minlength=2 * n_features,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts = labelled.select("text", "label").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return sum_by(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), 2 * n_features
    ).reshape(2, n_features)


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad documents.

    Smoothing is split between the classes in proportion to their size, so unseen features get a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freq, good_freq = counts / totals + smoothing / totals.mean()
    return np.log(good_freq / bad_freq)


def fit_quality(
    texts: pa.Array,
    labels: np.ndarray,
    counts: np.ndarray,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the model on in-memory labelled texts, using `counts` from `count_features`."""
    ratios = log_count_ratios(counts, training.smoothing)
    examples = []
    for part in slice_by_size(texts):
        rows, feature_ids, values = training.features.scaled(texts[part], ratios)
        offsets = np.searchsorted(rows, np.arange(1, part.stop - part.start))
        examples += zip(
            np.split(feature_ids.astype(np.int32), offsets),
            np.split(values.astype(np.float32), offsets),
        )
    return QualityModel(
        training.features,
        ratios,
        *fit_linear_svm(examples, labels, len(ratios), training.cost)
    )
