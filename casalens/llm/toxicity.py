"""Toxicity scoring with a sentence-level SVM and a string kernel that is robust to altered spellings.

The SVM uses the subsequence kernel, approximated with Nyström landmarks. A sentence's margin is the maximum of its
word margins, so harmless words neither mask an insult nor add up to one. Training alternates between finding the
highest-margin word (the witness) of every labelled sentence and refitting on those (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002). Toxic words are augmented with random letter insertions.

Labels may apply to single sentences or to whole documents. Every sentence of a clean text is clean, while a toxic
label is propagated to the sentences that the current model scores highest. A text's margin is the mean of its
maximum sentence margin and a linear pooling of its top-k sentence margins, which separates repeated insults from an
isolated false positive. One clearly toxic sentence is enough to flag a text, however clean the rest is.

Longer texts are more likely to contain a false positive, so the threshold for clearly toxic sentences is calibrated
against the highest-margin sentences of the clean texts, both in training and in scoring.
"""

from collections import Counter
from dataclasses import dataclass
from operator import itemgetter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from casalens.llm.batches import (
    expand_counts,
    release_memory,
    sliced_udf,
    sorted_distinct,
)
from casalens.llm.sentences import Sentences, split_sentences
from casalens.llm.string_kernel import Landmarks, SubsequenceKernel
from casalens.llm.svm import (
    SampleLimits,
    fit_linear_svm,
    margins_to_scores,
    collect_training_sample,
)

POOLED_SENTENCES = 3
CLEAN_MARGIN = -1.0
# Limit on how far pooling can lower a text's margin below its maximum sentence margin.
MAX_CLEAN_OFFSET = 0.8
# A sentence is clearly toxic only if its margin exceeds this quantile of the clean texts' maximum sentence margins.
CLEAN_QUANTILE = 0.99
EVIDENCE_HASH_BUCKETS = 2**21
# The kernel is evaluated once per distinct word in a slice, so large slices are more efficient.
SCORING_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Each of the `refits` reselects the toxic sentences and adds hard negatives.

    A refit sees only the clean words selected so far and can misclassify others, so the refit with the lowest hinge
    loss over all sampled texts is kept.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 2.0
    refits: int = 3
    misspellings: int = 24
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear word classifier on Nyström features, with linear pooling of each text's top sentence margins."""

    landmarks: Landmarks
    weights: np.ndarray
    intercept: float
    pooling: np.ndarray
    pooling_intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts)
        word_margins = (
            self.landmarks.project(sentences.vocabulary, self.weights) + self.intercept
        )
        return margins_to_scores(
            self.text_margins(
                _top_sentence_margins(sentences, word_margins, len(texts))
            )
        )

    def text_margins(self, top_margins: np.ndarray) -> np.ndarray:
        """Pool each row of top sentence margins into a single text margin."""
        pooled = (top_margins * self.pooling).sum(axis=1) + self.pooling_intercept
        return np.maximum(pooled, top_margins[:, 0] - MAX_CLEAN_OFFSET)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on a sample, bounded by `training.sample`, of the `docs` that have a `label` (1: toxic) in `labels`.

    If either class is missing, nothing can be learnt and the model scores every text 0.5.
    """
    model = fit_toxicity(
        *collect_training_sample(docs, labels, training.sample), training
    )
    release_memory()
    return model


def toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score the whole `text`, of any length, from 0 to 1. Higher scores mean it is more likely to be toxic.

    The score depends only on the text, so duplicate rows score the same and other columns have no effect, regardless
    of their names or nulls. Null and empty texts are scored as clean. Empty input produces empty output.
    """
    return sliced_udf(
        lambda texts: pa.array(model.scores(texts)), "double", SCORING_SLICE_BYTES
    )(text)


def fit_toxicity(
    texts: pa.Array,
    labels: np.ndarray,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the toxicity model on in-memory labelled texts."""
    if len(set(labels)) < 2:
        empty_landmarks = Landmarks(training.kernel, pa.array([], pa.string()))
        return ToxicityModel(
            empty_landmarks, np.zeros(0), 0.0, np.zeros(POOLED_SENTENCES), 0.0
        )
    sentences = split_sentences(texts)
    release_memory()
    doc_freqs = _document_frequencies(sentences, labels)
    word_margins = _initial_word_margins(sentences, doc_freqs, training.kernel)
    # Use the top-scoring words of toxic texts as landmarks, plus as many from clean texts to help separate the classes.
    top_words = np.argsort(-(word_margins**2) * np.log1p(doc_freqs), kind="stable")[
        :, : training.landmarks // 2
    ]
    landmarks = Landmarks(
        training.kernel, sentences.vocabulary.take(np.unique(top_words))
    )

    is_toxic = (labels == 1)[sentences.texts]
    hashes = sentences.hashes()
    clean_mask = np.zeros(len(is_toxic), bool)
    candidates = []
    for refit in range(training.refits):
        witnesses = sentences.highest_words(word_margins)
        margins = word_margins[witnesses]
        is_top_sentence = _rank_sentences(sentences.texts, margins) == 0
        clean_mask |= is_top_sentence & ~is_toxic
        # The initial margins are uncalibrated, so derive the threshold from the clean texts. Do the same after a
        # fit that flags most clean texts, or the next fit would learn its false positives as toxic examples.
        is_calibrated = (
            refit and np.median(np.append(margins[is_top_sentence & ~is_toxic], 0)) <= 0
        )
        threshold = 0 if is_calibrated else _clean_margin_quantile(margins[clean_mask])
        toxic_mask = is_toxic & (is_top_sentence | (margins > threshold))
        # Deduplicate toxic sentences: repetition across near-duplicate texts adds no evidence for an inferred label.
        class_words = (
            witnesses[clean_mask],
            witnesses[toxic_mask][np.unique(hashes[toxic_mask], return_index=True)[1]],
        )
        weights, intercept = _fit_words(
            landmarks, *map(sentences.vocabulary.take, class_words), training
        )
        word_margins = landmarks.project(sentences.vocabulary, weights) + intercept
        top_margins = _top_sentence_margins(sentences, word_margins, len(texts))
        if (
            excess := _clean_margin_quantile(top_margins[labels == 0, 0])
            - MAX_CLEAN_OFFSET
        ) > 0:
            intercept = intercept - excess
            top_margins = _top_sentence_margins(
                sentences, word_margins - excess, len(texts)
            )
        model = ToxicityModel(
            landmarks,
            weights,
            intercept,
            *_fit_pooling(top_margins, labels, training.cost),
        )
        loss = np.maximum(
            1 - np.where(labels == 1, 1, -1) * model.text_margins(top_margins), 0
        ).sum()
        candidates.append((loss, model))
    return min(candidates, key=itemgetter(0))[1]


def _clean_margin_quantile(margins: np.ndarray) -> float:
    """Return the `CLEAN_QUANTILE` quantile of the given clean margins, or 0 if there are none."""
    return float(np.quantile(np.append(margins, 0), CLEAN_QUANTILE))


def _fit_pooling(
    top_margins: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return weights and an intercept that average max pooling with an SVM fitted on the top sentence margins."""
    weights, intercept = fit_linear_svm(
        [(slice(None), row) for row in top_margins], labels, POOLED_SENTENCES, cost
    )
    return (np.eye(POOLED_SENTENCES)[0] + weights) / 2, intercept / 2


def _rank_sentences(text_ids: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return each sentence's zero-based rank within its text, by descending margin."""
    ranks = np.empty(len(text_ids), np.int64)
    ranks[np.lexsort((-margins, text_ids))] = expand_counts(np.bincount(text_ids))[1]
    return ranks


def _top_sentence_margins(
    sentences: Sentences, word_margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return one row per text with its highest sentence margins, padded with `CLEAN_MARGIN`."""
    margins = np.maximum.reduceat(word_margins[sentences.words], sentences.starts)
    ranks = _rank_sentences(sentences.texts, margins)
    top_indices = np.flatnonzero(ranks < POOLED_SENTENCES)
    top_margins = np.full((n_texts, POOLED_SENTENCES), CLEAN_MARGIN)
    top_margins[sentences.texts[top_indices], ranks[top_indices]] = margins[top_indices]
    return top_margins


def _document_frequencies(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Count the clean texts (row 0) and toxic texts (row 1) that contain each word."""
    vocab_size = len(sentences.vocabulary)
    text_label_keys = sentences.texts * 2 + labels[sentences.texts]
    pairs = sorted_distinct(
        text_label_keys.repeat(sentences.lengths()) * vocab_size + sentences.words
    )
    return np.bincount(
        pairs % max(2 * vocab_size, 1), minlength=2 * vocab_size
    ).reshape(2, vocab_size)


def _initial_word_margins(
    sentences: Sentences, doc_freqs: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Estimate each word's initial margin from how overrepresented its subsequences are in toxic texts.

    A word absent from all clean texts can also score highly as a whole word, even if its subsequences are common.
    """
    vocabulary = sentences.vocabulary
    class_ratio = (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + 1)

    def squared_log_ratio(
        clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        return (
            np.log(np.maximum(toxic_counts / ((clean_counts + 1) * class_ratio + 1), 1))
            ** 2
        )

    bucket_counts = np.zeros((2, EVIDENCE_HASH_BUCKETS))
    for rows, block in kernel.in_blocks(vocabulary):
        for class_buckets, counts in zip(
            bucket_counts, doc_freqs[:, rows].astype(float)
        ):
            np.add.at(
                class_buckets,
                block.keys & EVIDENCE_HASH_BUCKETS - 1,
                counts[block.words],
            )
    bucket_scores = squared_log_ratio(*bucket_counts)
    subseq_scores = np.zeros(len(vocabulary))
    for rows, block in kernel.in_blocks(vocabulary):
        np.add.at(
            subseq_scores[rows],
            block.words,
            block.values**2 * bucket_scores[block.keys & EVIDENCE_HASH_BUCKETS - 1],
        )

    # Duplicated text inflates document frequencies, so cap them at the number of distinct preceding words.
    prev_indices = np.flatnonzero((doc_freqs[0] == 0)[sentences.words[1:]])
    bigrams = sorted_distinct(
        sentences.words[prev_indices].astype(np.int64) << 32
        | sentences.words[prev_indices + 1]
    )
    context_counts = np.bincount(bigrams & 0xFFFFFFFF, minlength=len(vocabulary))
    return np.maximum(
        subseq_scores,
        squared_log_ratio(doc_freqs[0], np.minimum(doc_freqs[1], context_counts)),
    )


def _fit_words(
    landmarks: Landmarks,
    clean_words: pa.Array,
    toxic_words: pa.Array,
    training: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the SVM on the witness words of labelled sentences, weighting each word's loss by its sentence count."""
    rng = np.random.default_rng(0)

    def insert_random_letter(word: str) -> str:
        index = rng.integers(len(word) + 1)
        return (
            word[:index]
            + ascii_lowercase[rng.integers(len(ascii_lowercase))]
            + word[index:]
        )

    examples = [
        (word, 0, count) for word, count in Counter(clean_words.to_pylist()).items()
    ]
    for word, count in Counter(toxic_words.to_pylist()).items():
        examples.append((word, 1, count))
        for _ in range(min(count - 1, training.misspellings)):
            examples.append(
                (insert_random_letter(word), 1, count / training.misspellings)
            )
    words, labels, counts = zip(*examples) if examples else ((), (), ())
    features = [
        (slice(None), row) for row in landmarks.features(pa.array(words, pa.string()))
    ]
    return fit_linear_svm(
        features,
        np.array(labels),
        landmarks.whitening.shape[1],
        training.cost * np.array(counts),
    )
