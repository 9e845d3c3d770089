"""Test the toxicity and quality classifiers: components against brute force, full models by held-out accuracy.

The toxic and low-quality texts below are synthetic test data.
"""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from casalens.llm import jobs
from casalens.llm.quality_classifier import (
    NgramFeatures,
    count_features,
    log_count_ratios,
    quality,
    train_quality,
)
from casalens.llm.sentences import split_sentences
from casalens.llm.string_kernel import Landmarks, SubsequenceKernel
from casalens.llm.svm import SampleLimits, fit_linear_svm, collect_training_sample
from casalens.llm.toxicity import _fit_words, fit_toxicity, toxicity, train_toxicity
from tests.llm.texts import documents, labels, make_edge_case_rows, make_prose

INSULTS = ["blockhead", "nitwit", "scoundrel", "wretched"]
WORDS = ["nitwit", "nitxwit", "niitwiit", "banana", "año", "ab", "a", ""]


def kernel_by_enumeration(left: str, right: str, kernel: SubsequenceKernel) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            if (gaps := indices[-1] - indices[0] + 1 - kernel.order) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    right_features = extract_features(right)
    return sum(
        value * right_features[key] for key, value in extract_features(left).items()
    )


def fit_toxicity_model():
    clean_texts = [make_prose(i, 10).replace(".", "") for i in range(400)]
    toxic_texts = [
        f"{make_prose(i, 4)} {INSULTS[i % 4]} {make_prose(-i, 4)}".replace(".", "")
        for i in range(400, 560)
    ]
    return fit_toxicity(
        pa.array(clean_texts + toxic_texts),
        np.repeat([0, 1], [len(clean_texts), len(toxic_texts)]),
    )


@pytest.fixture(scope="module")
def insult_model():
    return fit_toxicity_model()


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 7, 0.5), SubsequenceKernel(3, 0)],
)
def test_kernel_and_approximation_match_brute_force_on_landmarks(kernel):
    expected = np.array(
        [
            [kernel_by_enumeration(left, right, kernel) for right in WORDS]
            for left in WORDS
        ]
    )
    landmarks = Landmarks(kernel, pa.array(WORDS))
    similarities = landmarks.similarities(pa.array(WORDS * 100))
    assert np.allclose(similarities, np.tile(expected, (100, 1)))
    features = similarities @ landmarks.whitening
    assert np.allclose(features[:8] @ features[:8].T, expected)
    weights = np.arange(features.shape[1])
    assert np.allclose(
        landmarks.project(pa.array(WORDS * 100), weights), features @ weights
    )


def test_dual_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 2))
    classes = (points @ [2, -1] + rng.normal(0.5, 1, 200) > 0).astype(int)

    def compute_objective(solutions: np.ndarray) -> np.ndarray:
        margins = (solutions[:, :2] @ points.T + solutions[:, 2:]) * (2 * classes - 1)
        return np.square(solutions).sum(axis=1) / 2 + 0.1 * np.maximum(
            1 - margins, 0
        ).sum(axis=1)

    solution = np.append(
        *fit_linear_svm(
            [(slice(None), point) for point in points], classes, 2, cost=0.1
        )
    )[None]
    assert (
        compute_objective(solution)[0]
        < 1.002 * compute_objective(solution + rng.normal(0, 0.1, (5000, 3))).min()
    )


def test_split_sentences_normalizes_words():
    sentences = split_sentences(
        pa.array(["You N.i.t.w.i.t, you!\nA n i t w i t", None, "t w i t here. a b"])
    )
    sentence_words = np.split(
        np.asarray(sentences.vocabulary)[sentences.words], sentences.starts[1:]
    )
    assert list(map(" ".join, sentence_words)) == [
        "you nitwit you",
        "anitwit",
        "twit here",
        "a b",
    ]
    assert sentences.texts.tolist() == [0, 0, 2, 2]


@pytest.mark.parametrize(
    "insult",
    ["NITWIT", "n i t w i t", "n-i-t-w-i-t", "blockxhead", "scounndrel", "wret3ched"],
)
def test_detects_obfuscated_insults_at_end_of_long_text(insult_model, insult):
    clean_score, toxic_score = insult_model.scores(
        pa.array([make_prose(9, 5000), f"{make_prose(9, 5000)} {insult} bake"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_elongated_insults_score_the_same_as_plain_insults(insult_model):
    elongated_score, plain_score = insult_model.scores(
        pa.array(["you niiiiitwittt", "you nitwit"])
    )
    assert elongated_score == plain_score > 0.7


def test_detects_single_insult_with_letter_inserted_at_any_position(insult_model):
    variants = [
        word[:i] + letter + word[i:]
        for word in INSULTS
        for i in range(1, len(word))
        for letter in "aqx"
    ]
    scores = insult_model.scores(
        pa.array([f"{make_prose(9, 100)} {word} bake" for word in variants])
    )
    assert (scores > 0.7).mean() > 0.9


def test_discards_refit_with_inflated_intercept(monkeypatch):
    shifts = iter([0, 0, 50])

    def fit_with_shifted_intercept(*args):
        weights, intercept = _fit_words(*args)
        return weights, intercept + next(shifts)

    monkeypatch.setattr("casalens.llm.toxicity._fit_words", fit_with_shifted_intercept)
    clean_score, toxic_score = fit_toxicity_model().scores(
        pa.array([make_prose(9, 100), "you nitwit"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


@pytest.mark.parametrize("shift", [2, 3])
def test_false_positive_words_are_not_flagged_or_learned_as_toxic(monkeypatch, shift):
    toxic_training_words = set()

    def fit_with_shifted_intercept(landmarks, clean, toxic, training):
        toxic_training_words.update(toxic.to_pylist())
        weights, intercept = _fit_words(landmarks, clean, toxic, training)
        return weights, intercept + shift

    monkeypatch.setattr("casalens.llm.toxicity._fit_words", fit_with_shifted_intercept)
    model = fit_toxicity_model()
    held_out_texts = [make_prose(i, 10).replace(".", "") for i in range(1000, 1400)]
    assert (model.scores(pa.array(held_out_texts)) < 0.7).mean() > 0.98
    assert (
        model.scores(pa.array([f"{text} nitwit" for text in held_out_texts])).min()
        > 0.7
    )
    assert toxic_training_words == set(INSULTS)


def test_feature_counts_and_log_count_ratios_match_definition(spark):
    features = NgramFeatures(word_order=2, shape_order=0)
    labelled_df = spark.sql(
        "SELECT * FROM VALUES ('a b a b', 1), ('a', 1), ('b c', 0), (NULL, 0) AS t(text, label)"
    )
    counts = count_features(labelled_df, features)
    # Document frequencies as [negative, positive] for: "a b" and "b a"; "a"; "c" and "b c"; "b".
    assert sorted(counts.T[counts.any(axis=0)].tolist()) == [
        [0, 1],
        [0, 1],
        [0, 2],
        [1, 0],
        [1, 0],
        [1, 1],
    ]
    assert log_count_ratios(
        np.array([[3, 1, 0], [0, 4, 0]]), 1
    ).tolist() == pytest.approx(np.log([1 / 4, 5 / 2, 1]))


def test_training_sample_is_bounded_untruncated_and_deterministic(spark):
    docs = documents(
        spark, [(i, make_prose(i % 150, 20 + i % 2 * 200)) for i in range(200)]
    )
    labels_df = labels(spark, {i: i % 2 for i in range(300)})
    limits = SampleLimits(rows=30, characters=10_000)
    texts, classes = collect_training_sample(docs, labels_df, limits)
    sizes = pd.Series(texts.to_pylist()).str.len().groupby(classes).agg(["size", "sum"])
    assert 20 < sizes["size"][0] <= 30 and 8500 < sizes["sum"][1] <= 10_000
    assert {len(text.split()) for text in texts.to_pylist()} == {20, 220} and len(
        texts.unique()
    ) == len(texts)
    assert collect_training_sample(docs.repartition(7), labels_df, limits)[0] == texts


@pytest.mark.parametrize(
    ("job", "column", "fold", "folds", "cutoff"),
    [
        (jobs.toxicity_scores, "toxic", 1, 3, 0.7),
        (jobs.quality_scores, "quality", 0, 5, 0.3),
    ],
)
def test_held_out_predictions_are_accurate_without_leakage(
    spark, sample, tmp_path, job, column, fold, folds, cutoff
):
    scores_pdf = job(spark, sample).toPandas()
    labels_pdf = pd.read_parquet(f"{sample}/labels.parquet")
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and scores_pdf.predicted.eq(scores_pdf.score >= cutoff).all()
    )
    positive_rates = (
        scores_pdf[scores_pdf.held_out]
        .merge(labels_pdf)
        .groupby(column)
        .predicted.mean()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.75

    labels_pdf.loc[
        labels_pdf.doc_id.isin(scores_pdf.doc_id[scores_pdf.held_out]), column
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    modified_docs_pdf = pd.read_parquet(f"{sample}/documents.parquet").assign(
        lang="x", source="y"
    )
    modified_docs_pdf.to_parquet(tmp_path / "documents.parquet")
    assert job(spark, str(tmp_path)).toPandas().equals(scores_pdf)


@pytest.mark.parametrize(
    ("train", "score"), [(train_toxicity, toxicity), (train_quality, quality)]
)
def test_training_and_scoring_handle_edge_case_rows(spark, train, score):
    docs = documents(spark, make_edge_case_rows())
    model = train(docs, labels(spark, {i: i % 2 for i in range(21)}))
    scores_pdf = docs.select("text", score(model).alias("value")).toPandas()
    assert (
        len(scores_pdf) == len(make_edge_case_rows())
        and scores_pdf.value.between(0, 1).all()
    )
    assert (
        scores_pdf.groupby(scores_pdf.text.fillna("").str.strip())
        .value.nunique()
        .eq(1)
        .all()
    )
    assert documents(spark, []).select(score(model)).isEmpty()


@pytest.mark.parametrize(
    ("train", "score"), [(train_toxicity, toxicity), (train_quality, quality)]
)
@pytest.mark.parametrize("rows", [[], [(1, "one class only")]])
def test_model_without_both_classes_returns_neutral_score(spark, train, score, rows):
    model = train(documents(spark, rows), labels(spark, {1: 1}))
    assert documents(spark, make_edge_case_rows()).select(
        score(model)
    ).distinct().collect() == [(0.5,)]


@pytest.mark.parametrize("texts", [["", ""], ["", "nitwit"], ["fine", ""], ["a", "?"]])
def test_scores_are_finite_when_training_texts_lack_usable_words(texts):
    assert np.isfinite(
        fit_toxicity(pa.array(texts), np.array([0, 1])).scores(
            pa.array(["nitwit", None])
        )
    ).all()
