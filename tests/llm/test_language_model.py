"""Test the language model: counts against reference SQL, gradients against finite differences, and held-out likelihood."""

import zlib
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casalens.llm import jobs
from casalens.llm.language_model import (
    LanguageTrainingConfig,
    score_language,
    tokenize,
    train_language_model,
)
from casalens.llm.log_bilinear import LogBilinear, NetworkConfig
from casalens.statements import load_statement
from tests import expected
from tests.llm.texts import documents, make_edge_case_rows, make_prose, table

SMALL_TRAINING_CONFIG = LanguageTrainingConfig(
    NetworkConfig(context=2, dimensions=8, batch=64), word_classes=12, ending_classes=6
)


def assert_counts(actual: pa.Table, docs: pa.Table) -> None:
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in docs["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.append_column("held_out", pa.array(held_out, pa.bool_()))
        )
        reference = connection.sql(load_statement("unigram_scores")).to_arrow_table()
    sort_keys = [("doc_id", "ascending"), ("base_score", "ascending")]
    expected.assert_same_rows(
        actual.select(reference.column_names).sort_by(sort_keys),
        reference.sort_by(sort_keys),
    )


def test_contrastive_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = LogBilinear(NetworkConfig(context=2, dimensions=3), np.full(5, 0.2))
    model.state[0] = rng.normal(0, 0.5, model.state.shape[1])
    contexts, targets, noise = (
        rng.integers(5, size=shape) for shape in ((6, 2), 6, (2, 4))
    )

    def compute_loss(perturbation: np.ndarray) -> float:
        perturbed = LogBilinear(
            model.network, model.unigram, model.state + perturbation
        )
        predicted = np.einsum(
            "nci,cij->nj", perturbed.inputs[contexts].astype(float), perturbed.positions
        )
        scores = predicted @ perturbed.outputs.T + perturbed.biases
        data_probs = np.exp(scores) / (np.exp(scores) + 4)
        return -sum(
            np.log(data_probs[i, targets[i]])
            + np.log(1 - data_probs[i, noise[i // 3]]).sum()
            for i in range(6)
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(model.state.shape[1])
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_counts_match_sql_and_network_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    actual = jobs.language_scores(spark, sample).toArrow()
    assert_counts(actual, pq.read_table(f"{sample}/documents.parquet"))
    held_out_totals = actual.to_pandas().query("held_out").sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.language_scores(spark, str(tmp_path)).toArrow()
    assert_counts(actual, table(rows))
    assert all(-np.inf < score < 0 for score in actual["score"].to_pylist())


def test_score_is_sum_of_normalized_log_probabilities_for_any_head_size(spark):
    train_df = documents(spark, [(i, make_prose(i, 40)) for i in range(30)])
    text = f"{make_prose(3, 9)} unseen"
    for head_words in (0, 20, 10_000):
        model = train_language_model(
            train_df, replace(SMALL_TRAINING_CONFIG, head_words=head_words)
        )
        scorer = model.scorer
        counts = dict(model.counts.collect())
        class_totals = np.bincount(
            scorer.classes.of(pa.array(counts)), np.array(list(counts.values())) + 0.1
        )
        class_totals[len(scorer.classes.words) :] += 0.1
        network = LogBilinear(
            SMALL_TRAINING_CONFIG.network,
            class_totals / class_totals.sum(),
            scorer.state,
        )
        expected_score = 0.0
        for token, context, target in zip(
            [*text.split(), ""], *scorer.classes.examples(tokenize(pa.array([text])), 2)
        ):
            probs = np.exp(
                network.log_probabilities(
                    np.tile(context, (len(class_totals), 1)),
                    np.arange(len(class_totals)),
                )
            )
            assert probs.sum() == pytest.approx(1, abs=1e-5)
            expected_score += np.log10(
                probs[target] * (counts.get(token, 0) + 0.1) / class_totals[target]
            )
        assert score_language(
            documents(spark, [(0, text)]), model
        ).first().score == pytest.approx(expected_score, abs=1e-4)


def test_model_learns_word_order(spark):
    model = train_language_model(
        documents(spark, [(i, "a b c d e " * (200 + i)) for i in range(30)]),
        SMALL_TRAINING_CONFIG,
    )
    forward, backward = sorted(
        score_language(
            documents(spark, [(0, "a b c d e"), (1, "e d c b a")]), model
        ).collect()
    )
    assert (
        forward.base_score == pytest.approx(backward.base_score)
        and forward.score > -3 > -8 > backward.score
    )


def test_untrained_model_has_only_eos_and_unknown_tokens(spark):
    [row] = score_language(
        documents(spark, [(0, "two words")]), train_language_model(documents(spark, []))
    ).collect()
    assert (row.n_known, row.base_score, row.perplexity) == pytest.approx((0, 0, 2))
