"""Tests for quality signals against reference SQL, and for calibration against exact binomial sums and simulation."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from casalens.llm import jobs
from casalens.llm.corpus import get_consistent_labels
from casalens.llm.quality_rules import (
    RulePolicy,
    binomial_upper_bound,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_signals,
)
from casalens.statements import load_statement
from tests import expected
from tests.llm.texts import documents, labels, make_edge_case_rows, make_prose, table


def assert_signals(actual_df, input_table) -> None:
    with duckdb.connect() as connection:
        expected_table = (
            connection.register("documents", input_table)
            .sql(load_statement("quality_signals"))
            .to_arrow_table()
        )
    expected.assert_same_rows(
        actual_df.select(expected_table.column_names), expected_table
    )


def test_sample_signals_match_sql_and_good_documents_are_kept(spark, sample):
    verdicts = jobs.quality_verdicts(spark, sample)
    assert_signals(verdicts, pq.read_table(f"{sample}/documents.parquet"))
    labeled = verdicts.toPandas().merge(pd.read_parquet(f"{sample}/labels.parquet"))
    assert not labeled[labeled.base_failed].kept.any()
    pass_rate = (
        labeled[~labeled.base_failed & labeled.slack.notna()]
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.1


def test_only_base_rules_apply_to_edge_case_rows_without_labels(spark):
    verdicts = apply_quality_rules(
        documents(spark, make_edge_case_rows()), labels(spark, {})
    )
    assert_signals(verdicts, table(make_edge_case_rows()))
    assert verdicts.where("kept = base_failed OR slack IS NOT NULL").isEmpty()
    doc_signals = verdicts.where("doc_id = 6").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert doc_signals.first() == (16, 18, 6, 1, 15)


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, {1: 1})).isEmpty()


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 59), (1, 100), (7, 300), (600, 900)]
)
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    terms = (
        math.exp(
            math.log(math.comb(trials, count))
            + count * math.log(rate)
            + (trials - count) * math.log1p(-rate)
        )
        for count in range(failures + 1)
    )
    assert sum(terms) == pytest.approx(0.01)


def test_more_strata_require_more_labels(spark):
    # With 0 of 70 good documents rejected, the risk bound is 4.2% at significance level 0.05 but 5.1% at 0.025.
    rows = [(i, make_prose(i), None) for i in range(70)] + [
        (70, make_prose(70).replace(" ", "### "), None)
    ]
    holdout = labels(spark, dict.fromkeys(range(70), 1) | {70: 0, 71: 1})
    [rejected] = (
        apply_quality_rules(documents(spark, rows), holdout).where("NOT kept").collect()
    )
    assert (rejected.doc_id, rejected.broken_rules) == (70, ["symbols_per_word"])
    assert (
        apply_quality_rules(
            documents(spark, [*rows, (71, make_prose(71), "es")]), holdout
        )
        .where("NOT kept")
        .isEmpty()
    )


def test_true_risk_stays_within_the_limit_in_every_stratum(spark):
    rng = np.random.default_rng(3)
    n_strata = 30
    stratum_size = 1500
    stratum = np.repeat(np.arange(n_strata), stratum_size)
    is_good = np.arange(n_strata * stratum_size) % 2
    mean_symbols = 100.0 + 10 * stratum
    symbols = rng.exponential(mean_symbols * np.where(is_good, 1, 4)).astype(int)
    signals = pd.DataFrame(
        {
            "stratum": stratum.astype(str),
            "n_words": 10_000,
            "n_symbols": symbols,
            "label": is_good,
        }
    )
    labeled_df = spark.createDataFrame(signals.reset_index(names="doc_id"))
    empty_signals_df = compute_signals(documents(spark, []), "lang")
    signals_df = empty_signals_df.unionByName(
        labeled_df.drop("label"), allowMissingColumns=True
    ).fillna(0)
    cutoffs = calibrate_cutoffs(
        signals_df, labeled_df, RulePolicy(max_false_rejection=0.1)
    ).toPandas()
    true_risk = np.exp(
        -cutoffs.max_symbols_per_word
        * 10_000
        / (100 + 10 * cutoffs.stratum.astype(int))
    )
    assert (
        len(cutoffs) == n_strata
        and true_risk.between(0.03, 0.1).all()
        and cutoffs.risk_bound.le(0.1).all()
    )


def test_drops_conflicting_and_invalid_labels(spark):
    raw_labels = spark.sql(
        "SELECT * FROM VALUES (1, 1), (1, 1), (2, 0), (2, 1), (3, NULL), (3, 0), (NULL, 1), (4, 7)"
    )
    assert sorted(
        get_consistent_labels(raw_labels.toDF("doc_id", "toxic"), "toxic").collect()
    ) == [(1, 1), (3, 0)]
