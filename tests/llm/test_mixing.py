"""Tests for source mixing against reference implementations of block apportionment and target redistribution."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from casalens.llm import jobs
from casalens.llm.mixing import (
    MixConfig,
    apply_mix,
    plan_mix,
    shard_contents,
    allocate_shard_quotas,
)
from tests.llm.texts import (
    documents,
    has_native_plan,
    make_edge_case_rows,
    make_prose,
    words_of,
)


def redistribute_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def assert_valid_mixture(selection: pd.DataFrame) -> None:
    selection = selection.fillna({"source": "\U0010ffff"})
    sources = selection.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max", "source_size": "max"}
    )
    weights = {source: i % 3 + 1 for i, source in enumerate(sources.index)}
    assert sources.target.to_dict() == pytest.approx(
        redistribute_targets(sources["size"].to_dict(), weights)
    )
    assert sources["size"].equals(sources.source_size)
    assert (sources.taken - sources.target).abs().max() <= MixConfig.block_words
    assert selection.taken.between(0, 3 * selection["size"]).all()


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["big"] * 150 + ["mid"] * 30 + ["small"] * 9 + ["Tiny", None]
    return documents(
        spark,
        [
            (i, make_prose(i, 10 + i * 7 % 90), "en", source)
            for i, source in enumerate(sources)
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_quotas_match_sequential_highest_quotient_apportionment(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = np.append(rng.integers(1, 2000, 9), [500, 500, 500])
    targets = np.append(
        np.minimum(rng.exponential(1500, 9), 3 * sizes[:9]), [700, 700, 700]
    )
    config = MixConfig(block_words=10, blocks_per_shard=37)
    allocated = Counter()
    expected = Counter()
    for block in range(round(targets.sum() / 10)):
        eligible = [
            i
            for i in range(12)
            if allocated[i] < min(math.ceil(targets[i] / 10), 3 * sizes[i] // 10)
        ]
        selected = max(eligible, key=lambda i: targets[i] / (2 * allocated[i] + 1))
        allocated[selected] += 1
        expected[block // 37, selected] += 1
    df = spark.createDataFrame(
        pd.DataFrame({"source": range(12), "source_size": sizes, "target": targets})
    )
    assert (
        Counter(
            {
                (row.shard, row.source): row.blocks
                for row in allocate_shard_quotas(df, config).collect()
            }
        )
        == expected
    )


def test_mixes_sample_without_python_udfs(spark, sample):
    result = jobs.source_mix(spark, sample)
    assert_valid_mixture(result.toPandas())
    assert has_native_plan(result)


def test_mix_caps_small_sources_and_is_deterministic(skewed, as_if_large):
    def get_selection(docs, seed: int = 0) -> pd.DataFrame:
        return (
            plan_mix(docs, jobs.tiered_weights(docs), MixConfig(seed=seed))
            .selection.orderBy("doc_id")
            .toPandas()
        )

    result = get_selection(skewed)
    assert_valid_mixture(result)
    assert result.target.eq(3 * result.source_size).any() and result.equals(
        get_selection(skewed.repartition(5))
    )
    assert not result.taken.equals(get_selection(skewed, seed=1).taken)


def test_shards_are_full_and_match_selection(skewed):
    mix = plan_mix(
        skewed,
        jobs.tiered_weights(skewed),
        MixConfig(block_words=8, blocks_per_shard=50),
    )
    contents = shard_contents(mix).toPandas()
    selection = mix.selection.toPandas().set_index("doc_id")
    assert set(contents.groupby("shard").n_words.sum()[:-1]) == {400}
    assert (
        contents.groupby("doc_id").n_words.sum().to_dict()
        == selection.taken[selection.taken > 0].to_dict()
    )
    ordered = contents.sort_values("first_word")
    assert (
        ordered.groupby(["doc_id", "epoch"])
        .n_words.cumsum()
        .equals(ordered.first_word + ordered.n_words)
    )
    copies = Counter(row.doc_id for row in apply_mix(skewed, mix).collect())
    assert copies == Counter(
        (selection.taken / selection["size"] + 0.5).astype(int).to_dict()
    )


def test_excludes_sources_without_valid_weight(spark, skewed):
    weights = spark.sql(
        "VALUES ('big', 1D), ('mid', 0), ('small', NULL), ('gone', 5) AS t(source, weight)"
    )
    result = plan_mix(skewed, weights, MixConfig(budget_share=0.5)).selection.toPandas()
    assert (
        set(result.source[result.taken > 0]) == {"big"}
        and abs(result.taken.sum() - result["size"].sum() / 2) <= 8
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None, "en", "s")], []],
    ids=["odd", "wordless", "empty"],
)
def test_handles_edge_case_rows(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, jobs.tiered_weights(docs))
    selection = mix.selection.toPandas()
    mixed = apply_mix(docs, mix)
    assert sorted(selection["size"]) == sorted(len(words_of(row[1])) for row in rows)
    assert mixed.dtypes == docs.dtypes
    assert {row[:4] for row in mixed.collect()} <= {
        row for row in rows if words_of(row[1])
    }
    if rows:
        assert_valid_mixture(selection)
