"""Tests for the generic operators against brute-force results on adversarial inputs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from casalens.operators import medians
from casalens.operators.dedup import first_per_key, get_duplicate_rows
from casalens.operators.joins import lookup_join
from casalens.operators.ordering import running_total
from casalens.operators.quantiles import bottom_n_condition, quantiles, values_at_ranks

RANDOM = np.random.default_rng(1)

DISTRIBUTIONS = {
    "spread": RANDOM.lognormal(15, 1, 701),
    "signed": RANDOM.normal(0, 100, 400),
    "a third equal": np.r_[np.full(200, 5.0), RANDOM.uniform(0, 10, 400)],
    "nearly equal": 3e6 + RANDOM.permutation(500) * 1e-8,
    "tight core": np.r_[
        1000 + RANDOM.permutation(300) * 1e-11, RANDOM.uniform(995, 1005, 40)
    ],
    "two far halves": np.r_[
        RANDOM.uniform(1, 1.001, 50), RANDOM.uniform(1e9, 1.001e9, 50)
    ],
    "constant": np.full(30, 0.1),
    "single": np.array([7.0]),
}


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_match_numpy(spark, shape):
    probabilities = [0, 0.01, 0.5, 0.99, 1]
    actual = quantiles(
        table(spark, x=[*DISTRIBUTIONS[shape], None]), "x", probabilities
    )
    assert actual == pytest.approx(
        np.quantile(DISTRIBUTIONS[shape], probabilities), rel=1e-13
    )


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    values = np.r_[np.arange(8.0), np.full(693, 1e15)]
    assert quantiles(table(spark, x=values), "x", [0.01]) == [7.0]


def test_ranks_of_integers_beyond_double_precision(spark):
    values = [2**62 + offset for offset in range(50)] + [-(2**62), 0]
    actual = values_at_ranks(
        table(spark, x=values), "x", lambda count: [0, 1, 9, count - 1]
    )
    assert actual == [sorted(values)[rank] for rank in (0, 1, 9, -1)]


@pytest.mark.parametrize("size", [0, 1, 7, 10, 30, 99])
def test_bottom_n_keeps_exact_row_count_with_ties(spark, size):
    df = table(spark, first=[i % 3 for i in range(30)], second=list(range(30)))
    bottom_df = df.where(bottom_n_condition(df, ["first", "second"], lambda _: size))
    assert sorted(bottom_df.collect()) == sorted(df.collect())[:size]


@pytest.fixture(scope="module")
def shaped_groups(spark):
    pairs = [
        (name, value)
        for name, values in DISTRIBUTIONS.items()
        for value in [*values, None]
    ]
    keys, values = zip(
        *pairs, *((None, float(i)) for i in range(40)), ("only nulls", None)
    )
    return table(spark, key=keys, x=values)


@pytest.mark.parametrize("limit", [8, 10_000])
def test_medians_match_numpy_regardless_of_per_group_limit(
    spark, shaped_groups, monkeypatch, limit
):
    monkeypatch.setattr(medians, "VALUES_PER_GROUP", limit)
    rows = medians.summarize_with_medians(
        shaped_groups,
        ["key"],
        {"middle": "x"},
        size="count(x)",
        held="count(DISTINCT _middle)",
    ).collect()
    expected = {
        name: (len(values), np.median(values)) for name, values in DISTRIBUTIONS.items()
    }
    assert {row.key: (row.size, row.middle) for row in rows} == expected | {
        None: (40, 19.5),
        "only nulls": (0, None),
    }
    assert max(row.held for row in rows) <= limit


def test_first_per_key_prunes_hot_key_before_shuffle(spark):
    deduped_df = first_per_key(
        spark.range(1000).selectExpr("id", "IF(id < 900, NULL, id % 2) AS key"),
        ["key"],
        "id DESC",
    )
    plan = get_executed_plan(deduped_df)
    assert plan.index("Exchange") < plan.index("Partial")
    assert sorted(row.id for row in deduped_df.collect()) == [899, 998, 999]


def test_duplicates_reference_the_retained_row(spark):
    df = table(spark, key=["a", "a", None, None, "b", "a"], at=[5, 2, 9, 8, 1, 7])
    assert {
        row.at: row.kept_at for row in get_duplicate_rows(df, ["key"], "at").collect()
    } == {5: 2, 7: 2, 9: 8}


def test_large_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(4000).selectExpr("id", "IF(id < 3000, NULL, id % 10) AS key")
    joined_df = lookup_join(
        facts_df,
        table(spark, key=[None, 1], label=["hot", "one"]),
        ["key"],
        "id",
        how="left",
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert rows.label.value_counts(dropna=False).to_dict() == {
        "hot": 3000,
        None: 900,
        "one": 100,
    }
    assert rows.task.value_counts().max() < len(rows) / 4


def test_running_total_continues_across_range_partitions(spark, as_if_large):
    rows = pd.DataFrame(
        {"key": ["hot"] * 600 + ["a", "z", None] * 20, "at": RANDOM.permutation(660)}
    )
    rows["amount"] = RANDOM.integers(-2, 5, len(rows))
    actual = (
        running_total(table(spark, **rows), ["key"], ["at"], "amount", "total")
        .toPandas()
        .sort_values("at")
    )
    assert actual[actual.key == "hot"].slab.nunique() > 4
    assert (
        actual.total.tolist()
        == rows.sort_values("at").groupby("key", dropna=False).amount.cumsum().tolist()
    )


def test_bottom_n_evaluates_sort_key_once_per_row(spark):
    call_count = spark.sparkContext.accumulator(0)

    def compute_sort_key(value: int) -> int:
        call_count.add(1)
        return 10**9 + value

    spark.udf.register("costly", compute_sort_key, "bigint")
    condition = bottom_n_condition(
        spark.range(1000), ["costly(id)"], lambda count: count // 5
    )
    assert call_count.value == 1000
    assert sorted(
        row.id for row in spark.range(1000).where(condition).collect()
    ) == list(range(200))
