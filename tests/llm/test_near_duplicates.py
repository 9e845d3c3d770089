"""Tests for MinHash collision probabilities and for near-duplicate clusters against a brute-force reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from casalens.llm import jobs, overlap
from casalens.llm.components import connected_components, local_components
from casalens.llm.dart_minhash import WeightedSets, shingle_counts, signatures
from casalens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_rows,
    make_prose,
    words_of,
)


def shingles(text: str | None) -> Counter:
    words = [word.lower() for word in words_of(text)]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    sets, clusters = {doc_id: shingles(text) for doc_id, text in texts.items()}, {
        doc_id: {doc_id} for doc_id in texts
    }
    for left, right in combinations(texts, 2):
        if right not in clusters[left] and jaccard(sets[left], sets[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


def make_near_duplicate_texts() -> list[str]:
    """Build variants with 0-8 edits, near-duplicates of the most edited, a long edit chain and texts sharing a passage."""
    variants = [replace_words(make_prose(0, 150), i % 9, i) for i in range(150)]
    chain = [make_prose(1, 100)]
    for step in range(40):
        chain.append(replace_words(chain[-1], 2, 1000 + step))
    with_passage = [
        f"{make_prose(2, 70)} {make_prose(100 + i, 4 + i % 30)}" for i in range(80)
    ]
    outlier_variants = [
        replace_words(text, 1, 2000 + i) for i, text in enumerate(variants[8::9])
    ]
    return (
        variants
        + chain
        + with_passage
        + outlier_variants
        + [make_prose(3).upper(), make_prose(3), "a b " * 10, "a b " * 40]
    )


@pytest.mark.parametrize("scale", [1e-6, 1, 1e6])
@pytest.mark.parametrize("size", [3, 400])
def test_collision_rate_matches_weighted_jaccard_similarity(scale, size):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    sets = WeightedSets(
        np.repeat([0, 1], size),
        np.tile(np.arange(size, dtype=np.uint64), 2),
        weights.ravel(),
        2,
    )
    left, right = signatures(sets, 4096)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_batch():
    texts = pa.array(EDGE_CASE_TEXTS + [make_prose(i) for i in range(70)])
    batched = signatures(shingle_counts(texts, 5), 64)
    individual = [
        signatures(shingle_counts(texts[i : i + 1], 5), 64)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(batched, individual) and batched.all()


@pytest.mark.parametrize("advantage", [0, 50, 10**9])
def test_dense_and_sparse_similarities_are_exact(monkeypatch, advantage):
    for name, value in {
        "DENSE_ADVANTAGE": advantage,
        "DENSE_COLUMNS": 50,
        "SPARSE_PAIRS": 999,
    }.items():
        monkeypatch.setattr(overlap, name, value)
    left = make_near_duplicate_texts()[-120::3]
    right = make_near_duplicate_texts()[-118::3]
    expected = np.array(
        [[jaccard(a, b) for b in map(shingles, right)] for a in map(shingles, left)]
    )
    shingle_sets = [shingle_counts(pa.array(texts), 5) for texts in (left, right)]
    assert np.array_equal(overlap.block_similarity(*shingle_sets), expected)
    assert np.array_equal(overlap.paired_similarity(*shingle_sets), expected.diagonal())


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((90, leaf) for leaf in range(60, 100)),
        (100, 100),
    ]
    result = connected_components(
        spark.createDataFrame(pd.DataFrame(edges, columns=["node", "other"]))
    )
    assert sorted(result.collect()) == [(node, 0) for node in range(1, 60)] + [
        (node, 60) for node in range(61, 100)
    ]
    assert local_components(*np.array(edges).T, 101).tolist() == [0] * 60 + [
        60
    ] * 40 + [100]


def test_clusters_spanning_many_blocks_match_brute_force(spark):
    texts = dict(enumerate(make_near_duplicate_texts()))
    result = duplicate_classes(
        documents(spark, list(texts.items())), SimilarityConfig(block_texts=16)
    )
    assert sorted(result.collect()) == brute_force_clusters(texts)


def test_large_input_path_matches_brute_force_on_sample(
    spark, small_sample, as_if_large
):
    texts = (
        pd.read_parquet(f"{small_sample}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    assert sorted(
        jobs.near_duplicate_classes(spark, small_sample).collect()
    ) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_edge_case_rows_are_clustered(spark):
    words = [f"w{i}" for i in range(104)]
    rows = make_edge_case_rows() + [
        (30, " ".join(words)),
        (31, " ".join(words[:84])),
        (32, " ".join(words[21:])),
    ]
    result = Counter(map(tuple, duplicate_classes(documents(spark, rows)).collect()))
    duplicates = {
        (0, 0, 4): 1,
        (1, 0, 4): 1,
        (2, 0, 4): 1,
        (None, 0, 4): 1,
        (20, 20, 3): 3,
        (30, 30, 2): 1,
        (31, 30, 2): 1,
    }
    assert result == duplicates | {
        (i, i, 1): 1 for i in (3, 4, 5, 6, 7, 8, 20, 32, -(2**63))
    } | {(None, None, 1): 2}


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows + [(None, replace_words(make_prose(22), 1, 0))] * 2)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 20, 20, None, None, -(2**63)]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
