"""Tests for subword sampling using exhaustive enumeration, lossless round trips and the SentencePiece decoder."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from casalens.llm import jobs
from casalens.llm.batches import mix64
from casalens.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode,
    load_vocabulary,
    sample_pieces,
)
from tests.llm.texts import documents, make_edge_case_rows, make_prose


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def segmentations(tokenizer, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    splits = (
        (tokenizer.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)
    )
    valid_splits = (
        (piece, suffix) for piece, suffix in splits if piece != tokenizer.unk_id()
    )
    return [
        (piece, *suffix_ids)
        for piece, suffix in valid_splits
        for suffix_ids in segmentations(tokenizer, suffix)
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [("unrelated", 0.2), ("año, más", 0.5), ("to  be", 0.0)]
)
def test_samples_follow_the_exact_distribution(vocabulary, tokenizer, text, alpha):
    candidates = segmentations(tokenizer, f" {text}".replace(" ", "▁"))
    n_samples = 40_000
    weights = np.array(
        [
            math.exp(alpha * vocabulary.log_probs[list(candidate)].sum())
            for candidate in candidates
        ]
    )
    sampled = sample_pieces(
        vocabulary,
        pa.array([text] * n_samples),
        mix64(np.arange(n_samples, dtype=np.uint64)),
        alpha,
    )
    counts = Counter(map(tuple, sampled.to_pylist()))
    assert set(counts) <= set(candidates) and len(counts) > 5
    for candidate, expected_count in zip(
        candidates, n_samples * weights / weights.sum()
    ):
        assert (
            abs(counts[candidate] - expected_count)
            < 4.5 * math.sqrt(expected_count) + 2
        )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nab") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_round_trips_through_sentencepiece_decoder(
    vocabulary, tokenizer, texts
):
    sampled = sample_pieces(
        vocabulary, pa.array(texts), np.zeros(len(texts), np.uint64), 0.3
    )
    assert [tokenizer.decode(ids) for ids in sampled.to_pylist()] == texts


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = documents(spark, make_edge_case_rows())
    decoded = decode(
        encode(docs, vocabulary).withColumnRenamed("text", "original"), vocabulary
    ).collect()
    assert Counter(row.text for row in decoded) == Counter(
        row[1] for row in make_edge_case_rows()
    )
    for row in decoded:
        assert row.text == row.original and row.lossless and row.score == "extra"
        assert row.n_pieces == (None if row.text is None else len(row.piece_ids))
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_pieces_depend_on_key_and_seed_but_not_on_partitions(spark, vocabulary):
    def get_piece_ids(docs, seed: int = 0) -> dict:
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in encode(docs, vocabulary, seed=seed).collect()
        }

    docs = documents(spark, [(i, make_prose(i % 2)) for i in range(12)])
    baseline = get_piece_ids(docs)
    assert (
        baseline == get_piece_ids(docs.repartition(5))
        and len({*baseline.values(), *get_piece_ids(docs, seed=1).values()}) == 24
    )


def test_special_and_invalid_ids_decode_without_error(spark, vocabulary, tokenizer):
    ids = [
        tokenizer.bos_id(),
        *tokenizer.encode("ok"),
        None,
        -1,
        10**6,
        tokenizer.piece_to_id("<0xFF>"),
    ]
    assert (
        decode(spark.createDataFrame([(ids,)], "piece_ids array<int>"), vocabulary)
        .first()
        .text
        == "ok�"
    )


def test_encodes_all_sample_documents(spark, sample, tokenizer):
    result = jobs.sampled_pieces(spark, sample).toArrow().to_pylist()
    texts = (
        pd.read_parquet(f"{sample}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    assert {
        row["doc_id"]: tokenizer.decode(row["piece_ids"]) for row in result
    } == texts
