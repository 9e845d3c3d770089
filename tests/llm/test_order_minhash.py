"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casalens.llm import jobs
from casalens.llm.order_minhash import (
    POSITION_BITS,
    OrderMinHash,
    fingerprint_documents,
)
from tests.llm.texts import (
    documents,
    replace_words,
    has_native_plan,
    make_edge_case_rows,
    make_prose,
    words_of,
)


def spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state


def reference_fingerprint(text: str | None, scheme: OrderMinHash) -> str:
    words = words_of(text)
    occurrences = Counter()
    indexed_hashes = []
    for position in range(max(len(words) - scheme.k, 0) + 1):
        kmer = spark_hash(
            bytes(4), *map(str.encode, words[position : position + scheme.k])
        ) & -(2**POSITION_BITS)
        rehashed = spark_hash(
            kmer.to_bytes(8, "little"), occurrences[kmer].to_bytes(4, "little")
        ) & -(2**POSITION_BITS)
        indexed_hashes.append((position, rehashed if occurrences[kmer] else kmer))
        occurrences[kmer] += 1
    hex_parts = []
    for coordinate in range(scheme.coordinates):
        origin = (2 * coordinate + 1) * 2**63 // scheme.coordinates - 2**63
        min_hashes = (
            sorted(indexed_hashes, key=lambda item: (item[1] - origin) % 2**64)
            * scheme.tuple_size
        )[: scheme.tuple_size]
        hex_parts.append(
            f"{spark_hash(*(kmer.to_bytes(8, 'little') for _, kmer in sorted(min_hashes))) >> 32:08x}"
        )
    return "".join(hex_parts)


def likeness(
    spark, scheme: OrderMinHash, text: str, candidates: list[str]
) -> list[float]:
    pairs = spark.createDataFrame(pd.DataFrame({"one": text, "other": candidates}))
    similarity = scheme.likeness(
        scheme.fingerprint(F.col("one")), scheme.fingerprint(F.col("other"))
    )
    return [row[0] for row in pairs.select(similarity).collect()]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, coordinates=7)]
)
def test_edge_case_fingerprints_match_reference(spark, scheme):
    result = fingerprint_documents(
        documents(spark, make_edge_case_rows()), scheme
    ).collect()
    assert [row.fingerprint for row in result] == [
        reference_fingerprint(row[1], scheme) for row in make_edge_case_rows()
    ]
    assert fingerprint_documents(documents(spark, []), scheme).isEmpty()


def test_similarity_decreases_with_edit_count(spark):
    text = make_prose(0, 400)
    scores = likeness(
        spark,
        OrderMinHash(coordinates=256),
        text,
        [replace_words(text, n, 0) for n in (0, 10, 40, 120, 400)],
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_detects_reordering_and_repetition_unlike_plain_minhash(spark):
    words = [f"w{i}" for i in range(500)]
    variants = [
        " ".join(order)
        for order in (random.Random(0).sample(words, 500), words[::-1], words * 2)
    ]
    unordered, ordered = (
        likeness(spark, OrderMinHash(1, size, 512), " ".join(words), variants)
        for size in (1, 2)
    )
    assert unordered == pytest.approx(
        [1, 1, 0.5], abs=0.1
    ) and ordered == pytest.approx([0.5, 0, 0.25], abs=0.1)


def test_character_kmers_handle_text_without_spaces(spark):
    text = make_prose(0, 200).replace(" ", "")
    [similarity] = likeness(
        spark,
        OrderMinHash(k=6, by_characters=True),
        text,
        [f"{text[:300]}漢{text[300:]}"],
    )
    assert 0.8 < similarity


def test_sample_fingerprints_distinguish_texts_without_python_udfs(spark, small_sample):
    result = jobs.document_fingerprints(spark, small_sample)
    joined = result.toPandas().merge(
        pd.read_parquet(f"{small_sample}/documents.parquet")
    )
    assert joined.groupby("text").fingerprint.nunique().eq(1).all() and has_native_plan(
        result
    )
    assert joined.fingerprint.nunique() > 0.97 * joined.text.nunique()
