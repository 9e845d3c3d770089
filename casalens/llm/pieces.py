"""Reproducible, lossless sampling of SentencePiece segmentations.

A segmentation is sampled with probability proportional to the product of its piece probabilities raised to
`alpha` (Kudo, "Subword Regularization", 2018): a forward pass sums over all paths through the piece lattice,
and a backward pass samples one. Each random draw is a hash of the row key and the position in the text, so a row
gets the same pieces regardless of partitioning, batching or reruns.

Text is split into short, independent runs at byte pairs that occur in no piece, since no piece can span them.
The forward pass is computed once per distinct run in a batch, and the backward pass once per occurrence.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casalens.llm.batches import (
    GOLDEN_GAMMA,
    expand_counts,
    factorize,
    counts_to_offsets,
    mix64,
    sliced_udf,
    make_struct_array,
    uniform,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as UTF-8 bytes, with their log-probabilities and a lookup trie.

    The trie root is node 0; the transition from node n on byte b leads to 1 + the index of n * 256 + b in `trie_steps`.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    byte_pieces: np.ndarray
    joined_pairs: np.ndarray
    prefix: str


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Unigram scores are already log-probabilities. BPE scores are ranks, which are converted to probabilities using
    Zipf's law. The model's text normalization is skipped because it is not reversible.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    fallback_ids, normal_pieces = {}, {}
    for piece_id in range(len(model)):
        if model.is_byte(piece_id):
            fallback_ids[int(model.id_to_piece(piece_id)[1:-1], 16)] = piece_id
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            normal_pieces[piece_id] = (
                model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
            )
    if len(fallback_ids) < 256:
        raise ValueError(
            "Lossless encoding needs a model that was trained with byte fallback."
        )

    scores = np.array([model.get_score(piece_id) for piece_id in normal_pieces])
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())
    log_probs = np.full(len(model), -np.inf)
    log_probs[list(normal_pieces)] = scores

    surfaces = {
        piece_id: bytes([byte]) for byte, piece_id in fallback_ids.items()
    } | normal_pieces
    surface_to_id = {surface: piece_id for piece_id, surface in surfaces.items()}
    joined_pairs = np.zeros((256, 256), bool)
    for pair in {
        pair for surface in normal_pieces.values() for pair in pairwise(surface)
    }:
        joined_pairs[pair] = True
    return Vocabulary(
        pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(model))],
            pa.large_binary(),
        ),
        log_probs,
        *_build_trie(normal_pieces),
        byte_pieces=np.array([surface_to_id[bytes([byte])] for byte in range(256)]),
        joined_pairs=joined_pairs.ravel(),
        prefix=" " if model.normalize("a").startswith(SPACE_MARKER) else "",
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: Sequence[str] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `text`, adding sampled `piece_ids`, their count `n_pieces`, and the round-trip check `lossless`.

    Lower `alpha` gives more varied segmentations; change `seed` (e.g. per epoch) to resample. Null text yields null
    pieces, empty text yields an empty list, and long text is not truncated. Null keys are valid, and rows with the
    same key and text get the same pieces. Existing output columns are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must lie between 0 and 100.")

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        pieces = sample_pieces(
            vocabulary, texts, seeds.to_numpy().view(np.uint64), alpha
        )
        lossless = pc.equal(
            _decode_pieces(vocabulary, pieces), texts.cast(pa.large_binary())
        )
        return make_struct_array(ids=pieces, lossless=lossless.fill_null(True))

    sampled = sliced_udf(encode_batch, "ids array<int>, lossless boolean")(
        "text", F.xxhash64(F.lit(seed), *key)
    )
    ids = F.col("piece_ids.ids")
    lossless = F.col("piece_ids.lossless")
    output_columns = {
        "piece_ids": ids,
        "n_pieces": F.array_size(ids),
        "lossless": lossless,
    }
    return docs.withColumn("piece_ids", sampled).withColumns(output_columns)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids` into `text`, overwriting that column if it exists.

    Null lists decode to null. Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8,
    which `encode` never produces, decodes to the replacement character.
    """

    def decode_batch(pieces: pa.Array) -> pa.Array:
        raw_texts = _decode_pieces(vocabulary, pieces).to_pylist()
        return pa.array(
            [
                None if data is None else data.decode(errors="replace")
                for data in raw_texts
            ],
            pa.string(),
        )

    return encoded.withColumn("text", sliced_udf(decode_batch, "string")("piece_ids"))


def sample_pieces(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample a list of piece ids for each text, deterministically given the text and its unsigned 64-bit seed."""
    filled = texts.fill_null("")
    prefixed = pc.if_else(
        pc.equal(filled, ""),
        filled,
        pc.binary_replace_slice(filled, 0, 0, vocabulary.prefix),
    )
    data, text_offsets = _flat_bytes(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined_pairs[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(data)]
    distinct_runs, run_ids = factorize(
        pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
    )
    lattice = _build_lattice(vocabulary, distinct_runs)
    edge_probs = _filter_forward(
        lattice, _tempered_log_weights(vocabulary.log_probs, alpha)
    )

    # Subtract each text's start offset so that draws depend on the position in the text, not in the batch.
    salts = seeds - text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    salts = np.repeat(salts, np.diff(np.searchsorted(run_offsets, text_offsets)))
    piece_ending_at = np.full(len(data), -1, np.int32)
    nodes = lattice.last_nodes[run_ids]
    ends = run_offsets[1:] - 1
    while len(nodes):
        draws = uniform(mix64(salts + ends.view(np.uint64) * GOLDEN_GAMMA))
        edges = _sample_edges(lattice.first_edges[nodes], edge_probs, draws)
        piece_ending_at[ends] = lattice.pieces[edges]
        nodes = lattice.origins[edges]
        ends = ends - lattice.lengths[edges]
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        ends = ends[active]
        salts = salts[active]
    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    offsets = np.searchsorted(piece_ends, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, piece_ending_at[piece_ends], mask=texts.is_null()
    )


class _Lattice(NamedTuple):
    """All possible segmentations of a set of runs.

    Node 0 is the start of every run. The other nodes are the positions after each byte, ordered by depth within
    the run; `layers` holds the first node at each depth. Edges are grouped by target node, longest first.
    """

    layers: np.ndarray
    last_nodes: np.ndarray
    first_edges: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray


def _build_trie(surfaces: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    transitions, node_to_piece = {}, {}
    for piece_id, surface in surfaces.items():
        node = 0
        for byte in surface:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        node_to_piece[node] = piece_id
    return pd.Index(list(transitions)), np.array(
        [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)]
    )


def _build_lattice(vocabulary: Vocabulary, runs: pa.Array) -> _Lattice:
    data, offsets = _flat_bytes(runs)
    _, depths = expand_counts(np.diff(offsets))
    positions = np.arange(len(data))
    node_positions = np.sort(depths << 32 | positions) & 0xFFFFFFFF
    node_after = np.empty_like(positions)
    node_after[node_positions] = positions + 1
    has_next_byte = np.append(depths[1:] > 0, False)

    # Pack each edge as (node, 255 - length, piece) so that a single integer sort groups and orders the edges.
    packed = [node_after << 32 | 254 << 24 | vocabulary.byte_pieces[data]]
    states = (vocabulary.trie_steps.get_indexer(np.arange(256)) + 1)[data]
    for length in range(2, 256):
        active = np.flatnonzero((states > 0) & has_next_byte[positions])
        if not len(active):
            break
        positions = positions[active] + 1
        states = (
            vocabulary.trie_steps.get_indexer(states[active] * 256 + data[positions])
            + 1
        )
        pieces = vocabulary.trie_pieces[states]
        matches = np.flatnonzero(pieces >= 0)
        packed.append(
            node_after[positions[matches]] << 32
            | (255 - length) << 24
            | pieces[matches]
        )
    edges = np.sort(np.concatenate(packed))
    targets = edges >> 32
    lengths = 255 - (edges >> 24 & 255)
    starts = node_positions[targets - 1] - lengths + 1
    return _Lattice(
        layers=counts_to_offsets(np.bincount(depths)) + 1,
        last_nodes=node_after[offsets[1:] - 1],
        first_edges=counts_to_offsets(np.bincount(targets)),
        origins=np.where(depths[starts] > 0, node_after[starts - 1], 0),
        pieces=(edges & 0xFFFFFF).astype(np.int32),
        lengths=lengths.astype(np.uint8),
    )


def _tempered_log_weights(log_probs: np.ndarray, alpha: float) -> np.ndarray:
    """Scale log-probabilities by `alpha`. Fallback bytes are penalized so they are sampled only if no piece matches."""
    weights = np.full(len(log_probs), -1e5)
    return np.multiply(log_probs, alpha, out=weights, where=np.isfinite(log_probs))


def _filter_forward(lattice: _Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Return each edge's probability, conditional on the path reaching its target node."""
    log_mass = np.zeros(lattice.layers[-1])
    edge_probs = log_weights[lattice.pieces]
    for start, stop in pairwise(lattice.layers.tolist()):
        offsets = lattice.first_edges[start : stop + 1]
        edges = slice(offsets[0], offsets[-1])
        groups = offsets[:-1] - offsets[0]
        sizes = offsets[1:] - offsets[:-1]
        path_scores = log_mass[lattice.origins[edges]] + edge_probs[edges]
        max_scores = np.maximum.reduceat(path_scores, groups)
        exp_scores = np.exp(path_scores - max_scores.repeat(sizes))
        total = np.add.reduceat(exp_scores, groups)
        log_mass[start:stop] = max_scores + np.log(total)
        edge_probs[edges] = exp_scores / total.repeat(sizes)
    # Each node's last edge absorbs any rounding error.
    edge_probs[lattice.first_edges[2:] - 1] = np.inf
    return edge_probs


def _sample_edges(
    edges: np.ndarray, edge_probs: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sample by inverse CDF: advance from each node's first edge until the cumulative probability exceeds the draw."""
    active = np.arange(len(edges))
    remaining = draws - edge_probs[edges]
    while len(pending := np.flatnonzero(remaining >= 0)):
        active = active[pending]
        edges[active] += 1
        remaining = remaining[pending] - edge_probs[edges[active]]
    return edges


def _decode_pieces(vocabulary: Vocabulary, pieces: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes, stripping the prefix added during encoding."""
    ids = pieces.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.surfaces))
    )
    surfaces = vocabulary.surfaces.take(pc.if_else(in_vocabulary, ids, None)).fill_null(
        b""
    )
    offsets = counts_to_offsets(pc.list_value_length(pieces).fill_null(0).to_numpy())
    surface_lists = pa.LargeListArray.from_arrays(
        offsets, surfaces, mask=pieces.is_null()
    )
    joined = pc.binary_join(surface_lists, pa.scalar(b"", pa.large_binary()))
    stripped = pc.binary_replace_slice(joined, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(joined, vocabulary.prefix), stripped, joined)


def _flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n strings and their n + 1 offsets. `values` must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
