"""Word shingling and DartMinHash signatures for sparse weighted sets (Christiani, 2020).

Each element's hash seeds a Poisson process that generates points (darts) in a weight-by-rank plane. A dart hits a set
if its weight is below that of its element. Each dart is assigned to one signature coordinate, which keeps the hit with
the minimum rank, so the probability that two sets collide in a coordinate equals their weighted Jaccard similarity.
Only the lowest-rank darts are generated: k coordinates cost about k log k darts plus one pass over the elements.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casalens.llm.batches import (
    GOLDEN_GAMMA,
    expand_counts,
    hash_strings,
    counts_to_offsets,
    run_starts,
    mix64,
    split_words,
    sum_by,
    uniform,
)

SETS_PER_BATCH = 64
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(17)])


class WeightedSets(NamedTuple):
    """Sparse sets, sorted by `rows`: set `rows[i]` contains `elements[i]` with positive weight `weights[i]`."""

    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    n_sets: int

    def totals(self) -> np.ndarray:
        return sum_by(self.rows, self.weights, self.n_sets)

    def between(self, start: int, stop: int) -> "WeightedSets":
        """Return the sets in the range [`start`, `stop`), reindexed from 0."""
        span = slice(*np.searchsorted(self.rows, [start, stop]))
        return WeightedSets(
            self.rows[span] - start,
            self.elements[span],
            self.weights[span],
            stop - start,
        )


def shingle_counts(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of `shingle_size` lowercased words, weighted by occurrence count.

    Shorter texts, including empty ones, are padded to a single shingle.
    """
    words = split_words(texts)
    lengths = words.lengths()
    padded_lengths = np.maximum(lengths, shingle_size)
    offsets = counts_to_offsets(padded_lengths)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[offsets[words.rows] + expand_counts(lengths)[1]] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.ids]
    rows, positions = expand_counts(padded_lengths - shingle_size + 1)
    positions += offsets[rows]
    shingles = np.zeros(len(rows), np.uint64)
    for shift in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += hashes[shift:][positions]
    shingle_offsets = counts_to_offsets(padded_lengths - shingle_size + 1)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    starts = np.flatnonzero(run_starts(shingles) | run_starts(rows))
    return WeightedSets(
        rows[starts], shingles[starts], np.diff(starts, append=len(rows)), len(texts)
    )


def signatures(sets: WeightedSets, size: int, seed: int = 0) -> np.ndarray:
    """Compute one signature row of `size` 32-bit hashes per set. Empty sets get an all-zero signature."""
    result = np.zeros((sets.n_sets, size), np.uint32)
    for start in range(0, sets.n_sets, SETS_PER_BATCH):
        stop = min(start + SETS_PER_BATCH, sets.n_sets)
        result[start:stop] = _min_rank_darts(sets.between(start, stop), size, seed)
    return result


def _min_rank_darts(sets: WeightedSets, size: int, seed: int) -> np.ndarray:
    hashes = mix64(mix64(sets.elements) + np.uint64(seed))
    totals = sets.totals()
    min_ranks = np.full(sets.n_sets * size, np.inf)
    min_darts = np.zeros(sets.n_sets * size, np.uint32)
    pending = totals > 0
    expected_hits = size * (math.log(size) + 2)
    while pending.any():
        entries = np.flatnonzero(pending[sets.rows])
        rows = sets.rows[entries]
        for element_idx, darts, ranks in _generate_darts(
            hashes[entries], sets.weights[entries], expected_hits / totals[rows]
        ):
            buckets = rows[element_idx] * size + ((darts >> 32) * size >> 32).view(
                np.int64
            )
            np.minimum.at(min_ranks, buckets, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[buckets])
            min_darts[buckets[min_idx]] = darts[min_idx] & 0xFFFFFFFF
        pending &= np.isinf(min_ranks).reshape(-1, size).any(axis=1)
        expected_hits *= 2
    return min_darts.reshape(-1, size)


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element indices, dart hashes, ranks) per region for darts below their element's weight and rank limit.

    Both axes are split at 1, 3, 7, 15 and so on. A region of width w and height h is divided into h columns and w
    rows, giving unit-area cells. Each element needs only a few cells, regardless of its weight.
    """
    for width in (2.0**level for level in range(math.frexp(weights.max() + 1)[1])):
        active = np.flatnonzero(weights > width - 1)
        height = 1.0
        while len(active := active[max_ranks[active] > height - 1]):
            n_cols = np.minimum(
                np.ceil((weights[active] - (width - 1)) * height / width), height
            ).astype(np.int64)
            n_rows = np.minimum(
                np.ceil((max_ranks[active] - (height - 1)) * width / height), width
            ).astype(np.int64)
            element_idx, cells = expand_counts(n_cols * n_rows)
            column, row = np.divmod(cells, n_rows[element_idx])
            element_idx = active[element_idx]
            region_hash = mix64(
                np.array([math.log2(width) * 4096 + math.log2(height)], np.uint64)
            )
            cell_hashes = mix64(
                (hashes[element_idx] ^ region_hash)
                + (column << 32 | row).view(np.uint64) * GOLDEN_GAMMA
            )

            cell, dart_idx = expand_counts(_poisson(uniform(cell_hashes)))
            darts = mix64(cell_hashes[cell] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
            element_idx = element_idx[cell]
            dart_weights = (
                width
                - 1
                + (column[cell] + (darts >> 32).view(np.int64) * 2.0**-32)
                * (width / height)
            )
            ranks = (
                height
                - 1
                + (row[cell] + (darts & 0xFFFFFFFF).view(np.int64) * 2.0**-32)
                * (height / width)
            )
            hits = np.flatnonzero(
                (dart_weights < weights[element_idx]) & (ranks < max_ranks[element_idx])
            )
            yield element_idx[hits], mix64(darts[hits]), ranks[hits]
            height *= 2


def _poisson(uniform_samples: np.ndarray) -> np.ndarray:
    """Convert uniform samples to Poisson counts with mean 1 using inverse transform sampling."""
    counts = np.zeros(len(uniform_samples), np.uint8)
    for threshold in _POISSON_CDF[_POISSON_CDF <= uniform_samples.max()]:
        counts += uniform_samples >= threshold
    return counts
