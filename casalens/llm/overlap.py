"""Exact weighted Jaccard similarity within a task, for aligned pairs of sets or all pairs across two blocks."""

import numpy as np
import pandas as pd

from casalens.llm.batches import expand_counts, counts_to_offsets, sum_by
from casalens.llm.dart_minhash import WeightedSets

DENSE_COLUMNS = 2048
SPARSE_PAIRS = 2**21
# Cost of counting one pair through the inverted index, measured in cells of a dense matrix product.
DENSE_ADVANTAGE = 500


def paired_similarity(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the similarity of each non-empty set in `left` to the set at the same index in `right`."""
    codes, uniques = pd.factorize(np.concatenate([left.elements, right.elements]))
    keys = np.concatenate([left.rows, right.rows]) * len(uniques) + codes
    right_positions = pd.Index(keys[len(left.rows) :]).get_indexer(
        keys[: len(left.rows)]
    )
    min_weights = np.where(
        right_positions >= 0,
        np.minimum(left.weights, right.weights[right_positions]),
        0,
    )
    intersection = sum_by(left.rows, min_weights, left.n_sets)
    return intersection / (left.totals() + right.totals() - intersection)


def block_similarity(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the similarity matrix between two blocks of non-empty sets with integer weights.

    An element of weight w is expanded into w numbered units, so the weighted intersection is a count of shared units.
    Units shared by many pairs are counted with a dense matrix product, and the rest with an inverted index.
    """
    (left_rows, left_units), (right_rows, right_units) = _expand_to_units(
        left
    ), _expand_to_units(right)
    codes, uniques = pd.factorize(np.concatenate([left_units, right_units]))
    left_index = _InvertedIndex(
        left_rows, codes[: len(left_units)], len(uniques), left.n_sets
    )
    right_index = _InvertedIndex(
        right_rows, codes[len(left_units) :], len(uniques), right.n_sets
    )
    intersection = np.zeros((left.n_sets, right.n_sets))
    n_pairs = left_index.counts * right_index.counts
    is_frequent = n_pairs * DENSE_ADVANTAGE > intersection.size

    dense_units = np.flatnonzero(is_frequent)
    for units in np.split(
        dense_units, np.arange(DENSE_COLUMNS, len(dense_units), DENSE_COLUMNS)
    ):
        intersection += left_index.matrix(units).T @ right_index.matrix(units)
    sparse_units = np.flatnonzero(~is_frequent & (n_pairs > 0))
    for units in np.split(
        sparse_units,
        np.flatnonzero(np.diff(np.cumsum(n_pairs[sparse_units]) // SPARSE_PAIRS)),
    ):
        unit_positions, left_ids = left_index.holders(units)
        left_positions, right_ids = right_index.holders(units[unit_positions])
        intersection += np.bincount(
            left_ids[left_positions] * right.n_sets + right_ids,
            minlength=intersection.size,
        ).reshape(intersection.shape)
    return intersection / (left.totals()[:, None] + right.totals() - intersection)


def _expand_to_units(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    entry_idx, occurrences = expand_counts(sets.weights)
    return sets.rows[entry_idx], sets.elements[entry_idx] + occurrences.view(np.uint64)


class _InvertedIndex:
    """Maps each unit to the sets that contain it."""

    def __init__(self, rows: np.ndarray, units: np.ndarray, n_units: int, n_sets: int):
        self.counts = np.bincount(units, minlength=n_units)
        self._firsts = counts_to_offsets(self.counts)
        self._rows = np.sort(units * n_sets + rows) % n_sets
        self._n_sets = n_sets

    def holders(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return postings as parallel arrays: positions in `units` and ids of the sets containing those units."""
        positions, offsets = expand_counts(self.counts[units])
        return positions, self._rows[self._firsts[units][positions] + offsets]

    def matrix(self, units: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with one row per entry in `units` and one column per set."""
        incidence = np.zeros((len(units), self._n_sets), np.float32)
        incidence[self.holders(units)] = 1
        return incidence
