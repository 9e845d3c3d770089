"""Utilities for vectorized text processing within a task, using flat Arrow and NumPy arrays of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**19
ROW_BYTES = 256

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about `target_size` bytes or list items. Oversized rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(run_starts(np.cumsum(sizes) // target_size))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, target_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that bounds memory use by applying `func` to slices sized by the first input column."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(columns[0], target_size):
                yield func(*(column[row_slice] for column in columns))
        release_memory()

    return F.arrow_udf(apply_to_slices, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in text order: token i is `vocabulary[ids[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, indexed by vocabulary ID, over the tokens of each text."""
        return sum_by(self.rows, np.asarray(values)[self.ids], self.n_texts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, treating nulls as empty strings."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    vocabulary, ids = factorize(tokens.filter(non_empty))
    return TokenizedTexts(
        vocabulary,
        ids,
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
        len(texts),
    )


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values to decorrelate similar inputs."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than hash-based `np.unique` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum `values` by group, returning floats even for empty input."""
    return np.bincount(group_ids, values, n_groups).astype(np.float64, copy=False)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
