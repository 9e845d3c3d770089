"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and its Nyström approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from casalens.llm.batches import (
    expand_counts,
    counts_to_offsets,
    run_starts,
    mix64,
    sum_by,
)

# Each occurrence fits in 63 bits: the word's index in the block, the subsequence hash, and the gap count.
_WORD_BITS, _KEY_BITS, _GAP_BITS = 9, 50, 3
_BLOCK = 2**_WORD_BITS


class Subsequences(NamedTuple):
    """Sparse unit vectors in COO format: word `words[i]` has value `values[i]` for subsequence `keys[i]`."""

    words: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity between two words' counts of length-`order` subsequences, including word boundaries.

    An occurrence may skip up to `max_gaps` characters and is weighted by `decay` for each one, so a word remains
    similar to variants with inserted or deleted letters.
    """

    order: int = 4
    max_gaps: int = 2
    decay: float = 0.8

    def __post_init__(self):
        if (
            self.order < 2
            or not 0 <= self.max_gaps < 2**_GAP_BITS
            or not 0 < self.decay <= 1
        ):
            raise ValueError(
                "order must be at least 2, max_gaps from 0 to 7, and decay above 0 and at most 1."
            )

    def embed(self, words: pa.Array) -> Subsequences:
        """Embed `words` as sparse vectors whose dot products equal the kernel values."""
        blocks = [
            block._replace(words=block.words + word_slice.start)
            for word_slice, block in self.in_blocks(words)
        ]
        return Subsequences(*map(np.concatenate, zip(*blocks)))

    def in_blocks(self, words: pa.Array) -> Iterator[tuple[slice, Subsequences]]:
        """Embed `words` in blocks of bounded size, yielding each block's slice of `words` and its embeddings."""
        for start in range(0, len(words) or 1, _BLOCK):
            word_slice = slice(start, min(start + _BLOCK, len(words)))
            yield word_slice, self._embed_block(words[word_slice])

    def _embed_block(self, words: pa.Array) -> Subsequences:
        padded = "  ".join(["", *words.to_numpy(zero_copy_only=False), ""])[1:-1]
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = pc.utf8_length(words).to_numpy() + 2
        word_ids, positions = expand_counts(lengths)
        remaining_chars = lengths[word_ids] - positions
        hashes = [
            mix64(code_points * self.order + i) >> 64 - _KEY_BITS << _GAP_BITS
            for i in range(self.order)
        ]
        leading = hashes[0] | word_ids.view(np.uint64) << _KEY_BITS + _GAP_BITS
        occurrences = []
        for gaps in range(self.max_gaps + 1):
            last_offset = self.order + gaps - 1
            starts = np.flatnonzero(remaining_chars > last_offset)
            ends = leading[starts] ^ hashes[-1][last_offset:][starts] | gaps
            for steps in combinations(range(1, last_offset), self.order - 2):
                occurrences.append(
                    reduce(
                        xor,
                        (
                            inner[step:][starts]
                            for inner, step in zip(hashes[1:], steps)
                        ),
                        ends,
                    )
                )
        packed = np.concatenate(occurrences).view(np.int64)
        packed.sort()
        is_group_start = run_starts(packed >> _GAP_BITS)
        group_starts = np.flatnonzero(is_group_start)
        gap_weights = (self.decay ** np.arange(2**_GAP_BITS))[packed & 2**_GAP_BITS - 1]
        values = sum_by(np.cumsum(is_group_start), gap_weights, len(group_starts) + 1)[
            1:
        ]
        entries = packed[group_starts] >> _GAP_BITS
        word_ids = entries >> _KEY_BITS
        values /= np.sqrt(sum_by(word_ids, values**2, len(words)))[word_ids]
        return Subsequences(word_ids, entries & 2**_KEY_BITS - 1, values)


class Landmarks:
    """A small set of words whose span approximates the kernel's full feature space.

    `whitening` is K^(-1/2), where K is the landmarks' kernel matrix. A word's Nyström features are its
    `similarities` multiplied by `whitening`, and dot products of these features approximate the kernel.
    """

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self.words = kernel, words
        embeddings = kernel.embed(words)
        key_order = np.argsort(embeddings.keys, kind="stable")
        self._postings = Subsequences(*(field[key_order] for field in embeddings))
        keys, self._counts = np.unique(embeddings.keys, return_counts=True)
        self._keys, self._firsts = pd.Index(keys), counts_to_offsets(self._counts)
        # Most subsequences match no landmark, so prefilter on their low bits before the index lookup.
        self._key_filter = np.bincount(keys % 2**19, minlength=2**19) > 0
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(words))
        is_nonzero = eigenvalues > 1e-6
        self.whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks."""
        shared, key_ids = self._shared(self.kernel.embed(words))
        entries, offsets = expand_counts(self._counts[key_ids])
        postings = self._firsts[key_ids][entries] + offsets
        flat_indices = (
            shared.words[entries] * len(self.words) + self._postings.words[postings]
        )
        products = shared.values[entries] * self._postings.values[postings]
        return sum_by(flat_indices, products, len(words) * len(self.words)).reshape(
            len(words), len(self.words)
        )

    def features(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the Nyström feature vector of each word."""
        for start in range(0, len(words), _BLOCK):
            yield from (
                self.similarities(words[start : start + _BLOCK]) @ self.whitening
            ).astype(np.float32)

    def project(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's Nyström features with `weights`.

        One weight per subsequence is precomputed, so the cost per word does not grow with the number of landmarks.
        """
        weighted = (self.whitening @ weights)[
            self._postings.words
        ] * self._postings.values
        key_weights = np.add.reduceat(weighted, self._firsts[:-1])
        projected = np.zeros(len(words))
        for word_slice, block in self.kernel.in_blocks(words):
            shared, key_ids = self._shared(block)
            np.add.at(
                projected[word_slice],
                shared.words,
                shared.values * key_weights[key_ids],
            )
        return projected

    def _shared(self, embeddings: Subsequences) -> tuple[Subsequences, np.ndarray]:
        """Return the subsequences that also occur in a landmark, and their positions in the landmark key index."""
        candidates = np.flatnonzero(
            self._key_filter[embeddings.keys & len(self._key_filter) - 1]
        )
        key_ids = self._keys.get_indexer(embeddings.keys[candidates])
        return (
            Subsequences(*(field[candidates[key_ids >= 0]] for field in embeddings)),
            key_ids[key_ids >= 0],
        )
