"""Split texts into sentences of normalized words, reversing simple obfuscation."""

import re
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casalens.llm.batches import (
    expand_counts,
    factorize,
    counts_to_offsets,
    run_starts,
    mix64,
    slice_by_size,
    split_words,
)

MAX_SENTENCE_WORDS = 12
MIN_SPELLED_LETTERS = 4

# Arrow's regex engine does not support backreferences, so the pattern lists every letter explicitly.
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_REPEATED_LETTERS = re.compile(r"([a-z])\1{2,}+")


class Sentences(NamedTuple):
    """Sentence i comes from text `texts[i]` and contains the words `vocabulary[words[starts[i] : starts[i + 1]]]`."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def highest_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the id of each sentence's highest-scoring word, given one score per vocabulary entry."""
        sorted_ids = np.argsort(scores, kind="stable")
        ranks = np.empty(len(scores), np.int32)
        ranks[sorted_ids] = np.arange(len(scores))
        return sorted_ids[np.maximum.reduceat(ranks[self.words], self.starts)]

    def hashes(self) -> np.ndarray:
        """Return an order-independent hash of each sentence's word ids."""
        return np.add.reduceat(
            mix64(np.arange(len(self.vocabulary), dtype=np.uint64))[self.words],
            self.starts,
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines, terminal punctuation and every `MAX_SENTENCE_WORDS` words. Nulls yield no sentences.

    Words are lowercased and stripped of non-letters, and words spelled out letter by letter are rejoined.
    Runs of three or more of the same letter (a-z) are collapsed to one.
    """
    slices = slice_by_size(texts) or [slice(0, 0)]
    parts = [_split_slice(texts[rows]) for rows in slices]
    vocabulary, id_map = factorize(
        pa.concat_arrays([part.vocabulary for part in parts])
    )
    vocab_offsets, word_offsets = (
        counts_to_offsets([len(part[field]) for part in parts]) for field in (0, 1)
    )
    return Sentences(
        vocabulary,
        np.concatenate(
            [
                id_map[offset:][part.words].astype(np.int32)
                for part, offset in zip(parts, vocab_offsets)
            ]
        ),
        np.concatenate(
            [part.starts + offset for part, offset in zip(parts, word_offsets)]
        ),
        np.concatenate([part.texts + rows.start for part, rows in zip(parts, slices)]),
    )


def _split_slice(texts: pa.Array) -> Sentences:
    """Split one slice of texts into sentences. The returned vocabulary may contain duplicates."""
    tokens = split_words(pc.replace_substring(texts, "\n", ". "))
    is_sentence_end = np.asarray(pc.match_substring_regex(tokens.vocabulary, "[.!?]$"))[
        tokens.ids
    ]
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"\PL+", ""
    )
    vocabulary, word_ids, keep_mask = _join_spelled_out(
        _collapse_repeated_letters(normalized), tokens.ids, tokens.rows
    )
    keep_mask &= (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    is_sentence_start = run_starts(tokens.rows)
    is_sentence_start[1:] |= is_sentence_end[:-1]
    _, positions = expand_counts(np.bincount(np.cumsum(is_sentence_start)[keep_mask]))
    starts = np.flatnonzero(positions % MAX_SENTENCE_WORDS == 0)
    return Sentences(
        vocabulary, word_ids[keep_mask], starts, tokens.rows[keep_mask][starts]
    )


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    has_repeats = pc.match_substring_regex(words, _TRIPLE_LETTER_PATTERN)
    collapsed = [
        _REPEATED_LETTERS.sub(r"\1", word)
        for word in words.filter(has_repeats).to_pylist()
    ]
    return pc.replace_with_mask(words, has_repeats, pa.array(collapsed, words.type))


def _join_spelled_out(
    vocab: pa.Array, ids: np.ndarray, rows: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each long run of single letters into its last token. Return the new vocabulary, ids and a keep mask."""
    letter_pos = np.flatnonzero((pc.utf8_length(vocab).to_numpy() == 1)[ids])
    starts = np.flatnonzero(
        run_starts(letter_pos - np.arange(len(letter_pos)))
        | run_starts(rows[letter_pos])
    )
    run_lengths = np.diff(starts, append=len(letter_pos))
    is_long_run = run_lengths >= MIN_SPELLED_LETTERS
    merged_pos = letter_pos[is_long_run.repeat(run_lengths)]
    offsets = counts_to_offsets(run_lengths[is_long_run])
    runs = pa.LargeListArray.from_arrays(offsets, vocab.take(ids[merged_pos]))
    last_pos = merged_pos[offsets[1:] - 1]
    new_ids = ids.astype(np.int32)
    keep_mask = np.ones(len(ids), bool)
    new_ids[last_pos] = len(vocab) + np.arange(len(last_pos))
    keep_mask[merged_pos] = False
    keep_mask[last_pos] = True
    return (
        pa.concat_arrays([vocab, pc.binary_join(runs, pa.scalar("", vocab.type))]),
        new_ids,
        keep_mask,
    )
