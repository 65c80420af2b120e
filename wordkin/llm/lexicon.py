"""Detect words that may have been split by spaces (``id iot``, ``dis gus ting``), using corpus word counts.

Adjacent fragments are merge candidates if they are more likely to be a known word with spurious spaces than to
co-occur by chance. This keeps almost all spaces out of the decoder's lattices, and ``the rapist`` or ``in to`` remain
two words as long as both parts are used in the corpus. Word counts are stored in a fixed-size count-min sketch.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wordkin.llm import ragged
from wordkin.llm.char_model import TABLE_BITS, is_letter
from wordkin.llm.words import (
    GOLDEN_RATIO_64,
    EncodedWords,
    hash_to_bucket,
    substring_hashes,
)

BUCKETS_PER_WORD = 2
MAX_FRAGMENTS = 3
SPURIOUS_SPACE_PROBABILITY = 1e-3
# A word is known if its count exceeds both its rarest fragment's count and the mean bucket count by this factor.
KNOWN_WORD_FACTOR = 3


class _WordHashes:
    """Hashes of each word's letters, for words whose letters are contiguous. Words include their leading whitespace."""

    def __init__(self, code_points: np.ndarray, bounds: np.ndarray):
        letter_positions = np.flatnonzero(is_letter(code_points))
        letter_bounds = np.searchsorted(letter_positions, bounds)
        letter_positions = np.append(letter_positions, 0)
        starts = letter_positions[letter_bounds[:-1]]
        stops = letter_positions[letter_bounds[1:] - 1] + 1
        n_letters = np.diff(letter_bounds)
        self.is_run = (n_letters > 0) & (stops - starts == n_letters)
        self.may_lead = self.is_run & (stops == bounds[1:])
        self.may_follow = (
            self.is_run
            & (starts == bounds[:-1] + 1)
            & (code_points[bounds[:-1]] == ord(" "))
        )
        self.hashes = substring_hashes(code_points, starts, n_letters * self.is_run)
        # Hashes compose under concatenation: hash(a + b) = hash(a) + shift(a) * hash(b).
        self.shifts = np.uint64(GOLDEN_RATIO_64) ** n_letters.astype(np.uint64)


def _hash_to_buckets(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        hash_to_bucket(hashes + np.uint64(seed), TABLE_BITS)
        for seed in range(BUCKETS_PER_WORD)
    ]


def add_word_counts(
    sketch: np.ndarray,
    code_points: np.ndarray,
    bounds: np.ndarray,
    word_counts: np.ndarray,
) -> None:
    word_hashes = _WordHashes(code_points, bounds)
    for buckets in _hash_to_buckets(word_hashes.hashes[word_hashes.is_run]):
        np.add.at(sketch, buckets, word_counts[word_hashes.is_run].astype(sketch.dtype))


@dataclass(frozen=True)
class Lexicon:
    counts: np.ndarray

    def gather_fragments(self, words: EncodedWords) -> EncodedWords:
        """Merge each run of candidate fragments into a single word, preserving the spaces between them."""
        is_continuation = self._follows_fragment(words)
        if not is_continuation.any():
            return words
        fragments = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
        run_starts = np.flatnonzero(~is_continuation[fragments])
        runs = EncodedWords(
            words.distinct,
            words.index[fragments],
            np.append(run_starts, len(fragments)),
        )
        merged = (
            runs.substitute(words.distinct).view(pa.large_string()).dictionary_encode()
        )
        index = words.index.copy()
        index[fragments[run_starts]] = len(words.distinct) + merged.indices.to_numpy()
        distinct = pa.concat_arrays([words.distinct, merged.dictionary])
        return EncodedWords(
            distinct,
            index[~is_continuation],
            ragged.lengths_to_bounds(~is_continuation)[words.bounds],
        )

    @cached_property
    def _n_uses(self) -> float:
        return max(self.counts.sum(dtype=np.float64) / BUCKETS_PER_WORD, 1.0)

    def _uses(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [self.counts[buckets] for buckets in _hash_to_buckets(hashes)]
        )

    def _follows_fragment(self, words: EncodedWords) -> np.ndarray:
        word_hashes = _WordHashes(*ragged.code_points(words.distinct))
        word_counts = np.maximum(self._uses(word_hashes.hashes), 1)
        noise_floor = BUCKETS_PER_WORD * self._n_uses / len(self.counts)
        can_merge_next = word_hashes.may_lead[words.index] & np.append(
            word_hashes.may_follow[words.index[1:]], False
        )
        is_continuation = np.zeros(len(words.index), bool)

        # Extend each run leftward from its last fragment. To be a candidate, the merged word's count must exceed
        # ``threshold``.
        positions = np.flatnonzero(can_merge_next) + 1
        hashes = word_hashes.hashes[words.index[positions]]
        min_counts = word_counts[words.index[positions]]
        threshold = min_counts
        for n_spaces in range(1, MAX_FRAGMENTS):
            can_extend = can_merge_next[positions - 1]
            positions = positions[can_extend] - 1
            first_fragments = words.index[positions]
            hashes = (
                word_hashes.hashes[first_fragments]
                + word_hashes.shifts[first_fragments] * hashes[can_extend]
            )
            min_counts = np.minimum(
                min_counts[can_extend], word_counts[first_fragments]
            )
            threshold = threshold[can_extend] * (
                word_counts[first_fragments]
                / (self._n_uses * SPURIOUS_SPACE_PROBABILITY)
            )
            is_candidate = self._uses(hashes) > np.maximum(
                threshold, KNOWN_WORD_FACTOR * np.maximum(min_counts, noise_floor)
            )
            is_continuation[
                positions[is_candidate, None] + np.arange(1, n_spaces + 1)
            ] = True
        return is_continuation
