"""Split a chunk of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm import ragged

WORD_CACHE_BYTES = 64 << 20
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def substitute(self, replacements: pa.Array) -> pa.Array:
        """Map each word to its entry in ``replacements`` and concatenate the bytes for each text."""
        data, bounds = ragged.from_binary(replacements.take(self.index))
        return ragged.to_binary(data, bounds[self.bounds])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace. A blank text produces one empty word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return _dictionary_encode(
        word_lists.flatten(),
        ragged.lengths_to_bounds(word_lists.value_lengths().to_numpy()),
    )


def split_before(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts losslessly. ``find_boundaries`` maps their concatenated UTF-8 bytes to a mask of word starts."""
    data, bounds = ragged.from_binary(texts)
    is_start = np.append(find_boundaries(data), True)
    # Ignore a boundary at the last byte of a text, since it may depend on the first byte of the next text.
    is_start[bounds - 1] = False
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return _dictionary_encode(
        ragged.to_binary(data, starts).view(pa.large_string()),
        np.searchsorted(starts, bounds),
    )


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class WordCache:
    """Caches a binary result per word, evicting the oldest half of the entries when full."""

    def __init__(self, max_bytes: int = WORD_CACHE_BYTES):
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_string())
        self.results = pa.array([], pa.large_binary())

    def look_up(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each of ``distinct_words``, calling ``compute`` only on cache misses."""
        query_indices = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[query_indices[hits]] = hits
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self.words) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses)
            results = pa.concat_arrays(
                [self.results, compute(uncached_words).cast(pa.large_binary())]
            )
            self.words, self.results = (
                pa.concat_arrays([self.words, uncached_words]),
                results,
            )
        values = self.results.take(slots)
        while (
            len(self.words) and self.words.nbytes + self.results.nbytes > self.max_bytes
        ):
            n_evicted = (len(self.words) + 1) // 2
            self.words, self.results = self.words[n_evicted:], self.results[n_evicted:]
        return values


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, so that the high bits of the result make a good hash."""
    values = values * np.uint64(GOLDEN_RATIO_64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(GOLDEN_RATIO_64)
    return values


def hash_to_bucket(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (mix_bits(values) >> np.uint64(64 - n_bits)).view(np.int64)


def substring_hashes(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash modulo 2**64 of each ``code_points[start:start + length]``, in O(1) per substring."""
    powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(code_points) + 1, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(powers * code_points, out=prefix_sums[1:])
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
