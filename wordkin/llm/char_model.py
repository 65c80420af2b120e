"""A character 4-gram model of words, with counts hashed into a fixed-size table.

A symbol is a letter's code point, ``BOUNDARY`` for any word delimiter, or the empty symbol ``NOTHING``. A state packs
the last three symbols of the current word into 16 bits each, and is 0 between words.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordkin.llm.words import GOLDEN_RATIO_64, hash_to_bucket

ORDER = 4
TABLE_BITS = 21
NOTHING, BOUNDARY = 0, ord(" ")
SYMBOL_BITS = 16
# Interpolation: a context seen n times has weight TRUST * n / (n + DOUBT), and the next shorter context gets the rest.
TRUST, DOUBT = 0.95, 3.0
UNSEEN_PROBABILITY = 1e-3

IS_LETTER = np.array(
    [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(1 << SYMBOL_BITS)
    ]
)


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters or marks in the Basic Multilingual Plane."""
    return IS_LETTER.take(code_points, mode="clip")


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return np.where(is_letter(code_points), code_points, BOUNDARY).astype(np.uint64)


def _last_symbols(states: np.ndarray, n_symbols: int) -> np.ndarray:
    return states & np.uint64((1 << SYMBOL_BITS * n_symbols) - 1)


def _iter_context_buckets(
    states: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the n-grams and of their contexts, from the shortest context to the longest."""
    for size in range(ORDER):
        contexts = (_last_symbols(states, size) << SYMBOL_BITS) + np.uint64(
            size * GOLDEN_RATIO_64 % (1 << 64)
        )
        yield hash_to_bucket(contexts + symbols, TABLE_BITS), hash_to_bucket(
            contexts, TABLE_BITS
        )


def add_ngram_counts(
    counts: np.ndarray, symbols: np.ndarray, weights: np.ndarray
) -> None:
    """Add weighted n-gram counts in place. The input wraps around: the first symbol, a boundary, follows the last."""
    states = np.zeros(len(symbols), np.uint64)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        previous = np.roll(symbols, lag)
        in_word &= previous != BOUNDARY
        states |= (previous * in_word) << SYMBOL_BITS * (lag - 1)
    is_counted = (states != 0) | (symbols != BOUNDARY)
    ngrams = pa.array(
        ((states << SYMBOL_BITS) | symbols)[is_counted]
    ).dictionary_encode()
    distinct = ngrams.dictionary.to_numpy()
    totals = np.bincount(ngrams.indices.to_numpy(), weights[is_counted])
    for ngram_buckets, context_buckets in _iter_context_buckets(
        distinct >> SYMBOL_BITS, _last_symbols(distinct, 1)
    ):
        np.add.at(counts, ngram_buckets, totals)
        np.add.at(counts, context_buckets, totals)


@dataclass(frozen=True)
class CharModel:
    counts: np.ndarray

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and each symbol's negative log-probability in nats. A repeated boundary costs 0."""
        probs = np.full(len(states), UNSEEN_PROBABILITY, np.float32)
        for ngram_buckets, context_buckets in _iter_context_buckets(states, symbols):
            n_context = self.counts[context_buckets]
            probs += (
                TRUST
                * (
                    np.minimum(self.counts[ngram_buckets], n_context)
                    - n_context * probs
                )
                / (n_context + DOUBT)
            )
        is_skipped = (symbols == NOTHING) | ((symbols == BOUNDARY) & (states == 0))
        next_states = _last_symbols((states << SYMBOL_BITS) | symbols, ORDER - 1) * (
            symbols != BOUNDARY
        )
        return np.where(is_skipped, states, next_states), np.where(
            is_skipped, 0, -np.log(probs)
        )
