"""Deobfuscate leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each word is represented as a lattice. A character can be kept, replaced by a lookalike letter (``1d10t``), or deleted
if it is a filler (``i d i o t``, ``id-iot``) or a repeat (``idiooot``). Each candidate has a channel cost, a character
language model fitted on the corpus scores the output, and Viterbi decoding finds the lowest-cost path. Words with no
alternatives are left unchanged; the rest are decoded in vectorized batches, once per distinct spelling. A lattice spans
spaces within a run of single characters, and between fragments that the lexicon flags as a split word (``id iot``).

Output text is lowercase, and null text is treated as empty. Every input row produces an output row, including
duplicates and rows with a null id. Decoding is deterministic, even when two paths tie on cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.llm import documents, ragged, tasks
from wordkin.llm.char_model import (
    BOUNDARY,
    NOTHING,
    TABLE_BITS,
    CharModel,
    add_ngram_counts,
    is_letter,
    to_symbols,
)
from wordkin.llm.lexicon import Lexicon, add_word_counts
from wordkin.llm.words import WordCache, EncodedWords, split_before

# Letters that each symbol can represent. LOOKALIKES apply anywhere in a word; INNER_LOOKALIKES apply only where the
# symbol cannot be trailing punctuation.
DIGIT_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
}
LOOKALIKES = DIGIT_LOOKALIKES | {"@": "a", "$": "s", "€": "e", "+": "t"}
INNER_LOOKALIKES = {"!": "il", "|": "il", "(": "c", "*": "aeiou"}
FILLER_CHARS = " .-_*~/|\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
TRAILING_PUNCTUATION = b".,;:!?"

# Channel costs in nats.
LOOKALIKE_COST = 2.0
LITERAL_SYMBOL_COST = 3.0
FILLER_COST = 1.5
SPACE_COST = 0.3
DOUBLED_CHAR_COST = 7.0
REPEAT_COST = 0.5

# Long words are split into segments of SEGMENT_CHARS characters, and about BATCH_CHARS are decoded per batch.
SEGMENT_CHARS = 256
BATCH_CHARS = 1 << 17


@dataclass(frozen=True)
class SpellingModel:
    """Character n-gram and word counts for a corpus, stored in two fixed-size tables."""

    characters: CharModel
    lexicon: Lexicon


def fit(docs: DataFrame) -> SpellingModel:
    """Count character n-grams and words across all documents, excluding words that look obfuscated."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros((2, 1 << TABLE_BITS))
        for batch in batches:
            words = _tokenize(batch["text"])
            code_points, bounds = ragged.code_points(words.distinct)
            word_counts = np.bincount(words.index) * (
                ragged.row_sums(
                    _CharCandidates(code_points, bounds).is_disguise, bounds
                )
                == 0
            )
            # Each word starts with whitespace, which also serves as the end boundary of the previous word.
            add_ngram_counts(
                counts[0],
                to_symbols(code_points),
                np.roll(np.repeat(word_counts, np.diff(bounds)), 1),
            )
            add_word_counts(counts[1], code_points, bounds, word_counts)
        yield np.flatnonzero(counts > 0), counts[counts > 0]

    partial_counts = tasks.map_partitions(
        docs.select(documents.text()), count_partition, "bucket LONG, n DOUBLE"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    tables = np.zeros((2, 1 << TABLE_BITS), np.float32)
    tables.put(totals["bucket"].to_numpy(), totals["n"].to_numpy())
    return SpellingModel(CharModel(tables[0]), Lexicon(tables[1]))


def deobfuscate(docs: DataFrame, model: SpellingModel) -> DataFrame:
    """Return ``(doc_id, text)`` with the most likely decoding of each text."""
    return docs.select(documents.doc_id(), deobfuscate_text(docs.sparkSession, model))


def deobfuscate_text(spark: SparkSession, model: SpellingModel) -> Column:
    shared_decoder = tasks.share(spark, Deobfuscator(model))
    return tasks.map_column(
        documents.text(),
        lambda texts: shared_decoder.value(texts).cast("string"),
        "string",
    ).alias("text")


@dataclass(frozen=True)
class Deobfuscator:
    """Deobfuscates batches of texts, caching the decoded words."""

    model: SpellingModel

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self.model.lexicon.gather_fragments(_tokenize(texts))
        decoded_texts = words.substitute(
            self._memo.look_up(words.distinct, self._decode)
        )
        return pc.binary_replace_slice(decoded_texts, 0, 1, "").view(pa.large_string())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def _decode(self, words: pa.Array) -> pa.Array:
        code_points, bounds = ragged.code_points(words)
        lattice = _CharCandidates(code_points, bounds).lattice()
        ambiguous_words = np.flatnonzero(
            np.diff(lattice.bounds[bounds]) > np.diff(bounds)
        )
        n_segments = -(-np.diff(bounds)[ambiguous_words] // SEGMENT_CHARS)
        starts = (
            np.repeat(bounds[ambiguous_words], n_segments)
            + ragged.concat_ranges(0, n_segments) * SEGMENT_CHARS
        )
        stops = np.minimum(
            starts + SEGMENT_CHARS, np.repeat(bounds[ambiguous_words + 1], n_segments)
        )

        decoded = code_points.astype(np.int64)
        batch_splits = (
            np.flatnonzero(np.diff(np.cumsum(stops - starts) // BATCH_CHARS)) + 1
        )
        for batch_starts, batch_stops in zip(
            np.split(starts, batch_splits), np.split(stops, batch_splits)
        ):
            for arcs in _viterbi(
                lattice, batch_starts, batch_stops, self.model.characters
            ):
                decoded[lattice.positions[arcs]] = lattice.outputs[arcs]
        return ragged.to_strings(
            decoded[decoded >= 0], ragged.lengths_to_bounds(decoded >= 0)[bounds]
        )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Prepend a newline to each text, then split it into lowercase words that keep their leading whitespace."""
    return split_before(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, "\n"), _find_word_boundaries
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a word boundary before each whitespace byte, except within a run of three or more single characters."""
    is_boundary = data <= ord(" ")
    separators = np.flatnonzero(is_boundary)
    ends = np.append(separators[1:], len(data))
    width_by_lead_byte = 1 + np.searchsorted(
        [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
    )
    n_extra_bytes = (
        ends
        - separators
        - 1
        - width_by_lead_byte[data.take(separators + 1, mode="clip")]
    )
    is_single_char = n_extra_bytes == 0
    can_end_run = is_single_char | (
        (n_extra_bytes == 1) & np.isin(data[ends - 1], list(TRAILING_PUNCTUATION))
    )
    continues_run = (
        np.roll(is_single_char, 1) & can_end_run & (data[separators] == ord(" "))
    )
    is_boundary[
        separators[
            continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
        ]
    ] = False
    return is_boundary


@dataclass(frozen=True)
class _Lattice:
    """Arcs ``bounds[i]:bounds[i + 1]`` are the candidates for character ``i``. An output of -1 is a deletion."""

    positions: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray
    bounds: np.ndarray


class _CharCandidates:
    """Positions of possible lookalikes, fillers and repeated characters in a batch of words."""

    def __init__(self, code_points: np.ndarray, bounds: np.ndarray):
        self.points = code_points
        letter_mask = is_letter(code_points)
        is_symbol = ~letter_mask
        is_symbol[bounds[:-1]] = False
        symbol_positions = np.flatnonzero(is_symbol)
        word_indices = np.searchsorted(bounds, symbol_positions, side="right") - 1
        symbol_codes = code_points[symbol_positions]

        is_lookalike = (
            np.isin(symbol_codes, [*map(ord, LOOKALIKES)])
            & (ragged.row_sums(letter_mask, bounds) > 0)[word_indices]
        )
        is_word_char = letter_mask.copy()
        is_word_char[symbol_positions[is_lookalike]] = True
        prefix_counts = ragged.lengths_to_bounds(is_word_char)
        has_char_before = (
            prefix_counts[symbol_positions] > prefix_counts[bounds[word_indices]]
        )
        has_char_after = (
            prefix_counts[bounds[word_indices + 1]]
            > prefix_counts[symbol_positions + 1]
        )
        self.lookalikes = symbol_positions[
            is_lookalike
            | (np.isin(symbol_codes, [*map(ord, INNER_LOOKALIKES)]) & has_char_after)
        ]
        self.fillers = symbol_positions[
            np.isin(symbol_codes, [*map(ord, FILLER_CHARS)])
            & has_char_before
            & has_char_after
        ]

        # Skip fillers when comparing adjacent characters, so that repeats are detected across them.
        is_word_char[self.lookalikes] = True
        non_fillers = np.delete(np.arange(len(code_points)), self.fillers)
        is_repeat = is_word_char[non_fillers] & (
            code_points[non_fillers] == np.roll(code_points[non_fillers], 1)
        )
        in_long_run = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
        self.doubles = non_fillers[is_repeat & ~in_long_run]
        self.repeats = non_fillers[is_repeat & in_long_run]

    @property
    def is_disguise(self) -> np.ndarray:
        """Mask of characters that look obfuscated. Excludes doubled letters, which also occur in ordinary words."""
        mask = np.zeros(len(self.points), bool)
        mask[self.lookalikes] = mask[self.fillers] = mask[self.repeats] = True
        return mask

    def lattice(self) -> _Lattice:
        literal_costs = np.zeros(len(self.points))
        literal_costs[self.lookalikes] = LITERAL_SYMBOL_COST
        arcs = [
            (np.arange(len(self.points)), self.points, literal_costs),
            (
                self.fillers,
                -1,
                np.where(
                    self.points[self.fillers] == ord(" "), SPACE_COST, FILLER_COST
                ),
            ),
            (self.doubles, -1, DOUBLED_CHAR_COST),
            (self.repeats, -1, REPEAT_COST),
        ]
        for symbol, letters in (LOOKALIKES | INNER_LOOKALIKES).items():
            matches = self.lookalikes[self.points[self.lookalikes] == ord(symbol)]
            arcs += [(matches, ord(letter), LOOKALIKE_COST) for letter in letters]
        positions, outputs, costs = map(
            np.concatenate,
            zip(*(np.broadcast_arrays(*arc_group) for arc_group in arcs)),
        )
        order = np.argsort(positions, kind="stable")
        return _Lattice(
            positions[order],
            outputs[order],
            costs[order],
            ragged.lengths_to_bounds(np.bincount(positions)),
        )


def _viterbi(
    lattice: _Lattice, starts: np.ndarray, stops: np.ndarray, model: CharModel
) -> Iterator[np.ndarray]:
    """Yield the arcs on each segment's lowest-cost path. All segments advance together, one character per step."""
    positions, states, costs = (
        starts,
        np.zeros(len(starts), np.uint64),
        np.zeros(len(starts)),
    )
    backpointers, trellis = np.arange(len(starts)), []
    while len(positions):
        n_arcs = lattice.bounds[positions + 1] - lattice.bounds[positions]
        arcs = ragged.concat_ranges(lattice.bounds[positions], n_arcs)
        positions, stops, states, costs, backpointers = (
            np.repeat(values, n_arcs)
            for values in (positions + 1, stops, states, costs, backpointers)
        )
        outputs = lattice.outputs[arcs]
        states, surprisals = model.advance(
            states, np.where(outputs < 0, np.uint64(NOTHING), to_symbols(outputs))
        )
        costs += lattice.costs[arcs] + surprisals
        is_last = positions == stops
        states[is_last], surprisals = model.advance(
            states[is_last], np.full(is_last.sum(), BOUNDARY, np.uint64)
        )
        costs[is_last] += surprisals

        # Keep only the lowest-cost path for each (position, state).
        order = np.lexsort((costs, states, positions))
        best = order[
            np.append(
                True, (np.diff(positions[order]) != 0) | (np.diff(states[order]) != 0)
            )
        ]
        trellis.append((arcs[best], backpointers[best], np.flatnonzero(is_last[best])))
        backpointers = np.flatnonzero(~is_last[best])
        positions, stops, states, costs = (
            values[best[backpointers]] for values in (positions, stops, states, costs)
        )

    paths = np.empty(0, np.int64)
    for arcs, backpointers, completed_paths in reversed(trellis):
        paths = np.concatenate([paths, completed_paths])
        yield arcs[paths]
        paths = backpointers[paths]
