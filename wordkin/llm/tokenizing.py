"""Batch tokenization using the ``tokenizers`` library."""

from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from wordkin.llm import ragged
from wordkin.llm.tasks import iter_chunks
from wordkin.llm.words import WordCache, split_before

ID_TYPE = "<u4"
BYTES_PER_CALL = 8 << 10
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# All sequences of four fragments are used to test whether tokenization depends on context across ``word_cuts`` splits.
PROBE_FRAGMENTS = ("an", "12", " ", "\n", ".", "'s")


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Mark splits before the last space or line feed preceding a word, and between a letter and ASCII punctuation."""
    is_boundary = np.zeros(len(data), bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    can_start_word = (np.arange(256) > ord(" ")) & ~np.isin(
        np.arange(256), UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[spaces] = can_start_word[data[spaces + 1]]
    is_boundary[1:] |= _in_char_range(data[:-1] | 0x20, "a", "z") & (
        _in_char_range(data[1:], "!", "/") | _in_char_range(data[1:], ":", "@")
    )
    return is_boundary


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


class Tokenizer:
    """A caching tokenizer that encodes only uncached words, yet produces the same ids as encoding whole texts.

    Per-word caching is valid for tokenizers that pre-tokenize on whitespace and punctuation, such as GPT-2 and CLIP.
    Those that fail a probe for this fall back to encoding whole texts. Special tokens are never added, and
    special-token strings in the input are treated as plain text.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a ``tokenizer.json`` file. It only needs to exist on the machine that submits the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @property
    def greatest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and row bounds, appending ``end_id`` to each text if given. Texts must be non-null."""
        words = split_before(
            texts,
            word_cuts if self._splits_words else lambda data: np.zeros(len(data), bool),
        )
        encoded = words.substitute(
            self._memo.look_up(words.distinct, self._encode_each)
        )
        ids, bounds = ragged.from_binary(encoded, ID_TYPE)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        backend = tokenizers.Tokenizer.from_str(self.definition)
        backend.no_padding()
        backend.no_truncation()
        backend.encode_special_tokens = True
        return backend

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    @cached_property
    def _splits_words(self) -> bool:
        probe_texts = pa.array(
            ["".join(parts) for parts in product(PROBE_FRAGMENTS, repeat=4)]
        )
        words = split_before(probe_texts, word_cuts)
        return words.substitute(self._encode_each(words.distinct)).equals(
            self._encode_each(probe_texts)
        )

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for chunk in iter_chunks(strings, BYTES_PER_CALL):
            encoding = self._library.encode(
                chunk.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return ragged.to_binary(
            np.concatenate(ids), ragged.lengths_to_bounds(np.concatenate(lengths))
        )
