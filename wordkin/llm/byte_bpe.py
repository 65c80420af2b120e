"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches and without a shuffle.

The library merges characters, so each byte is mapped to a printable character, as in GPT-2. Decoding maps the
characters of each token back to bytes. A token may contain only part of a UTF-8 character: its offsets then cover the
whole character, and decoding returns partial characters at either end separately instead of corrupting them.

A null text or id list is treated as empty. Every row produces a result, including duplicates and rows with a null id.
"""

import base64
import codecs
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordkin.llm import documents, ragged, tasks
from wordkin.llm.tokenizing import Tokenizer

# GPT-2's pre-tokenization regex.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
ENCODED_SCHEMA = "doc_id LONG, ids ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>"


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: printable Latin-1 maps to itself, and the rest to code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(256 + i) for i, byte in enumerate(non_printable)
    }


class Vocabulary:
    """Byte-string tokens ranked by merge order, where a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PRETOKENIZE_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        byte_to_char = bytes_to_unicode()
        self.ids = {
            token.decode("latin-1").translate(byte_to_char): rank
            for token, rank in ranks.items()
        }
        # Ranks are per token but merges are per pair, so every valid split of a token becomes a merge with its rank.
        pairs = (
            (t[:i], t[i:])
            for t in sorted(self.ids, key=self.ids.get)
            for i in range(1, len(t))
        )
        merges = [
            (left, right)
            for left, right in pairs
            if left in self.ids and right in self.ids
        ]
        hf_tokenizer = tokenizers.Tokenizer(
            tokenizers.models.BPE(self.ids, merges, ignore_merges=True)
        )
        split = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "isolated")
        byte_level = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(
            [split, byte_level]
        )
        self.tokenizer = Tokenizer(hf_tokenizer.to_str())

    @classmethod
    def from_ranks_file(
        cls, path: str | Path, pattern: str = PRETOKENIZE_PATTERN
    ) -> "Vocabulary":
        """Load a file with a base64-encoded token and its rank on each line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id. Unused ids and a trailing entry for unknown ids map to U+FFFD."""
        char_to_byte = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(self.ids.values()) + 2)
        for token, rank in self.ids.items():
            tokens[rank] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's token ids, and the tokens' start and end offsets in code points."""
        ids, bounds = self.tokenizer.encode(texts)
        data, _ = ragged.from_binary(texts)
        byte_offsets = ragged.lengths_to_bounds(
            np.diff(ragged.from_binary(self._token_bytes)[1])[ids]
        )
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        char_offsets = np.zeros(len(is_continuation), np.int32)
        np.cumsum(~is_continuation[:-1], out=char_offsets[1:])
        char_offsets = char_offsets[byte_offsets]
        doc_starts = np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        columns = (
            ids.view(np.int32),
            char_offsets[:-1] - is_continuation[byte_offsets[:-1]] - doc_starts,
            char_offsets[1:] - doc_starts,
        )
        return tuple(ragged.to_lists(column, bounds) for column in columns)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._token_bytes) - 1
        data, offsets = ragged.from_binary(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        return ragged.to_binary(
            data,
            offsets[
                ragged.lengths_to_bounds(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents as ``(doc_id, ids, starts, ends)``. Token ``i`` spans code points ``starts[i]:ends[i]``."""
    shared_vocab = tasks.share(docs.sparkSession, vocabulary)
    return tasks.map_chunks(
        documents.texts(docs),
        lambda batch: (batch["doc_id"], *shared_vocab.value.encode(batch["text"])),
        ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, head, text, tail)``. The ids may be a slice of a longer sequence.

    ``head`` holds the continuation bytes of a character that started before the slice, and ``tail`` the bytes of an
    incomplete final character. One row's tail and the next row's head form the full character. Any other invalid UTF-8
    sequence, and any null or unknown id, becomes U+FFFD.
    """
    shared_vocab = tasks.share(encoded.sparkSession, vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], *zip(
            *map(
                _split_partial_utf8, shared_vocab.value.decode(batch["ids"]).to_pylist()
            )
        )

    id_lists = encoded.select(documents.doc_id(), col("ids").cast("array<long>"))
    return tasks.map_chunks(
        id_lists, decode_batch, "doc_id LONG, head BINARY, text STRING, tail BINARY"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, returning the columns of ``encode`` plus the ``decoded`` bytes."""
    shared_vocab = tasks.share(docs.sparkSession, vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> tuple:
        ids, starts, ends = shared_vocab.value.encode(batch["text"])
        return batch["doc_id"], ids, starts, ends, shared_vocab.value.decode(ids)

    return tasks.map_chunks(
        documents.texts(docs), round_trip_batch, f"{ENCODED_SCHEMA}, decoded BINARY"
    )


def _split_partial_utf8(data: bytes) -> tuple[bytes, str, bytes]:
    n_head = len(data[:3]) - len(data[:3].lstrip(CONTINUATION_BYTES))
    text, n_read = codecs.utf_8_decode(data[n_head:], "replace", False)
    return data[:n_head], text, data[n_head + n_read :]
