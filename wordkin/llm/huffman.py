"""Length-limited canonical Huffman coding for arrays of token ids."""

from functools import cached_property

import numpy as np

from wordkin.llm import ragged

# A code plus an offset of up to seven bits must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Counts must be positive. On ties, the earlier symbol never gets the shorter code. A single symbol gets one bit.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_BITS}, and enough to tell {len(counts)} ids apart"
        )
    order = np.argsort(counts, kind="stable")
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        merge_order = np.argsort(weights, kind="stable")
        levels.append(merge_order < len(counts))
        packages = (
            weights[merge_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(counts) - 2, len(counts))
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[order[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given ids and code lengths. Codes are assigned in order of length, then id.

    Bits are written most significant first. Checkpoints store the bit offset of every ``block_ids``-th id, so blocks
    can be decoded independently: all together in a vectorized pass, or selectively for random access.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.uint32)
        self.lengths = lengths[order].astype(np.uint8)
        self.max_bits = int(lengths.max(initial=1))
        # Decoding table entries per code: the number of ``max_bits``-bit strings that start with it.
        self.shares = 1 << (self.max_bits - self.lengths.astype(np.int64))

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables that map each id to its code, left-aligned in a 64-bit word, and its code length."""
        codes = np.zeros(self.ids.max() + 1, np.uint64)
        lengths = np.zeros(self.ids.max() + 1, np.uint8)
        codes[self.ids] = ragged.lengths_to_bounds(self.shares)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self.max_bits)
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables that map each ``max_bits``-bit string to the id and length of its leading code."""
        return np.repeat(self.ids, self.shares), np.repeat(self.lengths, self.shares)

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids and return the bitstream and its checkpoints."""
        codes, lengths = (table.take(ids) for table in self._by_id)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = ragged.lengths_to_bounds(lengths)
        starts = offsets[:-1]
        # A code spans at most two consecutive 32-bit words, and consecutive code starts never skip a word.
        word_offsets = starts.astype(np.uint8) & 31
        codes >>= word_offsets
        word_pairs = np.bitwise_or.reduceat(
            codes, np.flatnonzero(np.append(True, word_offsets[1:] < word_offsets[:-1]))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: -(-offsets[-1] // 8)],
            starts[::block_ids].copy(),
        )

    def decode(
        self,
        bitstream: bytes,
        checkpoints: np.ndarray,
        block_ids: int,
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, n_skipped = divmod(start, block_ids)
        offsets = checkpoints[first_block : -(-stop // block_ids)].astype(np.int64)
        windows = np.ndarray(
            len(bitstream), ">u4", bitstream + bytes(3), strides=1
        ).astype(np.uint32)
        ids_by_prefix, lengths_by_prefix = self._by_prefix
        decoded = np.empty(
            (min(block_ids, n_skipped + stop - start), len(offsets)), np.uint32
        )
        for step_ids in decoded:
            # A partial final block reads past the end of the stream. The extra values are sliced off below.
            prefixes = windows.take(offsets >> 3, mode="clip") >> (
                32 - self.max_bits - (offsets & 7)
            )
            prefixes &= (1 << self.max_bits) - 1
            ids_by_prefix.take(prefixes, out=step_ids, mode="clip")
            offsets += lengths_by_prefix.take(prefixes, mode="clip")
        return decoded.T.ravel()[n_skipped : n_skipped + stop - start]
