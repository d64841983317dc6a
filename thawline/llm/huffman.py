"""Canonical, length-limited Huffman codes for token ids, encoded and decoded one frame at a time."""

from __future__ import annotations

import numpy as np

from thawline.llm import arrays

BLOCK_TOKENS = 256
# Codes are decoded from a four-byte window, of which up to seven bits may precede the code.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits; up to {MAX_CODE_BITS} bits are supported"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages = np.empty(0, np.int64)
    is_leaf_by_level = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then token id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        slot_counts = 1 << (self._width - lengths[ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = arrays.lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        # Decoding table indexed by the lookahead bits. Entries hold the id, with its code length in the low five bits.
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: slot_counts.sum()] = np.repeat(
            ids << 5 | lengths[ids], slot_counts
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, most significant bit first. Return the payload and each block's bit offset."""
        offsets = arrays.lengths_to_offsets(self._lengths[ids])
        starts = offsets[:-1].view(np.uint64)
        word_pairs = np.add.reduceat(
            self._left_aligned[ids] >> (starts & 31), arrays.run_starts(starts >> 5)
        )
        words = np.zeros(len(word_pairs) + 1, np.uint64)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:BLOCK_TOKENS],
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        """Decode the independent blocks at bit positions ``block_offsets`` in lockstep, up to ``n_tokens`` ids."""
        padded = payload + bytes(4 * BLOCK_TOKENS)
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        bit_offsets = block_offsets.astype(np.int64)
        mask = (1 << self._width) - 1
        entries = np.empty((min(BLOCK_TOKENS, n_tokens), len(bit_offsets)), np.uint32)
        for entry in entries:
            entry[:] = self._table[
                (lookahead[bit_offsets >> 3] >> (32 - self._width - (bit_offsets & 7)))
                & mask
            ]
            bit_offsets += entry & 31
        return entries.T.ravel()[:n_tokens] >> 5
