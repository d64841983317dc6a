"""Run-length compressed Burrows-Wheeler transform (BWT) index of a shard's texts (Gagie, Navarro and Prezza 2020)."""

from __future__ import annotations

import numpy as np

from thawline.llm import arrays

_TERMINATOR = 0
_SYMBOLS_PER_WORD = 4


def build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. No suffix may be a prefix of another.

    Each pass packs as many ranks as fit into a sort key. Later passes use merge sort, which is faster on nearly sorted
    keys.
    """
    order, prefix_length = np.arange(len(ranks)), 1
    while True:
        bits = int(ranks.max()).bit_length() or 1
        keys = ranks.copy()
        for offset in range(prefix_length, prefix_length * (63 // bits), prefix_length):
            keys <<= bits
            keys[:-offset] |= ranks[offset:]
        keys = keys[order]
        permutation = np.argsort(
            keys, kind="stable" if prefix_length > 8 else "quicksort"
        )
        order = order[permutation]
        is_new_key = arrays.change_mask(keys[permutation])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key) - 1
        prefix_length *= 63 // bits


class RunIndex:
    """Index that stores the BWT as runs and samples the suffix array only at the end of each run.

    Positions refer to the concatenated texts, each followed by one terminator; ``offsets`` holds their start positions.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n_texts = len(offsets) - 1
        self.offsets = offsets + np.arange(n_texts + 1)
        self._text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
        ranks = self._text.astype(np.int64) + n_texts
        ranks[self.offsets[1:] - 1] = np.arange(n_texts)
        suffix_array = build_suffix_array(ranks)

        bwt = self._text[suffix_array - 1]
        self.run_starts = arrays.run_starts(bwt)
        self._run_symbols = bwt[self.run_starts]
        run_ends = np.append(self.run_starts[1:], len(bwt))
        by_symbol = np.argsort(self._run_symbols, kind="stable")
        # LF-mapping keeps a run contiguous and places it directly after the preceding run in symbol order.
        self._run_targets, self._sample_above = np.empty((2, len(by_symbol)), np.int64)
        self._run_targets[by_symbol] = arrays.lengths_to_offsets(
            (run_ends - self.run_starts)[by_symbol]
        )[:-1]
        # Terminators sort in text order, so the last one is the predecessor of the first non-terminator suffix.
        samples = np.where(
            self._run_symbols == _TERMINATOR,
            len(suffix_array),
            suffix_array[run_ends - 1],
        )
        self._sample_above[by_symbol] = np.roll(samples[by_symbol], 1)

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of positions, capped at ``limit``."""
        words = arrays.sliding_uint64(self._text.view(np.uint8))[::2]
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            n_matched = lengths[active]
            diff_bits = (
                words[left[active] + n_matched] ^ words[right[active] + n_matched]
            )
            lengths[active] = (
                n_matched + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 16
            )
            active = active[
                (diff_bits == 0) & (n_matched + _SYMBOLS_PER_WORD < limit[active])
            ]
        return np.minimum(lengths, limit)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All texts are traversed backwards through the index in lockstep. Within a run, the match extends by one symbol.
        Only at the start of a run does it jump to a sampled run end and need its length recomputed.
        """
        ends = self.offsets[1:] - 1
        match_starts = np.arange(len(self._text))
        match_ends = np.full(len(self._text), len(self._text))
        row = np.arange(len(ends))
        position = ends
        match_start = np.roll(ends, 1)
        jumps = []
        while len(row):
            run = np.searchsorted(self.run_starts, row, "right") - 1
            is_active = self._run_symbols[run] != _TERMINATOR
            run, run_offset, position = (
                run[is_active],
                (row - self.run_starts[run])[is_active],
                position[is_active] - 1,
            )
            row = self._run_targets[run] + run_offset
            match_starts[position] = match_start = (
                np.where(
                    run_offset == 0, self._sample_above[run], match_start[is_active]
                )
                - 1
            )
            jumps.append(position[run_offset == 0])

        jump_positions = np.concatenate(jumps)
        suffix_lengths = np.repeat(np.arange(len(jumps)) + 1, list(map(len, jumps)))
        match_ends[ends], match_ends[jump_positions] = (
            ends,
            jump_positions
            + self._common_length(
                jump_positions, match_starts[jump_positions], suffix_lengths
            ),
        )
        return match_starts, np.minimum.accumulate(match_ends[::-1])[::-1] - np.arange(
            len(match_starts)
        )

    def repeats(self, length: int) -> np.ndarray:
        """Return a mask of positions whose next ``length`` bytes also occur at an earlier position."""
        match_starts, lengths = self.matching_statistics()
        positions = np.arange(len(match_starts))
        matched = np.flatnonzero(lengths >= length)
        # Matches of at least ``length`` chain a substring's occurrences together. Find each root by pointer jumping.
        roots = np.where(lengths >= length, match_starts, positions)
        active = matched
        while len(active):
            roots[active] = ancestors = roots[roots[active]]
            active = active[roots[ancestors] != ancestors]
        earliest = positions.copy()
        np.minimum.at(earliest, roots[matched], matched)
        return positions > earliest[roots]
