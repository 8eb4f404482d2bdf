"""Run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza (2020), with matching statistics streamed as in
Boucher et al., "PHONI" (2021). Index size scales with the number of runs rather than bytes:
duplicate strings only lengthen existing runs. Each index is small; ``byte_repeats`` builds many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import pack_uint64_windows, lengths_to_offsets, run_offsets
from tripmart.llm.texts import from_bytes, to_bytes

# The eight byte values 0xF8-0xFF never occur in valid UTF-8.
_FIRST_SENTINEL_BYTE = 0xF8
# Three integers of this bit width fit in one 64-bit sort key.
_PACKED_BITS = 21


class RunLengthIndex:
    """An r-index over ``strings``, where ``copies`` gives each string's occurrence count.

    The strings are UTF-8 fragments, concatenated into one text at the positions in ``offsets``.
    Each is terminated by a unique sentinel so that matches cannot cross string boundaries.
    """

    def __init__(self, strings: pa.Array, copies: np.ndarray) -> None:
        terminated = pc.binary_join_element_wise(
            strings, _make_sentinels(len(strings)), b""
        )
        text, self.offsets = to_bytes(terminated)
        self.lengths = pc.binary_length(strings).to_numpy()
        windows = pack_uint64_windows(np.resize(text, len(text) + 8))[: len(text)]
        suffixes, ranks = _build_suffix_array(windows)
        # Cap counts at two, since further copies add no new matches.
        weights = np.minimum(copies, 2).astype(np.uint8)
        rows = lengths_to_offsets(np.repeat(weights, np.diff(self.offsets))[suffixes])
        self._mark_rows = rows[ranks[self.offsets[:-1] + self.lengths]]

        bwt = text[suffixes - 1]
        runs = run_offsets(bwt)
        self.symbols = bwt[runs[:-1]]
        self.run_starts = rows[runs]
        first_samples = suffixes[runs[:-1]]
        last_samples = suffixes[runs[1:] - 1]

        # Store run starts in a bit vector, so a rank query (popcount) maps a row to its run.
        is_start = np.zeros(64 * (rows[-1] // 64 + 1), bool)
        is_start[self.run_starts[1:]] = True
        self._start_bits = np.packbits(is_start).view(">u8").astype(np.uint64)
        self._starts_before = lengths_to_offsets(np.bitwise_count(self._start_bits))

        # LF mapping: a backward step maps each symbol's runs to contiguous rows, preserving order.
        by_symbol = np.argsort(self.symbols, kind="stable")
        shift, lcp_above, lcp_below = np.zeros((3, len(by_symbol)), np.int32)
        shift[by_symbol] = lengths_to_offsets(np.diff(self.run_starts)[by_symbol])[:-1]

        # After LF mapping, a run's last row is adjacent to the first row of that symbol's next run.
        prev_runs = by_symbol[:-1]
        next_runs = by_symbol[1:]
        lcp = 1 + _common_prefix_lengths(
            windows, last_samples[prev_runs], first_samples[next_runs]
        )
        lcp[self.symbols[prev_runs] != self.symbols[next_runs]] = 0
        lcp_above[next_runs] = lcp_below[prev_runs] = lcp
        first = self.run_starts[:-1]
        last = self.run_starts[1:] - 1
        self._runs = np.stack(
            [first, last, shift - first, lcp_above, lcp_below], axis=1, dtype=np.int32
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each text position.

        All strings are streamed through the BWT together, from last byte to first. A suffix shares
        its longest common prefix (LCP) with the row directly above or below it. Within a run both
        LCPs grow by one byte per step; at a run boundary, the new LCP comes from the samples.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        lengths = self.lengths[longest_first]
        row = self._mark_rows[longest_first]
        ends = self.offsets[longest_first] + lengths
        lcp_above = lcp_below = np.zeros(len(row), np.int32)
        match_lengths = np.zeros(self.offsets[-1], np.int32)
        for step in range(1, int(lengths[0]) + 1):
            num_active = np.count_nonzero(lengths >= step)
            row = row[:num_active]
            first, last, shift, first_lcp, last_lcp = self._runs.take(
                self._run_of(row), axis=0
            ).T
            lcp_above = np.where(row == first, first_lcp, lcp_above[:num_active] + 1)
            lcp_below = np.where(row == last, last_lcp, lcp_below[:num_active] + 1)
            match_lengths[ends[:num_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
            row = row + shift
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._start_bits.take(word_indices) >> (~rows & 63).view(
            np.uint64
        )
        return self._starts_before.take(word_indices) + np.bitwise_count(prefix_bits)


def _make_sentinels(count: int) -> pa.Array:
    """Build a unique sentinel per string by encoding its index in octal with non-UTF-8 bytes."""
    shifts = np.arange(0, count.bit_length(), 3)
    digits = (np.arange(count)[:, None] >> shifts & 7) + _FIRST_SENTINEL_BYTE
    return from_bytes(
        digits.astype(np.uint8).ravel(), np.arange(count + 1) * len(shifts)
    )


def _build_suffix_array(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse for a cyclic text using prefix doubling."""
    size, prefix_len = len(windows), 5
    ranks = np.empty(size, np.int32)
    rows = positions = np.arange(size)
    keys = (windows >> 64 - 8 * prefix_len).view(np.int64)
    while len(rows):
        keys, positions = _sort_keys_with_positions(
            keys, positions, packed=size < 1 << _PACKED_BITS
        )
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        ranks[positions] = group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << size.bit_length() | ranks.take(
            positions + prefix_len, mode="wrap"
        )
        prefix_len *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes, ranks


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray, packed: bool
) -> tuple[np.ndarray, ...]:
    """Sort keys and positions by key. When both fit in one integer (``packed``), sorting the
    packed values is several times faster than ``argsort``."""
    if packed:
        packed_keys = np.sort(keys << _PACKED_BITS | positions)
        return packed_keys >> _PACKED_BITS, packed_keys & (1 << _PACKED_BITS) - 1
    order = np.argsort(keys)
    return keys[order], positions[order]


def _common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct positions, comparing eight bytes at a time."""
    lengths = np.empty(len(left), np.int32)
    pairs, matched = np.arange(len(left)), 0
    while len(pairs):
        difference = (
            windows.take(left, mode="wrap") ^ windows.take(right, mode="wrap")
        ).byteswap()
        equal_bits = np.bitwise_count(~difference & difference - 1)
        lengths[pairs] = (equal_bits >> 3).astype(np.int32) + matched
        active = np.flatnonzero(difference == 0)
        pairs = pairs[active]
        left = left[active] + 8
        right = right[active] + 8
        matched = matched + 8
    return lengths
