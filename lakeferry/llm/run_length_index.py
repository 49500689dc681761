"""A run-length compressed Burrows-Wheeler transform (BWT) index over the passages in one task.

The BWT of repetitive text has long runs of equal bytes. The index stores a few integers per run,
including a suffix array sample at the run's end; see Gagie, Navarro and Prezza, "Fully Functional Suffix
Trees and Optimal Text Searching in BWT-Runs Bounded Space" (2020), and Bannai, Gagie and I, "Refining
the r-index" (2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import run_lengths, run_starts
from lakeferry.llm.batches import concat_text_bytes

_SEPARATOR = -1


class MatchingStatistics(NamedTuple):
    """Per text position: its suffix array row, the previous row's text position, and their common prefix length."""

    rows: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An index over concatenated passages, each terminated by a unique separator."""

    def __init__(self, passages: Sequence[bytes]):
        self._data, self.offsets = concat_text_bytes(passages)
        self._ends = self.offsets[1:] - 1
        self._symbols = self._data.astype(np.int16)
        self._symbols[self._ends] = _SEPARATOR
        suffix_array = _build_suffix_array(self._data, self._ends)
        bwt = self._symbols[suffix_array - 1]

        self._run_starts = run_starts(bwt)
        run_heads = bwt[self._run_starts]
        lengths = run_lengths(self._run_starts, len(bwt))
        end_samples = suffix_array[self._run_starts + lengths - 1]
        # The LF mapping orders runs by symbol, with each run starting in the row after the previous run's end.
        order = np.argsort(run_heads, kind="stable")
        self._run_targets = np.empty_like(order)
        self._run_targets[order] = np.cumsum(lengths[order]) - lengths[order]
        prev_runs = np.roll(order, 1)
        self._run_pointers = np.empty_like(order)
        self._run_pointers[order] = np.where(
            run_heads[prev_runs] == _SEPARATOR,
            self._ends[-1],
            end_samples[prev_runs] - 1,
        )

    @property
    def run_count(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self, max_length: int) -> MatchingStatistics:
        """Compute matching statistics by scanning all passages right to left; lengths are capped at ``max_length``.

        Within a run, the match is extended by the byte just read. At a run's first row, it restarts from
        the end sample of the previous run of that byte.
        """
        rows = np.zeros(len(self._data), np.int64)
        pointers = np.zeros(len(self._data), np.int64)
        passage_lengths = self._ends - self.offsets[:-1]
        row = np.argsort(-passage_lengths)
        position = self._ends[row]
        pointer = self._ends[row - 1]
        for num_active in np.searchsorted(
            -passage_lengths[row], -np.arange(passage_lengths.max())
        ).tolist():
            row = row[:num_active]
            position = position[:num_active] - 1
            run = self._run_starts.searchsorted(row, side="right") - 1
            run_offset = row - self._run_starts[run]
            pointer = np.where(
                run_offset, pointer[:num_active] - 1, self._run_pointers[run]
            )
            row = self._run_targets[run] + run_offset
            rows[position], pointers[position] = row, pointer

        same_byte = (self._symbols == self._symbols[pointers]) & (
            self._symbols != _SEPARATOR
        )
        restarts = np.flatnonzero(~same_byte | (pointers != np.roll(pointers, -1) - 1))
        match_ends = restarts + self._common_prefixes(
            restarts, pointers[restarts], max_length
        )
        lengths = np.repeat(match_ends, np.diff(restarts, prepend=-1)) - np.arange(
            len(rows)
        )
        return MatchingStatistics(rows, pointers, np.minimum(lengths, max_length))

    def repeats(self, width: int) -> np.ndarray:
        """Return a mask of the text positions whose ``width``-byte substring also occurs at an earlier position."""
        rows, pointers, lengths = self.matching_statistics(width)
        matches = np.flatnonzero(lengths >= width)
        matches = matches[_fast_argsort(rows[matches])]
        # Matches in consecutive rows are occurrences of the same substring; the first points to one more occurrence.
        group_starts = run_starts(rows[matches] - np.arange(len(matches)))
        predecessors = pointers[matches[group_starts]]
        is_repeat = np.zeros(len(rows), bool)
        is_repeat[matches] = is_repeat[predecessors] = True
        is_repeat[
            np.minimum(predecessors, np.minimum.reduceat(matches, group_starts))
        ] = False
        return is_repeat

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return each position pair's common prefix length within passage bounds, comparing eight bytes at a time."""
        remaining_bytes = np.repeat(self._ends, np.diff(self.offsets)) - np.arange(
            len(self._data)
        )
        limits = np.minimum(
            np.minimum(remaining_bytes[left], remaining_bytes[right]), max_length
        )
        words = np.ndarray(
            len(self._data), "<u8", np.pad(self._data, (0, 8)), strides=(1,)
        )
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        while len(active):
            matched_bytes = lengths[active]
            diff_bits = (
                words[left[active] + matched_bytes]
                ^ words[right[active] + matched_bytes]
            )
            lengths[active] = (
                matched_bytes + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            )
            active = active[(diff_bits == 0) & (matched_bytes + 8 < limits[active])]
        return np.minimum(lengths, limits)


def _build_suffix_array(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    symbols = data.astype(np.int64) + len(separators)
    symbols[separators] = np.arange(len(separators))
    keys = symbols * (len(separators) + 256) + np.roll(symbols, -1)
    suffix_array = np.empty(len(data), np.int32)
    ranks = np.empty(len(data), np.int32)
    rows = tied = np.arange(len(data))
    prefix_length = 2
    while len(tied):
        order = _fast_argsort(keys)
        tied = tied[order]
        group_starts = run_starts(keys[order])
        group_sizes = run_lengths(group_starts, len(tied))
        suffix_array[rows], ranks[tied] = tied, np.repeat(
            rows[group_starts], group_sizes
        )
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        rows = rows[still_tied]
        tied = tied[still_tied]
        group_sizes = group_sizes[group_sizes > 1]
        keys = (
            np.repeat(np.arange(len(group_sizes)) * len(data), group_sizes)
            + ranks[tied + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys, using a much faster sort of packed key-index pairs when they fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed
