"""Hashing and run-length utilities for NumPy arrays."""

from __future__ import annotations

import numpy as np

# SplitMix64 generator constants (all odd).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_SYMBOL_BITS = 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a 64-bit bijection that decorrelates similar inputs."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total array length."""
    return np.diff(starts, append=total_length)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_runs(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each run of bytes or code points by summing its (position, symbol) hashes."""
    keys = np.arange(len(symbols)) - np.repeat(
        starts, run_lengths(starts, len(symbols))
    )
    keys <<= _SYMBOL_BITS
    keys |= symbols
    return np.add.reduceat(mix64(keys), starts)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a signed 64-bit hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined).view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on random numbers."""
    values = np.sort(values)
    return values[run_starts(values)]
