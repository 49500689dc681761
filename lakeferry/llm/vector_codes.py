"""Quantized codes of rotated unit vectors, used to prune distant pairs with no false negatives.

A code has one byte per coordinate of one block, plus two bits per coordinate of the full vector that
flag whether it is above or below a band around zero. Rounding changes a difference by at most one
quantization step, clipping only reduces it, and coordinates on opposite sides of the band differ by at
least its width.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The int8 range covers four times the typical coordinate magnitude on either side of zero.
_STEPS_PER_BAND = 32


@dataclass(frozen=True)
class BlockCode:
    """Codec for one coordinate ``block`` of vectors with the given number of ``dimensions``."""

    dimensions: int
    block: slice

    def encode(self, vectors: np.ndarray) -> pa.Array:
        scaled = vectors * math.sqrt(self.dimensions)
        quantized = (
            np.rint(scaled[:, self.block] * _STEPS_PER_BAND)
            .clip(-127, 127)
            .astype(np.int8)
        )
        codes = np.hstack(
            [
                quantized.view(np.uint8),
                np.packbits(scaled > 0.5, axis=1),
                np.packbits(scaled < -0.5, axis=1),
            ]
        )
        fixed_width = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes.tobytes())]
        )
        return fixed_width.cast(pa.binary())

    def decode(self, codes: pa.Array) -> DecodedCodes:
        code_matrix = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        quantized, band_bits = np.hsplit(
            code_matrix, [self.block.stop - self.block.start]
        )
        return DecodedCodes(
            quantized.view(np.int8).astype(np.float64), *np.hsplit(band_bits, 2)
        )

    def possible_pairs(
        self,
        left: DecodedCodes,
        right: DecodedCodes,
        block_threshold: float,
        total_threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of pairs that may be within both the block and total squared distance thresholds."""
        radius = math.sqrt(
            block_threshold * self.dimensions
        ) * _STEPS_PER_BAND + math.sqrt(left.steps.shape[1])
        within_radius = within_squared_distance(
            left.steps, right.steps, math.ceil(radius**2)
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(within_radius), within_radius.shape[1]
        )
        opposite_bits = (left.above[left_idx] & right.below[right_idx]) | (
            left.below[left_idx] & right.above[right_idx]
        )
        is_candidate = (
            np.bitwise_count(opposite_bits).sum(axis=1)
            <= total_threshold * self.dimensions
        )
        return left_idx[is_candidate], right_idx[is_candidate]


@dataclass(frozen=True)
class DecodedCodes:
    """Quantized block coordinates and bit-packed above-band and below-band flags, one row per vector."""

    steps: np.ndarray
    above: np.ndarray
    below: np.ndarray


def within_squared_distance(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a pairwise mask of the left and right rows whose squared distance is at most ``threshold``."""
    products = left @ right.T
    products -= (right**2).sum(axis=1) / 2
    return products >= ((left**2).sum(axis=1, keepdims=True) - threshold) / 2
