"""Vectorized Unicode character classification and tokenization."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import hash_runs, run_lengths
from lakeferry.llm.batches import encode_texts

# No letters or digits are assigned beyond the first four Unicode planes.
_MAX_SCRIPT_CODE_POINT = 0x3FFFF
# Kana and Chinese characters are written without spaces, so each character is a separate token.
_UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))


class TokenKind:
    """Character and token categories. Plain integers let NumPy compare them without upcasting the array."""

    SPACE = 0
    WORD = 1
    NUMBER = 2
    SYMBOL = 3
    IDEOGRAPH = 4
    CAPITALISED = 5
    CAPITALS = 6


@dataclass(frozen=True)
class CodePointTables:
    """Lookup tables indexed by code point."""

    kind: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray


@cache
def alphabet() -> CodePointTables:
    """Build the code point lookup tables for this interpreter's Unicode version."""
    characters = list(map(chr, range(_MAX_SCRIPT_CODE_POINT + 1)))
    category = np.full(sys.maxunicode + 1, "C")
    category[: len(characters)] = [
        "Z" if char.isspace() else unicodedata.category(char)[0] for char in characters
    ]
    conditions = [category == "Z", np.isin(category, ["L", "M"]), category == "N"]
    kind = np.select(
        conditions,
        [TokenKind.SPACE, TokenKind.WORD, TokenKind.NUMBER],
        TokenKind.SYMBOL,
    ).astype(np.uint8)
    for first, last in _UNSPACED_RANGES:
        kind[first : last + 1] = TokenKind.IDEOGRAPH
    lower = np.arange(len(category), dtype=np.uint32)
    lower[: len(characters)] = [
        ord(char.casefold()[0] if char.isupper() else char) for char in characters
    ]
    lower[ord("ς")] = ord("σ")
    return CodePointTables(kind, category == "L", lower)


def concat_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-terminated texts as one code point array, with their start offsets and the final end offset."""
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return (
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(
            np.intp
        ),
        offsets,
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts. The tokens of text ``i`` span ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> Tokens:
        """Filter the tokens by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Tokens(
            self.hashes[indices],
            self.kinds[indices],
            np.searchsorted(indices, self.offsets),
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers such as ``1,250.5`` and runs of symbols.

    Token hashes are case-insensitive and computed after NFKC normalization. Token kinds record capitalization.
    """
    tables = alphabet()
    code_points, offsets = concat_code_points(
        [
            unicodedata.normalize("NFKC", text).replace("ß", "ss")
            for text in decode_texts(texts)
        ]
    )
    kinds = tables.kind.take(code_points)
    lower = tables.lower.take(code_points)

    between_digits = (
        np.flatnonzero(
            (kinds[:-2] == TokenKind.NUMBER) & (kinds[2:] == TokenKind.NUMBER)
        )
        + 1
    )
    kinds[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = TokenKind.NUMBER
    is_start = kinds == TokenKind.IDEOGRAPH
    is_start[0] = True
    is_start[1:] |= kinds[1:] != kinds[:-1]
    starts = np.flatnonzero(is_start)
    last_indices = starts + run_lengths(starts, len(code_points)) - 1

    kinds = kinds[starts]
    capitalized = np.flatnonzero(
        (kinds == TokenKind.WORD) & (lower[starts] != code_points[starts])
    )
    ends_lowercase = (
        lower[last_indices[capitalized]] == code_points[last_indices[capitalized]]
    )
    kinds[capitalized] = np.where(
        ends_lowercase, TokenKind.CAPITALISED, TokenKind.CAPITALS
    )
    return Tokens(
        hash_runs(lower, starts), kinds, np.searchsorted(starts, offsets)
    ).only(kinds != TokenKind.SPACE)
