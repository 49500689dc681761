"""Reversible encoding of object keys as paths that are valid on any file system.

Keys may contain any character or have empty or very long segments, and ``a`` and ``a/b`` can both exist.
Segments are percent-encoded, leaving ``~`` and ``+`` available as markers for the remaining cases:

- Folder names contain no dots, while file names have an inner dot or end in ``~``, so they never collide.
- A file name also ends in ``~`` if Spark would decompress or skip the file because of its extension.
- An empty folder name is encoded as ``~~``.
- A segment that is too long is split across subfolders, with ``+`` as the continuation marker.
- If the full path would be too long, ``@`` and a digest replace the deepest folders or the file name.
  The file stays under its remaining parent folders, and a hidden sidecar file stores its key.

Ordinary keys such as ``lake/orders/day=2024-01-01/part-0.csv`` are unchanged.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from functools import lru_cache
from urllib.parse import quote, unquote

_MAX_SEGMENT_LENGTH = 240
_MAX_FOLDER_LENGTH = 3300
_MAX_NAME_LENGTH = 3600
_DIGEST_PREFIX = "@"
_RESERVED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
    ".crc",
    "._copying_",
)
_SAFE_KEY_PATTERN = re.compile(
    rf"(?:[\w=-]{{1,{_MAX_SEGMENT_LENGTH}}}/)*+(?=.+\..)[\w=.-]{{1,{_MAX_SEGMENT_LENGTH}}}",
    re.ASCII,
)


@lru_cache(maxsize=16_384)
def encode_folder(folder: str) -> str:
    encoded = "/".join(
        _fold(_quote(segment).replace(".", "%2E") or "~~")
        for segment in folder.split("/")
    )
    return (
        encoded
        if len(encoded) <= _MAX_FOLDER_LENGTH
        else posixpath.join(
            posixpath.dirname(encoded[:_MAX_FOLDER_LENGTH]), _digest(folder)
        )
    )


def encode_path(path: str) -> str:
    """Encode an object key as a file path."""
    if (
        len(path) <= _MAX_FOLDER_LENGTH
        and _SAFE_KEY_PATTERN.fullmatch(path)
        and not path.lower().endswith(_RESERVED_EXTENSIONS)
    ):
        return path
    return _escape_path(path)


def _escape_path(path: str) -> str:
    folder, separator, basename = path.rpartition("/")
    directory = encode_folder(folder) if separator else ""
    has_safe_extension = "." in basename[1:-1] and not basename.lower().endswith(
        _RESERVED_EXTENSIONS
    )
    encoded = posixpath.join(
        directory, _fold(_quote(basename) + ("" if has_safe_extension else "~"))
    )
    return (
        posixpath.join(directory, f"{_digest(path)}~")
        if len(encoded) > _MAX_NAME_LENGTH or is_digest(directory)
        else encoded
    )


def is_digest(encoded_path: str) -> bool:
    """Return whether a path ends in a digest and therefore can't be decoded."""
    return posixpath.basename(encoded_path).startswith(_DIGEST_PREFIX)


def key_sidecar_path(encoded_path: str) -> str:
    """Return the path of the hidden sidecar that stores a digest-named file's original key."""
    return posixpath.join(
        posixpath.dirname(encoded_path), f".{posixpath.basename(encoded_path)}"
    )


def is_key_sidecar(encoded_path: str) -> bool:
    return posixpath.basename(encoded_path).startswith(f".{_DIGEST_PREFIX}")


def decode_path(encoded_path: str) -> str:
    return unquote(encoded_path.replace("+/", "").replace("~", ""))


def _digest(text: str) -> str:
    return _DIGEST_PREFIX + hashlib.sha256(text.encode()).hexdigest()


def _quote(segment: str) -> str:
    return quote(segment, safe="=").replace("~", "%7E")


def _fold(segment: str) -> str:
    return "+/~".join(
        segment[start : start + _MAX_SEGMENT_LENGTH]
        for start in range(0, len(segment), _MAX_SEGMENT_LENGTH)
    )
