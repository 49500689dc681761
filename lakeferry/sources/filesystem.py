"""URI-based file system helpers for the small metadata files that jobs store alongside their data."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems with a flat namespace, where a folder is only a key prefix.
_FLAT_FILE_SYSTEMS = {"s3", "gcs"}
_LOCAL = fs.LocalFileSystem()
_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)


def to_absolute_location(location: str) -> str:
    """Normalize a location to a URI or absolute path, so it resolves identically in every process."""
    if not _URI_PATTERN.fullmatch(location):
        return os.path.abspath(location)
    return location if location.endswith("://") else location.rstrip("/")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a file system and a path within it. As in Spark, nothing is percent-decoded."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match is None:
        return _LOCAL, os.path.abspath(location)
    scheme, authority, path = uri_match.groups(default="")
    if scheme == "file":
        return _LOCAL, path
    system, base_path = _connect(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}")
    return system, base_path.rstrip("/") + path


@lru_cache(maxsize=64)
def _connect(endpoint: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(endpoint)


def supports_directories(system: fs.FileSystem) -> bool:
    return system.type_name not in _FLAT_FILE_SYSTEMS


def create_parent_dir(system: fs.FileSystem, path: str) -> None:
    if supports_directories(system):
        system.create_dir(posixpath.dirname(path))


def exists(location: str) -> bool:
    system, path = resolve(location)
    return system.get_file_info(path).type != fs.FileType.NotFound


def list_directory(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """List a folder non-recursively. Locally mounted folders are streamed; Arrow lists all others eagerly."""
    if type(system) is not fs.LocalFileSystem or not os.path.isdir(folder):
        yield from system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            # Skip broken symlinks and files deleted during the listing.
            with suppress(FileNotFoundError):
                stat_result, file_type = entry.stat(), (
                    fs.FileType.File if entry.is_file() else fs.FileType.Unknown
                )
                file_type = fs.FileType.Directory if entry.is_dir() else file_type
                yield fs.FileInfo(
                    entry.path,
                    file_type,
                    mtime_ns=stat_result.st_mtime_ns,
                    size=stat_result.st_size,
                )


def list_child_names(folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or an empty list if it doesn't exist."""
    system, path = resolve(folder)
    entries = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith(("_", "."))
    )


def move_file(source: str, target: str) -> None:
    system, source_path = resolve(source)
    target_path = resolve(target)[1]
    create_parent_dir(system, target_path)
    system.move(source_path, target_path)


def write_bytes(location: str, data: bytes) -> None:
    """Write a file atomically, so readers never see partial content."""
    system, path = resolve(location)
    create_parent_dir(system, path)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    with system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    system.move(temp_path, path)


def write_json(location: str, document: dict) -> None:
    write_bytes(location, json.dumps(document, indent=1).encode())


def read_json(location: str) -> dict | None:
    """Parse a JSON file, or return None if it doesn't exist."""
    system, path = resolve(location)
    try:
        with system.open_input_stream(path, compression=None) as stream:
            return json.loads(stream.read())
    except FileNotFoundError:
        return None
