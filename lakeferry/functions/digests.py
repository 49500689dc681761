"""Object store checksums and ETags for binary columns and byte streams.

The digest of a multipart upload is computed from its part digests rather than directly from its content.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.crc32c import crc32c, part_crcs
from lakeferry.session import ship_package


def crc_to_base64(crc: Column) -> Column:
    """Base64-encode a CRC as four big-endian bytes."""
    return F.base64(F.unhex(F.lpad(F.hex(crc), 8, "0")))


def content_crc32c(content: Column | str) -> Column:
    """Compute the unsigned CRC32C of a binary column."""
    return _apply_arrow_udf(_content_crcs, "bigint", content)


def part_digests(content: Column | str, part_size: Column) -> Column:
    """Compute the CRC32C and hex MD5 of each part of a binary column. Null content yields an empty array."""
    return _apply_arrow_udf(
        _part_digests, "array<struct<crc32c: bigint, md5: string>>", content, part_size
    )


def multipart_etag(content: Column | str, part_size: Column) -> Column:
    """Compute the multipart upload ETag of a binary column."""
    return _apply_arrow_udf(_multipart_etags, "string", content, part_size)


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *args: Column | str
) -> Column:
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)(*args)


def _content_crcs(contents: pa.Array) -> pa.Array:
    return pa.array(
        [crc32c(value.as_buffer()) if value.is_valid else None for value in contents],
        pa.int64(),
    )


def _part_digests(contents: pa.Array, part_sizes: pa.Array) -> pa.Array:
    offsets, crcs, md5s = [0], [], []
    for value, part_size in zip(contents, part_sizes.to_pylist()):
        data = memoryview(value.as_buffer() or b"")
        crcs += part_crcs(data, part_size).tolist()
        md5s += map(bytes.hex, _part_md5s(data, part_size))
        offsets.append(len(crcs))
    parts = pa.StructArray.from_arrays(
        [pa.array(crcs, pa.int64()), pa.array(md5s, pa.string())], ["crc32c", "md5"]
    )
    return pa.ListArray.from_arrays(offsets, parts)


def _multipart_etags(contents: pa.Array, part_sizes: pa.Array) -> pa.Array:
    etags = [None] * len(contents)
    for row_index, (value, part_size) in enumerate(
        zip(contents, part_sizes.to_pylist())
    ):
        if value.is_valid:
            etag = MultipartEtag(part_size)
            etag.update(value.as_buffer())
            etags[row_index] = etag.finish()
    return pa.array(etags, pa.string())


def _part_md5s(data: memoryview, part_size: int) -> Iterator[bytes]:
    return (
        hashlib.md5(data[start : start + part_size]).digest()
        for start in range(0, len(data), part_size)
    )


class _MultipartDigest(ABC):
    """Base class that splits a byte stream into fixed-size parts, regardless of input chunk size."""

    def __init__(self, part_size: int) -> None:
        self.part_size = part_size
        self._open_bytes = 0

    def update(self, data: bytes) -> None:
        remaining = memoryview(data)
        while remaining:
            if self._open_bytes == 0 and len(remaining) >= self.part_size:
                consumed = len(remaining) - len(remaining) % self.part_size
                self._add_parts(remaining[:consumed])
            else:
                consumed = min(len(remaining), self.part_size - self._open_bytes)
                self._extend_part(remaining[:consumed])
                self._open_bytes += consumed
                if self._open_bytes == self.part_size:
                    self._end_part()
            remaining = remaining[consumed:]

    def _end_part(self) -> None:
        if self._open_bytes:
            self._close_part()
            self._open_bytes = 0

    @abstractmethod
    def _add_parts(self, data: memoryview) -> None:
        """Process one or more complete parts."""

    @abstractmethod
    def _extend_part(self, data: memoryview) -> None:
        """Update the current part's digest with ``data``."""

    @abstractmethod
    def _close_part(self) -> None:
        """Finalize the current part and add it to the overall digest."""


class PartMd5s(_MultipartDigest):
    """Computes the MD5 of each part of a stream and passes the raw digests to ``callback`` in order."""

    def __init__(self, part_size: int, callback: Callable[[bytes], None]) -> None:
        super().__init__(part_size)
        self._receive = callback
        self._part = hashlib.md5()

    def close(self) -> None:
        """Finalize the last part, which may be shorter than ``part_size``."""
        self._end_part()

    def _add_parts(self, data: memoryview) -> None:
        for digest in _part_md5s(data, self.part_size):
            self._receive(digest)

    def _extend_part(self, data: memoryview) -> None:
        self._part.update(data)

    def _close_part(self) -> None:
        self._receive(self._part.digest())
        self._part = hashlib.md5()


class MultipartEtag(PartMd5s):
    """Computes a multipart ETag: the MD5 of the concatenated part MD5s, followed by ``-`` and the part count."""

    def __init__(self, part_size: int) -> None:
        super().__init__(part_size, self.add_md5s)
        self._total, self._parts = hashlib.md5(), 0

    def add_md5s(self, md5s: bytes) -> None:
        """Update the ETag with the concatenated MD5 digests of completed parts."""
        self._total.update(md5s)
        self._parts += len(md5s) // self._total.digest_size

    def finish(self) -> str:
        self.close()
        return f"{self._total.hexdigest()}-{self._parts}"


class MultipartChecksum(_MultipartDigest):
    """Computes the CRC32C of a stream's big-endian part CRC32Cs, both overall and per segment of whole parts."""

    def __init__(self, part_size: int) -> None:
        super().__init__(part_size)
        self.total = self._segment = self._part = 0

    def end_segment(self) -> int:
        """Finalize the current segment and return the checksum of the parts added since the last call."""
        self._end_part()
        checksum, self._segment = self._segment, 0
        return checksum

    def _add_parts(self, data: memoryview) -> None:
        self._add_crcs(part_crcs(data, self.part_size).tobytes())

    def _extend_part(self, data: memoryview) -> None:
        self._part = crc32c(data, self._part)

    def _close_part(self) -> None:
        self._add_crcs(self._part.to_bytes(4, "big"))
        self._part = 0

    def _add_crcs(self, crcs: bytes) -> None:
        self.total, self._segment = crc32c(crcs, self.total), crc32c(
            crcs, self._segment
        )
