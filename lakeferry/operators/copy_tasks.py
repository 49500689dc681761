"""Executor-side copy steps for one object or byte range. Memory use is one block, regardless of chunk size."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import wraps
from itertools import batched

import pyarrow as pa

from lakeferry.functions.crc32c import crc32c
from lakeferry.functions.digests import MultipartChecksum, MultipartEtag, PartMd5s
from lakeferry.functions.payloads import KMS_ENCRYPTION
from lakeferry.operators.copy_plan import MAX_PARTS
from lakeferry.sources.object_store import BLOCK_BYTES, ObjectStore
from lakeferry.sources.readable import Opener, OpenObject
from lakeferry.sources.staging import StagingArea

# Upload request headers for server-side encryption.
ENCRYPTION_HEADER = "x-amz-server-side-encryption"
KEY_HEADER = "x-amz-server-side-encryption-aws-kms-key-id"

WRITE_RETRIES = 3

_MAX_PARTS_PER_WRITE = 8192


class SourceError(OSError):
    """The source is unreadable or doesn't match its listing, so retrying the write won't help."""


def reported(step: Callable[..., dict]) -> Callable[..., dict]:
    """Time a step and capture its failure in ``err_message``, so that one object can't fail the whole job."""

    @wraps(step)
    def wrapper(self, **kwargs) -> dict:
        start_time = time.perf_counter()
        try:
            result = step(self, **kwargs)
        except (OSError, ValueError, pa.ArrowException) as error:
            result = {"err_message": f"{type(error).__name__}: {error}"}
        return {**result, "execution_time": time.perf_counter() - start_time}

    return wrapper


def _retry_on_write_failure(step: Callable[..., dict]) -> Callable[..., dict]:
    """Retry a step up to ``WRITE_RETRIES`` times on target store errors."""

    @wraps(step)
    def wrapper(self, **kwargs) -> dict:
        for _ in range(WRITE_RETRIES):
            try:
                return step(self, **kwargs)
            except (SourceError, FileNotFoundError):
                raise
            except OSError:
                time.sleep(self.retry_delay)
        return step(self, **kwargs)

    return wrapper


@dataclass(frozen=True)
class CopyTasks:
    """The steps of a copy. Each takes one row's columns as keyword arguments and returns its receipt columns."""

    open_source: Opener
    target: ObjectStore
    staging: StagingArea
    retry_delay: float

    @reported
    @_retry_on_write_failure
    def upload_whole(
        self,
        address: str | None,
        checksum: bool,
        encryption: str,
        kms_key_arn: str | None,
    ) -> dict:
        """Upload the entire source object to staging, regardless of its listed size."""
        md5, crc = hashlib.md5(), 0 if checksum else None
        with closing(
            SourceReader(self.open_source, address, self.retry_delay)
        ) as reader:
            ranges = _split_byte_range(0, reader.size(), BLOCK_BYTES)
            upload, stream = self.staging.create(
                _upload_headers(encryption, kms_key_arn)
            )
            with stream:
                for block in map(reader.read, ranges):
                    stream.write(block)
                    md5.update(block)
                    crc = crc32c(block, crc) if checksum else None
        metadata = self._stored(upload)
        if checksum:
            staged_crc = 0
            for block in self._stored_blocks(upload, 0, metadata["object_size"]):
                staged_crc = crc32c(block, staged_crc)
            _require(staged_crc == crc, "the written bytes don't match their checksum")
        digest = md5.hexdigest()
        return {**metadata, "content_md5": digest, "etag": digest, "crc32c": crc}

    @reported
    @_retry_on_write_failure
    def upload_segment(
        self,
        name: str,
        address: str | None,
        size: int,
        start: int,
        end: int,
        chunk_size: int,
        checksum: bool,
        encryption: str,
        kms_key_arn: str | None,
    ) -> dict:
        """Stage one worker's segment of consecutive parts, reading each part as a separate byte range.

        The receipt includes per-part MD5s, unless the object has too many parts for them to fit in a row.
        """
        md5s = bytearray()
        include_md5s = size <= MAX_PARTS * chunk_size
        multipart_crc = MultipartChecksum(chunk_size)
        part_hasher = PartMd5s(chunk_size, md5s.extend)
        ranges = (
            block_range
            for part in _split_byte_range(start, end, chunk_size)
            for block_range in _split_byte_range(*part, BLOCK_BYTES)
        )
        with closing(
            SourceReader(self.open_source, address, self.retry_delay)
        ) as reader:
            if reader.size() != size:
                raise SourceError(
                    f"the source is listed with {size} bytes but holds {reader.size()}"
                )
            upload, stream = self.staging.create_part(
                name, start, _upload_headers(encryption, kms_key_arn)
            )
            with stream:
                for batch in batched(
                    ranges, min(max(BLOCK_BYTES // chunk_size, 1), _MAX_PARTS_PER_WRITE)
                ):
                    block = b"".join(map(reader.read, batch))
                    stream.write(block)
                    if checksum:
                        multipart_crc.update(block)
                    if include_md5s:
                        part_hasher.update(block)
        part_hasher.close()
        return {
            "upload": upload,
            "crc32c": multipart_crc.end_segment(),
            "md5s": bytes(md5s) if include_md5s else None,
        }

    @reported
    @_retry_on_write_failure
    def join_segments(
        self,
        segments: list[dict],
        chunk_size: int,
        checksum: bool,
        encryption: str,
        kms_key_arn: str | None,
    ) -> dict:
        """Assemble an object from its already sorted segments, or return the first segment error."""
        for segment in segments:
            if segment["err_message"]:
                return {"err_message": segment["err_message"]}
        upload = segments[0]["upload"]
        if any(segment["upload"] != upload for segment in segments):
            upload, stream = self.staging.create(
                _upload_headers(encryption, kms_key_arn)
            )
            with stream:
                for segment in segments:
                    stream.writelines(
                        self._stored_blocks(
                            segment["upload"], 0, segment["end"] - segment["start"]
                        )
                    )

        # Verifying the assembled upload against the source checksums covers both the segment and final writes.
        md5 = hashlib.md5()
        etag = MultipartEtag(chunk_size)
        multipart_crc = MultipartChecksum(chunk_size)
        for segment in segments:
            digests = [md5, multipart_crc] if checksum else [md5]
            if segment["md5s"] is None:
                digests.append(etag)
            else:
                etag.add_md5s(segment["md5s"])
            for block in self._stored_blocks(upload, segment["start"], segment["end"]):
                for digest in digests:
                    digest.update(block)
            _require(
                multipart_crc.end_segment() == segment["crc32c"],
                "a written part doesn't match its checksum",
            )
        return {
            **self._stored(upload),
            "content_md5": md5.hexdigest(),
            "etag": etag.finish(),
            "crc32c": multipart_crc.total if checksum else None,
        }

    @reported
    def commit(self, upload: str, target_path: str, object_size: int) -> dict:
        """Rename a staged upload to its target path and verify the committed size."""
        self.target.commit(self.staging, upload, target_path)
        size = self.target.info(target_path).size
        _require(
            size == object_size,
            f"the target holds {size} of {object_size} bytes after its commit",
        )
        return {}

    @reported
    def confirm(
        self,
        target_path: str,
        object_size: int,
        content_md5: str,
        staged_at: int | None,
    ) -> dict:
        """Check by size, modification time and MD5 whether an interrupted run committed its staged upload."""
        file_info = self.target.info(target_path)
        if file_info.size != object_size or (file_info.mtime_ns or 0) < (
            staged_at or 0
        ):
            return {"committed": False}
        md5 = hashlib.md5()
        for block in self.target.blocks(target_path):
            md5.update(block)
        return {"committed": md5.hexdigest() == content_md5}

    def _stored(self, upload: str) -> dict:
        file_info = self.staging.system.get_file_info(upload)
        return {
            "upload": upload,
            "object_size": file_info.size,
            "staged_at": file_info.mtime_ns,
        }

    def _stored_blocks(self, upload: str, start: int, end: int) -> Iterator[bytes]:
        with self.staging.system.open_input_file(upload) as stream:
            for block_start, block_end in _split_byte_range(start, end, BLOCK_BYTES):
                yield stream.read_at(block_end - block_start, block_start)


class SourceReader:
    """Reads byte ranges of one object. A failed read is retried once on a new stream."""

    def __init__(
        self, open_source: Opener, address: str | None, retry_delay: float
    ) -> None:
        self._open = open_source
        self._address = address
        self._retry_delay = retry_delay
        self._stream: OpenObject | None = None

    def size(self) -> int:
        return self._with_retry(lambda stream: stream.size())

    def read(self, byte_range: tuple[int, int]) -> bytes:
        start, end = byte_range

        def read_range(stream: pa.NativeFile) -> bytes:
            data = stream.read_at(end - start, start)
            _require(len(data) == end - start, f"the source ends before byte {end}")
            return data

        return self._with_retry(read_range)

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def _with_retry(self, action: Callable):
        try:
            if self._stream is None:
                self._stream = self._open(self._address)
            return action(self._stream)
        except OSError as error:
            # Backing off helps when the store is busy or unreachable, but not when the object doesn't exist.
            time.sleep(0 if isinstance(error, FileNotFoundError) else self._retry_delay)
        try:
            self._stream = self._open(self._address)
            return action(self._stream)
        except OSError as error:
            raise SourceError(error) from error


def _split_byte_range(start: int, end: int, length: int) -> Iterator[tuple[int, int]]:
    return ((offset, min(offset + length, end)) for offset in range(start, end, length))


def _upload_headers(encryption: str, kms_key_arn: str | None) -> dict[str, str]:
    kms_headers = {KEY_HEADER: kms_key_arn} if encryption == KMS_ENCRYPTION else {}
    return {ENCRYPTION_HEADER: encryption, **kms_headers}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise OSError(message)
