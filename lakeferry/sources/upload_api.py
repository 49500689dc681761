"""Object store upload API, which unlike a file system accepts checksums and encryption keys."""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from lakeferry.functions.crc32c import crc32c
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.staging import StagingArea

_ENCRYPTION_FIELDS = ("ServerSideEncryption", "SSEKMSKeyId")


class UploadClient(Protocol):
    """The subset of the S3 API needed for uploads. Requests and responses use S3 field names."""

    def head_object(self, **request) -> dict: ...

    def put_object(self, **request) -> dict: ...

    def create_multipart_upload(self, **request) -> dict: ...

    def upload_part(self, **request) -> dict: ...

    def complete_multipart_upload(self, **request) -> dict: ...

    def abort_multipart_upload(self, **request) -> dict: ...


def compute_upload_checksum(content: bytes) -> str:
    """Return the base64-encoded CRC32C checksum used in upload requests."""
    return base64.b64encode(crc32c(content).to_bytes(4)).decode()


@dataclass(frozen=True)
class SimulatedUploadClient:
    """A directory-backed `UploadClient` for testing jobs.

    Verifies checksums and records encryption key IDs, but does not encrypt data.
    Incomplete uploads are stored in ``staging`` and deleted with it.
    """

    store: ObjectStore
    staging: StagingArea

    def head_object(self, **request) -> dict:
        with self.store.open(
            _get_metadata_path(f"{request['Bucket']}/{request['Key']}")
        ) as stream:
            return json.loads(stream.read())

    def put_object(self, **request) -> dict:
        return self._commit(
            request,
            [_get_verified_body(request)],
            hashlib.md5(request["Body"]).hexdigest(),
        )

    def create_multipart_upload(self, **request) -> dict:
        return {"UploadId": self._staged([json.dumps(request).encode()])}

    def upload_part(self, **request) -> dict:
        self.staging.commit(
            self._staged([_get_verified_body(request)]),
            f"{request['UploadId']}.{request['PartNumber']}",
        )
        return {"ETag": hashlib.md5(request["Body"]).hexdigest()}

    def complete_multipart_upload(self, **request) -> dict:
        upload_id = request["UploadId"]
        parts = request["MultipartUpload"]["Parts"]
        digest = hashlib.md5(
            b"".join(bytes.fromhex(part["ETag"]) for part in parts)
        ).hexdigest()
        chunks = (self._read(f"{upload_id}.{part['PartNumber']}") for part in parts)
        return self._commit(
            json.loads(self._read(upload_id)), chunks, f"{digest}-{len(parts)}"
        )

    def abort_multipart_upload(self, **request) -> dict:
        return {}

    def _commit(self, request: dict, chunks: Iterable[bytes], etag: str) -> dict:
        path = f"{request['Bucket']}/{request['Key']}"
        staged_path = self._staged(chunks)
        metadata = {
            "ContentLength": self.staging.system.get_file_info(staged_path).size,
            "ETag": f'"{etag}"',
        }
        metadata |= {field: request.get(field) for field in _ENCRYPTION_FIELDS}
        self.store.commit(self.staging, staged_path, path)
        self.store.commit(
            self.staging,
            self._staged([json.dumps(metadata).encode()]),
            _get_metadata_path(path),
        )
        return metadata

    def _staged(self, chunks: Iterable[bytes]) -> str:
        staged_path, stream = self.staging.create()
        with stream:
            stream.writelines(chunks)
        return staged_path

    def _read(self, path: str) -> bytes:
        with self.staging.system.open_input_file(path) as stream:
            return stream.read()


def _get_metadata_path(path: str) -> str:
    """Return an object's metadata path, sharded across 256 directories because mirroring the key tree is costly."""
    digest = hashlib.sha256(path.encode()).hexdigest()
    return f"_heads/{digest[:2]}/{digest[2:]}.json"


def _get_verified_body(request: dict) -> bytes:
    if compute_upload_checksum(request["Body"]) != request["ChecksumCRC32C"]:
        raise OSError("the uploaded bytes don't match their checksum")
    return request["Body"]
