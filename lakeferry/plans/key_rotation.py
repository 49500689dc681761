"""Rotates a mirror to one KMS key by re-uploading objects that don't use it through the store's native API."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import closing, suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div, utc_now
from lakeferry.functions.payloads import KMS_ENCRYPTION
from lakeferry.operators.copy_plan import (
    FAILED,
    MAX_PARTS,
    MIN_PART_SIZE,
    SIZE_MATCHED,
    SIZE_MISMATCHED,
)
from lakeferry.operators.copy_tasks import (
    WRITE_RETRIES,
    SourceError,
    SourceReader,
    reported,
)
from lakeferry.operators.copying import RETRY_DELAY
from lakeferry.operators.mirror import MIRROR_PREFIX
from lakeferry.plans.listing import StoredListing
from lakeferry.scaling import materialize, estimate_task_count, with_task_results
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects
from lakeferry.sources.readable import Opener
from lakeferry.sources.upload_api import UploadClient, compute_upload_checksum

_HEAD_RESULT_SCHEMA = "confirmed struct<size: bigint, etag: string, encryption: string, kms_key_arn: string>, err_message string"
_PART_RESULT_SCHEMA = "etag string, checksum string, err_message string"


def rotate_mirror_key(
    source: ObjectStore | PackedObjects,
    client_factory: Callable[[], UploadClient],
    listing: StoredListing,
    kms_key_arn: str,
    prefix: str = MIRROR_PREFIX,
    retry_delay: float = RETRY_DELAY,
) -> DataFrame:
    """Re-upload from source each mirrored object not encrypted with the key, and record the confirmed metadata.

    Tasks call ``client_factory`` to get a target store client. Parts are uploaded in parallel, each byte once,
    and assembled server-side. A failed copy leaves the old object in place and doesn't affect other copies.
    Returns the ``path``, ``status`` and ``err_message`` of each object that needed rotation, along with its
    resulting ``object_size``, ``etag``, ``encryption`` and ``kms_key_arn``.
    """
    started_at = utc_now()
    uses_target_key = F.col("encryption").eqNullSafe(KMS_ENCRYPTION) & F.col(
        "kms_key_arn"
    ).eqNullSafe(kms_key_arn)
    unrotated_objects = listing.read().where(
        F.col("path").startswith(prefix) & ~uses_target_key
    )
    candidates = unrotated_objects.selectExpr(
        "path",
        f"substr(path, {len(prefix) + 1}) AS source_path",
        "struct(size, etag, encryption, kms_key_arn) AS listed",
    )
    source_metadata = source.look_up(
        candidates.selectExpr("source_path AS path")
    ).withColumnRenamed("path", "source_path")
    part_size = F.greatest(F.lit(MIN_PART_SIZE), ceil_div(F.col("size"), MAX_PARTS))
    plan = candidates.join(source_metadata, "source_path", "left").withColumn(
        "part_size", part_size
    )
    plan, metrics = materialize(plan, bytes=F.sum(F.col("size").cast("double")))

    copies = plan.where("size IS NOT NULL").select(
        "path", "source_path", "size", "part_size"
    )
    with source.for_reading(copies.selectExpr("source_path AS path")) as readable:
        read_volume = readable.volume(metrics["rows"], metrics["bytes"] or 0)
        task_count = estimate_task_count(
            listing.spark,
            metrics["rows"] + int(read_volume // MIN_PART_SIZE),
            read_volume,
        )
        uploader = _Uploader(readable.open, client_factory, kms_key_arn, retry_delay)
        copy_results = _copy_objects(
            readable.with_address(copies).drop("source_path"), uploader, task_count
        )

    results = plan.join(copy_results, "path", "left")
    chunk_size = F.when(F.col("size") > F.col("part_size"), F.col("part_size")).alias(
        "chunk_size"
    )
    rotated_objects = results.where("confirmed IS NOT NULL")
    listing.record(
        rotated_objects.select(
            "path", "confirmed.*", chunk_size, started_at.alias("modified_at")
        )
    )
    status_sql = f"""
        CASE WHEN size IS NULL AND lookup_error IS NULL THEN 'SOURCE_MISSING' WHEN confirmed IS NULL THEN '{FAILED}'
             WHEN confirmed.size = size THEN '{SIZE_MATCHED}' ELSE '{SIZE_MISMATCHED}' END"""
    return results.withColumn("now", F.coalesce("confirmed", "listed")).selectExpr(
        "path",
        f"{status_sql} AS status",
        "now.size AS object_size",
        "now.etag",
        "now.encryption",
        "now.kms_key_arn",
        "coalesce(lookup_error, err_message) AS err_message",
    )


def _copy_objects(copies: DataFrame, uploader: _Uploader, task_count: int) -> DataFrame:
    """Upload the objects and return the ``confirmed`` metadata or an ``err_message`` for each ``path``."""
    initiated_uploads = with_task_results(
        copies.repartition(task_count),
        copies.columns,
        f"upload_id string, {_HEAD_RESULT_SCHEMA}",
        uploader.begin,
    )
    initiated_uploads, metrics = materialize(
        initiated_uploads, open_uploads=F.count("upload_id")
    )
    immediate_results = initiated_uploads.where("upload_id IS NULL").select(
        "path", "confirmed", "err_message"
    )
    if not metrics["open_uploads"]:
        return immediate_results
    part_numbers = F.explode(
        F.sequence(F.lit(1), ceil_div(F.col("size"), F.col("part_size")))
    ).alias("number")
    parts = (
        initiated_uploads.where("upload_id IS NOT NULL")
        .select(*copies.columns, "upload_id", part_numbers)
        .repartition(task_count)
    )
    part_results = with_task_results(
        parts, parts.columns, _PART_RESULT_SCHEMA, uploader.send_part
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("number", "etag", "checksum", "err_message"))
    ).alias("parts")
    multipart_uploads = (
        materialize(part_results)[0]
        .repartition(task_count, "path")
        .groupBy("path", "upload_id")
        .agg(sorted_parts)
    )
    multipart_results, _ = materialize(
        with_task_results(
            multipart_uploads,
            multipart_uploads.columns,
            _HEAD_RESULT_SCHEMA,
            uploader.finish,
        )
    )
    return immediate_results.union(multipart_results.select(immediate_results.columns))


@dataclass(frozen=True)
class _Uploader:
    """Executor-side upload operations for a single object or part."""

    open_source: Opener
    connect: Callable[[], UploadClient]
    key: str
    retry_delay: float

    @reported
    def begin(self, path: str, address: str | None, size: int, part_size: int) -> dict:
        """Upload a small object or initiate a multipart upload. Skip objects rotated by an earlier attempt."""
        with suppress(OSError):
            return self._confirmation(path, retries=0)
        upload_args = {
            "ServerSideEncryption": KMS_ENCRYPTION,
            "SSEKMSKeyId": self.key,
            "ChecksumAlgorithm": "CRC32C",
        }
        with closing(
            SourceReader(self.open_source, address, self.retry_delay)
        ) as reader:
            if size <= part_size:
                content = reader.read((0, reader.size()))
                self._call(
                    "put_object",
                    path,
                    Body=content,
                    ChecksumCRC32C=compute_upload_checksum(content),
                    **upload_args,
                )
                return self._confirmation(path)
            if reader.size() != size:
                raise SourceError(
                    f"the source is listed with {size} bytes but holds {reader.size()}"
                )
        return {
            "upload_id": self._call("create_multipart_upload", path, **upload_args)[
                "UploadId"
            ]
        }

    @reported
    def send_part(
        self,
        path: str,
        address: str | None,
        size: int,
        part_size: int,
        upload_id: str,
        number: int,
    ) -> dict:
        with closing(
            SourceReader(self.open_source, address, self.retry_delay)
        ) as reader:
            content = reader.read(
                ((number - 1) * part_size, min(number * part_size, size))
            )
        part_args = {
            "UploadId": upload_id,
            "PartNumber": number,
            "ChecksumCRC32C": compute_upload_checksum(content),
        }
        response = self._call("upload_part", path, Body=content, **part_args)
        return {"etag": response["ETag"], "checksum": part_args["ChecksumCRC32C"]}

    @reported
    def finish(self, path: str, upload_id: str, parts: list[dict]) -> dict:
        """Complete the multipart upload with its parts in order, or abort it if a part or the completion fails."""
        with suppress(OSError):
            return self._confirmation(path, retries=0)
        part_entries = [
            {
                "PartNumber": p["number"],
                "ETag": p["etag"],
                "ChecksumCRC32C": p["checksum"],
            }
            for p in parts
        ]
        try:
            if failures := [
                part["err_message"] for part in parts if part["err_message"]
            ]:
                raise OSError(failures[0])
            self._call(
                "complete_multipart_upload",
                path,
                UploadId=upload_id,
                MultipartUpload={"Parts": part_entries},
            )
        except OSError:
            self._call("abort_multipart_upload", path, UploadId=upload_id)
            raise
        return self._confirmation(path)

    def _confirmation(self, path: str, retries: int = WRITE_RETRIES) -> dict:
        response = self._call("head_object", path, retries)
        encryption = (response.get("ServerSideEncryption"), response.get("SSEKMSKeyId"))
        if encryption != (KMS_ENCRYPTION, self.key):
            raise OSError("the store doesn't confirm the key")
        return {
            "confirmed": (
                response["ContentLength"],
                response["ETag"].strip('"'),
                *encryption,
            )
        }

    def _call(
        self, operation: str, path: str, retries: int = WRITE_RETRIES, **request_args
    ) -> dict:
        bucket, _, object_key = path.partition("/")
        try:
            return getattr(self._client, operation)(
                Bucket=bucket, Key=object_key, **request_args
            )
        except Exception as error:
            # Catch broadly because each client library defines its own exception types.
            if not retries:
                raise OSError(f"{operation} failed: {error}") from error
        time.sleep(self.retry_delay)
        return self._call(operation, path, retries - 1, **request_args)

    @cached_property
    def _client(self) -> UploadClient:
        return self.connect()
