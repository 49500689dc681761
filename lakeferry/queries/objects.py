"""Copy, verification and statistics queries over ``source_objects`` and its mirror in ``target_objects``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import batching, file_formats, inventory, mirror
from lakeferry.operators.copy_plan import MIN_PART_SIZE
from lakeferry.operators.manifest import build_requests
from lakeferry.plans import key_rotation, listing, transfer
from lakeferry.queries import dataset
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects
from lakeferry.sources.upload_api import SimulatedUploadClient

_COPY_RESULT_COLUMNS = (
    "path",
    "status",
    "parts",
    "object_size",
    "content_md5",
    "etag",
    "checksum_crc32c",
)


def run_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all copy requests against an empty target store, returning one row per entry and one per rejected request."""
    raw_requests = load_table(spark, data_dir, "transfer_requests")
    copier = dataset.create_scratch_copier(spark, data_dir)
    return transfer.run_transfer(
        raw_requests, copier, scratch_folder(spark, "report")
    ).select(
        "request_id",
        "object_no",
        "status_code",
        "status",
        "err_code",
        "bucket_name",
        "object_name",
        "object_size",
        "parts",
        "content_md5",
        "checksum_crc32c",
        "kms_key_arn",
    )


def copy_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every object under 5 MiB using a checksummed single-part copy."""
    return _copy_to_mirror(spark, data_dir, f"size < {MIN_PART_SIZE}").select(
        *_COPY_RESULT_COLUMNS
    )


def copy_multipart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every object of 5 MiB or more using a multipart copy with checksummed 100 KiB parts."""
    return _copy_to_mirror(
        spark, data_dir, f"size >= {MIN_PART_SIZE}", chunk_size=102400
    ).select(*_COPY_RESULT_COLUMNS)


def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy objects that are missing or outdated in the mirror and update the target listing."""
    report = listing.sync_mirror(
        dataset.load_source_listing(spark, data_dir),
        dataset.create_target_listing(spark, data_dir),
        dataset.create_scratch_copier(spark, data_dir),
        scratch_folder(spark, "report"),
    )
    return report.select("path", "reason", "status", "object_size", "content_md5")


def diff_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each object's mirror state as current, missing, stale, size-mismatched or orphaned."""
    states = mirror.diff_mirror(
        dataset.load_source_listing(spark, data_dir),
        load_table(spark, data_dir, "target_objects"),
    )
    return states.selectExpr("path", "size AS source_size", "target_size", "state")


def build_mirror_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of requests to sync the mirror, with up to 100 objects per request."""
    targets = load_table(spark, data_dir, "target_objects")
    batches = mirror.build_mirror_batches(
        mirror.find_outdated_objects(
            dataset.load_source_listing(spark, data_dir), targets
        )
    )
    requests = build_requests(batches, "mirror-sync")
    folder = scratch_folder(spark, "requests")
    requests.write.parquet(folder)
    return spark.read.schema(batches.schema).parquet(folder)


def verify_mirror_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each mirrored object's ETag against the source content."""
    return mirror.verify_mirror_content(
        _load_source_objects(spark, data_dir),
        load_table(spark, data_dir, "target_objects"),
    )


def checksum_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CRC32C and MD5 checksums of every object."""
    return inventory.checksum_objects(_load_source_objects(spark, data_dir))


def checksum_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checksum and ETag of each 1 KiB part of every object."""
    return inventory.checksum_parts(
        _load_source_objects(spark, data_dir), part_size=1024
    )


def find_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects with identical content; only one per group needs a cross-cloud transfer."""
    return inventory.duplicate_objects(_load_source_objects(spark, data_dir))


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each object's file format and, for delimited text, its delimiter, header and columns."""
    return file_formats.classify_files(_load_source_objects(spark, data_dir))


def rollup_prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and total bytes by bucket and prefix."""
    return inventory.prefix_usage(dataset.load_source_listing(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 object size per bucket."""
    return inventory.size_quantiles(dataset.load_source_listing(spark, data_dir))


def pack_transfer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all objects into batches that each fit within the copier's time limit."""
    return batching.pack_batches(dataset.load_source_listing(spark, data_dir))


def _load_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "source_objects")


def _copy_to_mirror(
    spark: SparkSession, data_dir: str, condition: str, **options
) -> DataFrame:
    return transfer.copy_listed_objects(
        dataset.load_source_listing(spark, data_dir)
        .select("path", "size")
        .where(condition),
        F.concat(F.lit(mirror.MIRROR_PREFIX), "path"),
        dataset.create_scratch_copier(spark, data_dir),
        scratch_folder(spark, "report"),
        **options,
    )


def rotate_mirror_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate rotating the mirror to one KMS key and report the resulting target metadata per object due for rotation."""
    source = PackedObjects(load_table(spark, data_dir, "source_objects"))
    target = ObjectStore.scratch(spark, "target")
    with target.staging(spark) as staging:
        client_factory = partial(SimulatedUploadClient, target, staging)
        target_listing = dataset.create_target_listing(spark, data_dir)
        return key_rotation.rotate_mirror_key(
            source, client_factory, target_listing, dataset.MIRROR_KEY
        ).drop("err_message")
