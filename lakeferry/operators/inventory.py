"""Object store inventory: checksums, duplicates and sizes. Content is hashed map-side and never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.digests import crc_to_base64, content_crc32c, part_digests
from lakeferry.functions.lake_paths import parent_folder


def checksum_objects(objects: DataFrame) -> DataFrame:
    """Compute the length, CRC32C and MD5 of each object's ``content``."""
    crc = content_crc32c("content")
    return objects.select(
        "path",
        F.octet_length("content").cast("bigint").alias("byte_count"),
        crc.alias("crc32c"),
        crc_to_base64(crc).alias("checksum_crc32c"),
        F.md5("content").alias("content_md5"),
    )


def checksum_parts(objects: DataFrame, part_size: int) -> DataFrame:
    """Compute the byte range, checksum and ETag for each part of each object's ``content``."""
    if part_size < 1:
        raise ValueError("part_size must be positive")
    digests = part_digests("content", F.lit(part_size))
    with_digests = objects.select(
        "path", F.octet_length("content").alias("length"), digests.alias("parts")
    )
    # With a plain explode, Catalyst would evaluate part_digests a second time to filter out empty arrays.
    parts = with_digests.select(
        "path", "length", F.posexplode_outer("parts").alias("index", "part")
    )
    start_byte = F.col("index").cast("bigint") * part_size
    return parts.where("index IS NOT NULL").select(
        "path",
        F.expr("index + 1L").alias("part_num"),
        start_byte.alias("start_byte"),
        (F.least(start_byte + part_size, F.col("length")) - 1).alias("end_byte"),
        crc_to_base64(F.col("part.crc32c")).alias("checksum_crc32c"),
        F.col("part.md5").alias("etag"),
    )


def duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find groups of objects with identical non-empty content, and select the oldest in each as the one to keep.

    Content is also compared by SHA-256, since MD5 collisions are easy to construct.
    """
    groups = (
        objects.where(F.octet_length("content") > 0)
        .select(
            "path",
            "bucket",
            "updated_at",
            F.unhex(F.sha2("content", 256)).alias("sha256"),
            F.md5("content").alias("content_md5"),
            F.octet_length("content").cast("bigint").alias("byte_count"),
        )
        .groupBy("sha256", "content_md5", "byte_count")
        .agg(
            F.min(F.struct("updated_at", "path"))["path"].alias("keep_path"),
            F.count("*").alias("object_count"),
            F.count_distinct("bucket").alias("bucket_count"),
        )
    )
    return groups.where("object_count > 1").selectExpr(
        "keep_path",
        "content_md5",
        "byte_count",
        "object_count",
        "bucket_count",
        "byte_count * (object_count - 1) AS redundant_bytes",
    )


def prefix_usage(listing: DataFrame) -> DataFrame:
    """Count objects and bytes under each bucket and folder by aggregating per folder, then rolling up to ancestors."""
    aggregates = [
        F.sum("object_count").alias("object_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_size").alias("max_size"),
        F.max("last_updated_at").alias("last_updated_at"),
    ]
    objects = listing.where(F.contains("path", F.lit("/"))).selectExpr(
        f"{parent_folder('path')} AS folder",
        "1L AS object_count",
        "size AS total_bytes",
        "size AS max_size",
        "updated_at AS last_updated_at",
    )
    return (
        objects.groupBy("folder")
        .agg(*aggregates)
        .withColumn(
            "depth", F.expr("explode(sequence(1, regexp_count(folder, '/') + 1))")
        )
        .groupBy(
            F.expr("concat(substring_index(folder, '/', depth), '/')").alias("prefix"),
            "depth",
        )
        .agg(*aggregates)
    )


def size_quantiles(
    listing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate size percentiles per bucket with a mergeable sketch, within 0.01% of the exact rank."""
    sizes = F.percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], 10_000
    )
    bucket_stats = listing.groupBy("bucket").agg(
        F.count("*").alias("object_count"), sizes.alias("sizes")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    ).alias("percent", "size")
    return bucket_stats.select("bucket", "object_count", by_percentile).select(
        "bucket", "percent", "object_count", "size"
    )
