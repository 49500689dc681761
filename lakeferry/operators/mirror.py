"""Compare a source store with its mirror, which holds each object at ``prefix + path`` in the target store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div
from lakeferry.functions.digests import multipart_etag
from lakeferry.functions.uris import escape_template
from lakeferry.operators.ordering import with_window_columns
from lakeferry.scaling import join_lookup

MIRROR_PREFIX = "mirror/"
OUTDATED = ("MISSING", "SIZE_DIFFERS", "STALE")


def diff_mirror(
    source_listing: DataFrame, target_listing: DataFrame, prefix: str = MIRROR_PREFIX
) -> DataFrame:
    """Return every source or mirror path with its sync ``state``. Source columns are null for orphaned objects."""
    mirrors = _select_mirror_objects(target_listing, prefix).selectExpr(
        "path", "size AS target_size", "modified_at AS mirrored_at"
    )
    state = (
        F.when(F.isnull("target_size"), "MISSING")
        .when(F.isnull("size"), "ORPHAN")
        .when(F.col("size") != F.col("target_size"), "SIZE_DIFFERS")
        .when(F.col("mirrored_at") < F.col("updated_at"), "STALE")
        .otherwise("CURRENT")
    )
    return source_listing.join(mirrors, "path", "full").withColumn("state", state)


def find_outdated_objects(
    source_listing: DataFrame, target_listing: DataFrame, prefix: str = MIRROR_PREFIX
) -> DataFrame:
    """Return source objects whose mirrored copy is missing, stale or a different size."""
    source_objects = diff_mirror(source_listing, target_listing, prefix).where(
        "size IS NOT NULL"
    )
    return source_objects.where(F.col("state").isin(*OUTDATED))


def build_mirror_batches(
    outdated: DataFrame,
    batch_size: int = 100,
    source_root: str = "gs://",
    target_root: str = f"s3://{MIRROR_PREFIX}",
) -> DataFrame:
    """Build copy request payloads with checksums enabled, batched per bucket in path order.

    Paths containing ``?`` or ``#`` are skipped, since request URIs cannot address them.
    """
    addressable = outdated.where(~F.col("path").rlike("[?#]")).select(
        "bucket", "path", "size"
    )
    numbered = with_window_columns(
        addressable, ["bucket"], ["path"], totals={"place": F.lit(1)}
    )
    batches = numbered.groupBy(
        "bucket", ceil_div(F.col("place"), batch_size).alias("batch_no")
    ).agg(
        F.count("*").alias("object_count"),
        F.sum("size").alias("total_bytes"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )
    entries = F.transform(
        "paths",
        lambda path: F.struct(
            escape_template(F.concat(F.lit(source_root), path)).alias("source_uri"),
            escape_template(F.concat(F.lit(target_root), path)).alias("target_uri"),
        ),
    )
    payload = F.struct(
        F.struct(F.lit("true").alias("checksum")).alias("defaults"),
        entries.alias("objects"),
    )
    return batches.withColumn("payload", F.to_json(payload)).drop("paths")


def verify_mirror_content(
    objects: DataFrame, target_listing: DataFrame, prefix: str = MIRROR_PREFIX
) -> DataFrame:
    """Recompute each mirrored object's ETag from the source ``content`` to detect corruption that size checks miss.

    Lengths and MD5s are computed map-side and joined in place of the content. Only the sources of
    multipart uploads, whose ETag depends on the listed chunk size, are read again.
    """
    readable = objects.select("path", "content").where("content IS NOT NULL")
    mirrors = _select_mirror_objects(target_listing, prefix)
    digests = readable.selectExpr(
        "path",
        "bigint(octet_length(content)) AS byte_count",
        "md5(content) AS whole_etag",
    )
    multipart_mirrors = mirrors.where("chunk_size > 0 AND size > 0").select(
        "path", "size", "chunk_size"
    )
    size_matched = join_lookup(readable, multipart_mirrors, "path").where(
        "octet_length(content) = size"
    )
    multipart_etags = size_matched.select(
        "path", multipart_etag("content", F.col("chunk_size")).alias("chunked_etag")
    )
    joined = digests.join(mirrors, "path").join(multipart_etags, "path", "left")

    byte_count = F.col("byte_count")
    chunk_size = F.col("chunk_size")
    etag_mismatch = F.translate("etag", 'ABCDEF"', "abcdef") != F.coalesce(
        "chunked_etag", "whole_etag"
    )
    status = (
        F.when(byte_count != F.col("size"), "SIZE_DIFFERS")
        .when(etag_mismatch, "CONTENT_DIFFERS")
        .otherwise("VERIFIED")
    )
    part_count = F.when(
        (chunk_size > 0) & (byte_count > 0), ceil_div(byte_count, chunk_size)
    )
    return joined.select(
        "path", "byte_count", part_count.alias("parts"), status.alias("verdict")
    )


def _select_mirror_objects(target_listing: DataFrame, prefix: str) -> DataFrame:
    mirrors = target_listing.where(F.col("path").startswith(prefix))
    return mirrors.withColumn("path", F.substr("path", F.lit(len(prefix) + 1)))
