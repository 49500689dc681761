"""Manifest audits that detect costly or unsafe requests before anything is copied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div, format_year_month
from lakeferry.functions.payloads import KMS_ENCRYPTION
from lakeferry.operators.copy_plan import (
    HAS_BOTH_PATHS,
    MAX_PARTS,
    MIN_PART_SIZE,
    with_listed_size,
)
from lakeferry.operators.manifest import ENTRY_KEY, ENTRY_ORDER


def target_conflicts(manifest: DataFrame) -> DataFrame:
    """Find target paths that multiple entries would write, along with the last entry to write each."""
    targets = (
        manifest.where(HAS_BOTH_PATHS)
        .groupBy("target_path")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.count_distinct("source_path").alias("source_count"),
            F.max(F.struct(*ENTRY_ORDER, "source_path")).alias("last"),
        )
    )
    last_entry_columns = {
        f"last_{name}": F.col(f"last.{name}") for name in (*ENTRY_KEY, "source_path")
    }
    return targets.where("entry_count > 1").withColumns(last_entry_columns).drop("last")


def summarize_encryption_outcomes(
    manifest: DataFrame, target_listing: DataFrame
) -> DataFrame:
    """Count each caller's entries that use a KMS key, request none, or fall back because of a malformed key.

    A downgrade is an entry without a valid key whose target is currently KMS-encrypted.
    """
    uses_kms = F.col("encryption") == KMS_ENCRYPTION
    kms_targets = target_listing.where(uses_kms).selectExpr(
        "path AS target_path", "true AS protected"
    )
    key_arn = F.nullif("kms_key_arn", F.lit(""))
    outcome = (
        F.when(uses_kms, "KMS")
        .when(F.col("kms_key_arn") != "", "FALLBACK")
        .otherwise("DEFAULT")
    )
    return (
        manifest.join(kms_targets, "target_path", "left")
        .groupBy("caller", outcome.alias("outcome"), "encryption")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct(key_arn).alias("key_count"),
            F.count_if(~uses_kms & F.col("protected")).alias("downgrade_count"),
        )
    )


def find_part_limit_violations(
    manifest: DataFrame, source_listing: DataFrame
) -> DataFrame:
    """Find multipart copies whose chunk size the target store would reject, and report the minimum valid size."""
    size = F.col("size")
    chunk_size = F.col("chunk_size")
    multipart = with_listed_size(
        manifest, source_listing.where(size >= MIN_PART_SIZE)
    ).where(size > chunk_size)
    part_count = F.when(chunk_size > 0, ceil_div(size, chunk_size))
    violation = (
        F.when(chunk_size <= 0, "BAD_CHUNK")
        .when(part_count > MAX_PARTS, "TOO_MANY_PARTS")
        .when(chunk_size < MIN_PART_SIZE, "PART_TOO_SMALL")
    )
    min_chunk_size = F.greatest(ceil_div(size, MAX_PARTS), F.lit(MIN_PART_SIZE))
    return multipart.select(
        *ENTRY_KEY,
        size,
        chunk_size,
        part_count.alias("parts"),
        violation.alias("problem"),
        min_chunk_size.alias("min_chunk_size"),
    ).where("problem IS NOT NULL")


def compute_monthly_egress(manifest: DataFrame, source_listing: DataFrame) -> DataFrame:
    """Compute the bytes requested per caller and month, and how many an earlier entry had already requested.

    Repeats are the totals minus each source's first entry, which avoids ranking entries on a skewed source key.
    """
    billing_key = F.struct(
        "caller", format_year_month(F.col("received_at")).alias("request_month")
    )
    usage = (
        with_listed_size(manifest.where(HAS_BOTH_PATHS), source_listing)
        .where("size IS NOT NULL")
        .select(
            "source_path",
            "size",
            F.struct(*ENTRY_ORDER, billing_key.alias("billed_to")).alias("entry"),
        )
    )
    # Aggregate by billing key and by source path in a single pass.
    grouped = (
        usage.withColumn("billed_to", F.col("entry.billed_to"))
        .groupingSets([["billed_to"], ["source_path"]], "billed_to", "source_path")
        .agg(
            F.count("*").alias("entries"),
            F.sum("size").alias("bytes"),
            F.min(F.struct("entry", "size")).alias("first"),
        )
    )
    is_source_group = F.col("source_path").isNotNull()
    return grouped.groupBy(
        "first.entry.billed_to.caller", "first.entry.billed_to.request_month"
    ).agg(
        F.sum(F.when(~is_source_group, F.col("entries"))).alias("entry_count"),
        F.sum(F.when(~is_source_group, F.col("bytes"))).alias("total_bytes"),
        F.sum(F.when(is_source_group, -1).otherwise(F.col("entries"))).alias(
            "repeat_count"
        ),
        F.sum(
            F.when(is_source_group, -F.col("first.size")).otherwise(F.col("bytes"))
        ).alias("repeat_bytes"),
    )
