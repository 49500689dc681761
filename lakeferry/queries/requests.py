"""Dry runs and audits of the copy requests in ``transfer_requests``. These queries never copy or read objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import copy_plan, manifest, request_audits
from lakeferry.operators.manifest import ENTRY_KEY, OPTIONS, SIDES
from lakeferry.plans.transfer import validate_and_quarantine_requests
from lakeferry.queries import dataset
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and validation errors, and quarantine rejected requests."""
    validated_df = validate_and_quarantine_requests(
        load_table(spark, data_dir, "transfer_requests"),
        scratch_folder(spark, "quarantine"),
    )
    return validated_df.selectExpr(
        "request_id",
        "status_code",
        "object_count",
        "bigint(size(errors)) AS error_count",
        "nullif(array_join(errors, ';'), '') AS errors",
    )


def expand_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry of each valid request, with its URI templates, options and encryption type."""
    template_exprs = [f"{side}_template AS {side}_uri" for side in SIDES]
    entries_df = manifest.assign_encryption(_entries(spark, data_dir))
    return entries_df.selectExpr(*ENTRY_KEY, *template_exprs, *OPTIONS, "encryption")


def resolve_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by resolved chunk size, worker limit and checksum setting."""
    grouped_by_options = _entries(spark, data_dir).groupBy(
        "chunk_size", "max_workers", "checksum"
    )
    return grouped_by_options.count().withColumnRenamed("count", "entry_count")


def assign_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by KMS key and the resulting encryption type."""
    grouped_by_kms_key = manifest.assign_encryption(_entries(spark, data_dir)).groupBy(
        "kms_key_arn", "encryption"
    )
    return grouped_by_kms_key.count().withColumnRenamed("count", "entry_count")


def render_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render date placeholders in each entry's source and target URIs, and split each URI into bucket and key."""
    uri_structs_sql = ", ".join(
        f"struct('{side}' AS side, {side}_uri AS uri, {side}_bucket AS bucket, {side}_key AS object_key)"
        for side in SIDES
    )
    return _build_manifest(spark, data_dir).selectExpr(
        *ENTRY_KEY, f"inline(array({uri_structs_sql}))"
    )


def split_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by source and target bucket."""
    grouped_by_buckets = (
        _build_manifest(spark, data_dir)
        .where(copy_plan.HAS_BOTH_PATHS)
        .groupBy("source_bucket", "target_bucket")
    )
    return grouped_by_buckets.count().withColumnRenamed("count", "entry_count")


def stat_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and ETag of every source and target object referenced by a request."""
    return copy_plan.stat_objects(
        _build_manifest(spark, data_dir), *_load_listings(spark, data_dir)
    )


def plan_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's copy strategy, or the reason it can't be copied."""
    columns = ["source_path", "target_path", "size", "strategy", "parts", "workers"]
    return _build_copy_plan(spark, data_dir).select(*ENTRY_KEY, *columns)


def split_into_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned byte ranges for copying each entry."""
    return copy_plan.split_into_parts(_build_copy_plan(spark, data_dir))


def reconcile_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entry's source size with its size in the target listing."""
    return copy_plan.reconcile_sizes(
        _build_manifest(spark, data_dir), *_load_listings(spark, data_dir)
    )


def find_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target paths that multiple entries would write to, along with the latest entry for each."""
    return request_audits.target_conflicts(_build_manifest(spark, data_dir))


def audit_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per caller that use KMS, silently fall back to AES256 or would downgrade a target's encryption."""
    return request_audits.summarize_encryption_outcomes(
        _build_manifest(spark, data_dir), load_table(spark, data_dir, "target_objects")
    )


def audit_part_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose chunk size violates the target store's multipart upload limits."""
    return request_audits.find_part_limit_violations(
        _build_manifest(spark, data_dir), dataset.load_source_listing(spark, data_dir)
    )


def estimate_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly egress bytes per caller, both in total and for previously requested objects."""
    return request_audits.compute_monthly_egress(
        _build_manifest(spark, data_dir), dataset.load_source_listing(spark, data_dir)
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_df = manifest.validate_requests(dataset.load_requests(spark, data_dir))
    return manifest.resolve_options(manifest.expand_manifest(validated_df))


def _build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.build_manifest(dataset.load_requests(spark, data_dir))


def _build_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return copy_plan.plan_copies(
        _build_manifest(spark, data_dir), dataset.load_source_listing(spark, data_dir)
    )


def _load_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dataset.load_source_listing(spark, data_dir), load_table(
        spark, data_dir, "target_objects"
    )
