"""Copies objects between two stores and records every copy in a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.copy_plan import SIZE_MATCHED, SUCCESSFUL, choose_strategy
from lakeferry.operators.copying import Copier
from lakeferry.operators.manifest import (
    ACCEPTED,
    ENTRY_ORDER,
    SIDES,
    TEMPLATE_ZONE,
    build_manifest,
    deduplicate_requests,
    build_manifest_from_listing,
    rejected_requests,
    validate_requests,
)
from lakeferry.operators.ordering import keep_last, filter_since_batch_start
from lakeferry.scaling import materialize
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable


def validate_and_quarantine_requests(
    deliveries: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Validate requests and append the rejected ones, with payload and errors, to the quarantine folder.

    Returns each request's ``status_code``, ``object_count`` and ``errors``.
    """
    validated_requests = validate_requests(deduplicate_requests(deliveries))
    result_columns = {
        "object_count": F.array_size("body.objects"),
        "payload": F.when(F.isnull("body"), F.col("payload")),
    }
    results, _ = materialize(
        validated_requests.withColumns(result_columns).drop("body")
    )
    rejected_requests(results).write.mode("append").parquet(quarantine_folder)
    return results.selectExpr(
        "request_id", "status_code", "bigint(object_count) AS object_count", "errors"
    )


def run_transfer(
    deliveries: DataFrame,
    copier: Copier,
    report_folder: str,
    time_zone: str = TEMPLATE_ZONE,
) -> DataFrame:
    """Process all requests not yet in the report and return the full report.

    The report has one row per entry, plus one per rejected request with ``object_no`` 0 and all its errors.
    To resume an interrupted transfer, rerun it with the same folder; committed objects are never copied
    again, wherever it stopped. An older entry never overwrites a target written by a newer one, even if
    requests are processed out of order.
    """
    report = VersionedTable(deliveries.sparkSession, report_folder)
    previous_report = report.read() if report.exists() else None
    requests = deduplicate_requests(deliveries)
    if previous_report is not None:
        processed_requests = filter_since_batch_start(
            previous_report.where("object_no <= 1"), deliveries, "received_at"
        )
        requests = requests.join(processed_requests, "request_id", "left_anti")

    manifest = build_manifest(requests, time_zone, keep_rejected=True)
    source_metadata = copier.source.look_up(manifest.selectExpr("source_path AS path"))
    manifest_with_sizes = manifest.join(
        source_metadata.selectExpr("path AS source_path", "size", "lookup_error"),
        "source_path",
        "left",
    )
    plan = choose_strategy(manifest_with_sizes)
    display_uris = {
        f"{side}_uri": F.coalesce(f"{side}_uri", f"{side}_template") for side in SIDES
    }
    plan = plan.withColumns(display_uris).drop(
        "source_template", "target_template", "source_bucket", "source_key"
    )
    journal = VersionedTable(deliveries.sparkSession, f"{report_folder}/journal")
    copier.run(
        plan,
        lambda results, _: report.append(_report_rows(results)),
        ENTRY_ORDER,
        previous_report,
        "request_id",
        journal,
    )
    return report.read()


def _report_rows(results: DataFrame) -> DataFrame:
    is_accepted = F.col("status_code") == ACCEPTED
    is_copied = F.col("status").isin(*SUCCESSFUL)
    error_message = F.when(~is_copied, F.coalesce("lookup_error", "err_message"))
    return results.select(
        "request_id",
        "object_no",
        "caller",
        "received_at",
        "status_code",
        F.when(is_accepted, F.col("status")).alias("status"),
        F.when(is_accepted, F.col("err_code")).alias("err_code"),
        F.when(is_accepted, error_message)
        .otherwise(F.array_join("errors", ";"))
        .alias("err_message"),
        "source_uri",
        "target_uri",
        "source_path",
        "target_path",
        F.when(is_copied, F.col("target_bucket")).alias("bucket_name"),
        F.when(is_copied, F.col("target_key")).alias("object_name"),
        "object_size",
        "parts",
        "content_md5",
        "etag",
        "checksum_crc32c",
        F.when(is_accepted, F.col("encryption")).alias("requested_encryption"),
        F.when(is_copied & (F.col("kms_key_arn") != ""), F.col("kms_key_arn")).alias(
            "kms_key_arn"
        ),
        "execution_time",
    )


def inspect_target_objects(report: DataFrame, target: ObjectStore) -> DataFrame:
    """Return each target in a report with the entry that last wrote it and its size and MD5 read from the store."""
    successful_copies = report.where(F.col("status").isin(*SUCCESSFUL))
    target_writes = successful_copies.selectExpr(
        "target_path AS path", *ENTRY_ORDER, "source_path", "object_size AS size"
    )
    target_objects = target.with_md5(keep_last(target_writes, ["path"], ENTRY_ORDER))
    return target_objects.drop("size").withColumnsRenamed(
        {"path": "target_path", "bytes_read": "object_size"}
    )


def copy_listed_objects(
    objects: DataFrame,
    target_path: Column,
    copier: Copier,
    report_folder: str,
    **options,
) -> DataFrame:
    """Copy objects with a ``path`` and ``size`` to distinct targets, and return this run's report.

    Options are passed to `build_manifest_from_listing`. The report preserves the other input columns.
    """
    report = VersionedTable(objects.sparkSession, report_folder)
    plan = choose_strategy(build_manifest_from_listing(objects, target_path, **options))
    copier.run(
        plan,
        lambda results, batch_index: (
            report.append(results) if batch_index else report.overwrite(results)
        ),
    )
    return report.read()


def transfer_folder(
    spark: SparkSession, folder: str, copier: Copier, report_folder: str, **options
) -> DataFrame:
    """Copy all files under a folder, including empty and hidden ones, to the same paths in the target store."""
    return copy_listed_objects(
        copier.source.listing(spark, folder),
        F.col("path"),
        copier,
        report_folder,
        **options,
    )


def require_complete(report: DataFrame) -> None:
    """Raise ``OSError`` unless every copy in the report succeeded with the expected size."""
    if failed_copy := report.where(F.col("status") != SIZE_MATCHED).first():
        raise OSError(
            f"{failed_copy.source_path} was not copied: {failed_copy.err_message or failed_copy.status}"
        )
