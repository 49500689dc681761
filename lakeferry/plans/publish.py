"""Publishes files to the lake, skipping those whose content hash matches the last published version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import utc_now
from lakeferry.operators.copying import Copier
from lakeferry.plans.listing import StoredListing
from lakeferry.plans.transfer import copy_listed_objects, require_complete
from lakeferry.scaling import join_lookup, materialize
from lakeferry.sources.object_store import ObjectStore

_NEEDS_WRITE = "action <> 'UNCHANGED'"


def publish_files(
    files: DataFrame, lake: ObjectStore, listing: StoredListing
) -> DataFrame:
    """Publish rows of ``path`` and ``content`` and return each file's ``size``, ``content_md5`` and ``action``."""
    file_hashes = files.selectExpr(
        "path", "bigint(octet_length(content)) AS size", "md5(content) AS content_md5"
    )
    actions, write_count = _plan_publish_actions(file_hashes, listing)
    if write_count:
        changed_files = actions.where(_NEEDS_WRITE)
        lake.put(join_lookup(files, changed_files.select("path"), "path", "left_semi"))
        listing_updates = changed_files.selectExpr(
            "path", "size", "content_md5 AS etag", "content_md5 AS source_hash"
        )
        listing.record(listing_updates.withColumn("modified_at", utc_now()))
    return actions


def publish_folder(
    source_folder: str, lake: ObjectStore, lake_folder: str, listing: StoredListing
) -> int:
    """Publish the non-hidden files under ``source_folder`` to ``lake_folder`` and return the number written."""
    source = ObjectStore(source_folder)
    started_at = utc_now()
    files = source.with_md5(
        source.listing(listing.spark).where(~F.col("path").rlike(r"(?:\A|/)[_.]"))
    )
    lake_path = F.concat(F.lit(f"{lake_folder.strip('/')}/"), "path")
    actions, write_count = _plan_publish_actions(
        files.withColumns({"file": F.col("path"), "path": lake_path}), listing
    )
    if write_count:
        changed_files = actions.where(_NEEDS_WRITE).selectExpr("file AS path", "size")
        report = copy_listed_objects(
            changed_files,
            lake_path,
            Copier(source, lake),
            f"{listing.folder}/_last_publication",
        )
        listing.record_copies(report, started_at)
        require_complete(report)
    return write_count


def _plan_publish_actions(
    file_hashes: DataFrame, listing: StoredListing
) -> tuple[DataFrame, int]:
    """Add each file's ``action`` (NEW, CHANGED or UNCHANGED) and count the files to write."""
    published_hashes = listing.read().selectExpr(
        "path", "source_hash", "true AS listed"
    )
    hash_matches = F.translate("source_hash", "ABCDEF", "abcdef") == F.col(
        "content_md5"
    )
    action = (
        F.when(F.isnull("listed"), "NEW")
        .when(hash_matches, "UNCHANGED")
        .otherwise("CHANGED")
    )
    plan = file_hashes.join(published_hashes, "path", "left").select(
        *file_hashes.columns, action.alias("action")
    )
    actions, metrics = materialize(plan, to_write=F.count_if(F.expr(_NEEDS_WRITE)))
    return actions, metrics["to_write"]
