"""Maintains a persisted listing of the target store to avoid listing the store again.

A listing has ``path``, ``size``, ``etag``, ``chunk_size``, ``source_hash``, ``encryption``,
``kms_key_arn`` and ``modified_at``. Mirroring and publishing use it to decide what to copy. Encryption and key
are recorded only when confirmed by the store or its log; the requested values are in the copy report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.arithmetic import utc_now
from lakeferry.operators.copy_log import build_listing_updates
from lakeferry.operators.copy_plan import SUCCESSFUL
from lakeferry.operators.copying import Copier
from lakeferry.operators.merging import with_merge_action
from lakeferry.operators.mirror import MIRROR_PREFIX, find_outdated_objects
from lakeferry.operators.ordering import keep_last
from lakeferry.plans.transfer import copy_listed_objects
from lakeferry.scaling import empty_frame, materialize
from lakeferry.sources.versioned_table import VersionedTable

LISTING_SCHEMA = """
    path string, size bigint, etag string, chunk_size bigint, source_hash string,
    encryption string, kms_key_arn string, modified_at timestamp_ntz"""


@dataclass(frozen=True)
class StoredListing:
    """A merge-on-read listing stored in ``folder``. Before the first write it is ``initial``, or empty.

    Updates are appended as numbered delta layers. Once those reach ``fold_share`` of the stored rows, the
    next update compacts the listing. This avoids rewriting a large listing for every small update.
    """

    spark: SparkSession
    folder: str
    initial: DataFrame | None = None
    fold_share: float = 0.1

    def read(self) -> DataFrame:
        empty_df = empty_frame(self.spark, StructType.fromDDL(LISTING_SCHEMA))
        initial_df = (
            empty_df
            if self.initial is None
            else empty_df.unionByName(self.initial, allowMissingColumns=True)
        )
        stored_df = self._table.read_or(initial_df)
        if "layer" not in stored_df.columns:
            return stored_df
        delta_df = stored_df.where("layer IS NOT NULL")
        unchanged_df = stored_df.where("layer IS NULL").join(
            delta_df.select("path"), "path", "left_anti"
        )
        return unchanged_df.unionByName(keep_last(delta_df, ["path"], ["layer"])).drop(
            "layer"
        )

    def record(self, updates: DataFrame, only_newer: bool = False) -> None:
        """Upsert rows by path. Columns missing from the updates are set to null."""
        current_df = self.read()
        updates = (
            current_df.limit(0)
            .unionByName(updates, allowMissingColumns=True)
            .select(current_df.columns)
        )
        if only_newer:
            current_timestamps = current_df.selectExpr(
                "path AS known_path", "modified_at AS known_at"
            )
            updates = updates.join(
                current_timestamps,
                F.expr("path = known_path AND modified_at <= known_at"),
                "left_anti",
            )
        if self._takes_another_layer():
            self._table.append(
                updates.withColumn(
                    "layer", F.lit(self._table.current().number).cast("bigint")
                )
            )
        else:
            updates, _ = materialize(updates)
            self._table.overwrite(
                current_df.join(
                    updates.select("path"), "path", "left_anti"
                ).unionByName(updates)
            )

    def record_copies(self, report: DataFrame, started_at: Column) -> None:
        """Upsert the successful copies from a `copy_listed_objects` report.

        Rows are timestamped with the run's start time, so a source modified during the run is copied again.
        """
        self.record(
            report.where(F.col("status").isin(*SUCCESSFUL)).select(
                F.col("target_path").alias("path"),
                F.col("object_size").alias("size"),
                "etag",
                F.when(F.col("parts") > 1, F.col("chunk_size")).alias("chunk_size"),
                F.col("content_md5").alias("source_hash"),
                started_at.alias("modified_at"),
            )
        )

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder)

    def _takes_another_layer(self) -> bool:
        if not self._table.exists():
            return False
        stored_df = self._table.read()
        if "layer" not in stored_df.columns:
            return True
        delta_count, total_count = stored_df.agg(F.count("layer"), F.count("*")).first()
        return delta_count < self.fold_share * total_count


def merge_copy_log(listing: StoredListing, copy_log: DataFrame) -> DataFrame:
    """Merge logged copies newer than their listing entries and return the listing with each row's ``action``."""
    previous_listing = listing.read()
    listing.record(build_listing_updates(copy_log), only_newer=True)
    return with_merge_action(previous_listing, listing.read(), "path", "modified_at")


def sync_mirror(
    source_listing: DataFrame,
    listing: StoredListing,
    copier: Copier,
    report_folder: str,
    prefix: str = MIRROR_PREFIX,
    **options,
) -> DataFrame:
    """Copy objects that are missing or outdated in the mirror and return the report with each one's ``reason``.

    Up-to-date objects are skipped, orphans aren't deleted, and a failed copy leaves the old object in place.
    """
    started_at = utc_now()
    outdated_objects = find_outdated_objects(
        source_listing, listing.read(), prefix
    ).selectExpr("path", "size", "state AS reason")
    report = copy_listed_objects(
        outdated_objects,
        F.concat(F.lit(prefix), "path"),
        copier,
        report_folder,
        **options,
    )
    listing.record_copies(report, started_at)
    return report
