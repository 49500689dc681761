"""Streaming jobs that validate and process copy requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import sum_or_zero
from lakeferry.operators import manifest
from lakeferry.operators.copy_plan import FAILED, SIZE_MATCHED, SIZE_MISMATCHED
from lakeferry.operators.copying import Copier
from lakeferry.plans.transfer import run_transfer
from lakeferry.streaming.base import StreamJob, deduplicate_stream


class RequestIntake(StreamJob):
    """Deduplicates and validates requests, appending entries to a manifest table and quarantining rejected requests."""

    input_schema = manifest.REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.manifest = self.table("manifest")
        self.quarantine = self.table("quarantine")

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        return manifest.validate_requests(deduplicate_stream(stream_df, "request_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = manifest.assign_encryption(
            manifest.resolve_options(manifest.expand_manifest(batch_df))
        )
        self.manifest.append(entries_df.drop("status_code", "errors"), batch_id)
        self.quarantine.append(manifest.rejected_requests(batch_df), batch_id)

    def daily_counts(self) -> DataFrame:
        """Count accepted requests, rejected requests and manifest entries per day and caller."""
        combined_df = self.manifest.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.groupBy(
            F.col("received_at").cast("date").alias("request_date"), "caller"
        ).agg(
            F.count_if(F.col("object_no") == 1).alias("accepted"),
            F.count_if(F.isnull("object_no")).alias("rejected"),
            F.count("object_no").alias("entries"),
            F.count_if("checksum").alias("checksum_entries"),
        )


class ContinuousTransfer(StreamJob):
    """Processes requests as they arrive. The report table tracks processed requests, so no other state is needed."""

    input_schema = manifest.REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, copier: Copier) -> None:
        super().__init__(spark, folder)
        self.copier = copier
        self.report = self.table("report")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_transfer(batch_df, self.copier, self.report.root)

    def request_totals(self) -> DataFrame:
        """Return copy counts by outcome and total bytes copied for each request."""
        outcomes = {
            "matched": SIZE_MATCHED,
            "mismatched": SIZE_MISMATCHED,
            "failed": FAILED,
        }
        counts = [
            F.count_if(F.col("status") == status).alias(name)
            for name, status in outcomes.items()
        ]
        by_request = self.report.read().groupBy("request_id", "status_code")
        return by_request.agg(*counts, sum_or_zero("object_size").alias("bytes_copied"))
