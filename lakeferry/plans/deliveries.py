"""Ingests partner deliveries in mixed formats into one typed table, loading each delivery exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.functions.sql_text import identifier, literal
from lakeferry.functions.value_types import TYPE_BITS, spark_type
from lakeferry.operators.feed_records import (
    TABLE_FORMATS,
    cell_by_name_sql,
    parse_chunks,
)
from lakeferry.operators.records import select_data_files
from lakeferry.scaling import (
    empty_frame,
    evaluate_once,
    broadcast_if_small_with_metrics,
)
from lakeferry.sources.feed_files import CHUNK_BYTES, read_chunks
from lakeferry.sources.lake_tables import FILE_IDENTITY_COLUMNS
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable

_FILES_SCHEMA = "path string, size bigint, modified_at timestamp_ntz, format string, body_sha256 string, outcome string"


@dataclass(frozen=True)
class DeliveryTable:
    """A lake table with declared ``columns``, a quarantine and a log of processed files.

    All three are partitions of one versioned table in ``folder``, so a load updates them atomically.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]

    def load(
        self, lake: ObjectStore, feed_dir: str, piece_bytes: int = CHUNK_BYTES
    ) -> None:
        """Load new deliveries from a directory; see `feed_records` for the supported formats.

        Files are deduplicated by decompressed content, keeping the first by modification time and path.
        Columns are matched by name, or by position in headerless delimited files. Malformed records and
        records with a type mismatch are quarantined. Unreadable files are retried on the next load.
        """
        file_log = (
            self.files()
            if self._table.exists()
            else empty_frame(self.spark, StructType.fromDDL(_FILES_SCHEMA))
        )
        listed_files = select_data_files(
            lake.listing(self.spark, feed_dir), LakeLayout.of_table(feed_dir)
        )
        pending_files = listed_files.select(FILE_IDENTITY_COLUMNS).join(
            file_log.where("format <> 'unreadable'"), FILE_IDENTITY_COLUMNS, "left_anti"
        )
        parsed = parse_chunks(read_chunks(lake, pending_files, piece_bytes))
        files = _with_outcome(
            pending_files.join(parsed.files, "path"), file_log
        ).select(file_log.columns)
        files, metrics = broadcast_if_small_with_metrics(
            files.join(file_log, [*FILE_IDENTITY_COLUMNS, "format"], "left_anti")
        )
        if metrics["rows"] or not self._table.exists():
            records = self._typed(
                parsed.records.join(
                    files.where("outcome = 'LOADED'"), "path", "left_semi"
                )
            )
            log_entries = files.selectExpr("'files' AS section", "struct(*) AS file")
            self._table.append(
                records.unionByName(log_entries, allowMissingColumns=True)
            )

    def records(self) -> DataFrame:
        """Return the loaded records with ``path``, ``record_no`` and the declared columns."""
        return self._table.read(["records"]).select("path", "record_no", "record.*")

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with ``path``, ``record_no``, ``reason`` and ``cells``."""
        return self._table.read(["quarantine"]).select(
            "path", "record_no", "reason", "cells"
        )

    def files(self) -> DataFrame:
        """Return each processed file with its ``format`` and ``outcome``: LOADED, REDELIVERED or REFUSED."""
        return self._table.read(["files"]).select("file.*")

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder, partition_by="section")

    def _typed(self, records: DataFrame) -> DataFrame:
        cell_exprs = []
        cast_exprs = []
        error_exprs = ["if(malformed, 'malformed', NULL)"]
        for i, (name, data_type) in enumerate(self.columns.items()):
            cell_exprs.append(
                cell_by_name_sql(
                    f"if(has_header = false, 'col{i}', {literal(name.lower())})"
                )
            )
            cast_exprs.append(
                f"try_cast(wanted[{i}].value AS {spark_type(data_type)}) AS {identifier(name)}"
            )
            if data_type != "string":
                type_mismatch = f"wanted[{i}].value IS NOT NULL AND wanted[{i}].fits & {TYPE_BITS[data_type]} = 0"
                error_exprs.append(
                    f"if({type_mismatch}, {literal(f'{name} is no {data_type}')}, NULL)"
                )
        return evaluate_once(
            records, wanted=F.expr(f"array({', '.join(cell_exprs)})")
        ).selectExpr(
            "path",
            "record_no",
            f"coalesce({', '.join(error_exprs)}) AS reason",
            "if(reason IS NULL, 'records', 'quarantine') AS section",
            f"if(reason IS NULL, struct({', '.join(cast_exprs)}), NULL) AS record",
            "if(reason IS NULL, NULL, cells) AS cells",
        )


def _with_outcome(files: DataFrame, file_log: DataFrame) -> DataFrame:
    is_tabular = F.col("format").isin(*TABLE_FORMATS)
    new_deliveries = files.where(is_tabular).join(
        file_log.where("outcome = 'LOADED'"), "body_sha256", "left_anti"
    )
    deduplicated = new_deliveries.groupBy("body_sha256").agg(
        F.min(F.struct("modified_at", "path"))["path"].alias("path")
    )
    outcome = (
        F.when(F.col("first"), "LOADED")
        .when(is_tabular, "REDELIVERED")
        .otherwise("REFUSED")
    )
    return files.join(
        deduplicated.selectExpr("path", "true AS first"), "path", "left"
    ).withColumn("outcome", outcome)
