"""Jobs that extract tables from a warehouse or database into the lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.operators.reports import HAS_KEY, get_latest_reports, with_report_month
from lakeferry.operators.sql import sql_transform
from lakeferry.scaling import repartition_if_needed
from lakeferry.sources import filesystem
from lakeferry.sources.connectors import Source, read_source
from lakeferry.sources.csv_files import read_csv, write_csv
from lakeferry.sources.jdbc import Connection, read_jdbc_table
from lakeferry.sources.versioned_table import VersionedTable

# Alias that an extract's SQL query uses to reference its source.
SOURCE_ALIAS = "myDataSource"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandedTable:
    """A table that was written to a lake directory as CSV."""

    spark: SparkSession
    folder: str
    schema: StructType
    partition_keys: Sequence[str]
    rows_written: int

    def read(self) -> DataFrame:
        """Read all data in the directory using the table's schema."""
        return read_csv(self.spark, self.folder, self.schema, self.partition_keys)


def land(
    df: DataFrame, target_dir: str, partition_keys: Sequence[str] = ()
) -> LandedTable:
    """Append a DataFrame to a lake directory as CSV."""
    rows_written = write_csv(df, target_dir, partition_keys)
    return LandedTable(
        df.sparkSession, target_dir, df.schema, partition_keys, rows_written
    )


def extract_to_lake(
    spark: SparkSession,
    job_name: str,
    source: Source,
    query: str,
    target_dir: str,
    partition_keys: Sequence[str] = (),
) -> LandedTable:
    """Run a SQL query against a source aliased as `SOURCE_ALIAS` and append the result to a directory."""
    required_args = {
        "job name": job_name,
        "source format": source and source.format,
        "source options": source and source.options,
        "SQL": query,
        "target folder": target_dir,
    }
    if missing := [name for name, value in required_args.items() if not value]:
        raise ValueError(f"the extract lacks its {', '.join(missing)}")
    landed = land(
        sql_transform(spark, query, {SOURCE_ALIAS: read_source(spark, source)}),
        target_dir,
        partition_keys,
    )
    log.info("%s wrote %d rows to %s", job_name, landed.rows_written, target_dir)
    return landed


def extract_full_table(
    spark: SparkSession, source: Source, target_dir: str
) -> LandedTable:
    """Copy a full table to an empty directory and verify that the source and target row counts match."""
    if filesystem.list_child_names(target_dir):
        raise FileExistsError(f"{target_dir} is not empty")
    source_df = repartition_if_needed(read_source(spark, source))
    landed = land(
        sql_transform(
            spark, f"select * from {SOURCE_ALIAS}", {SOURCE_ALIAS: source_df}
        ),
        target_dir,
    )
    if (target_count := landed.read().count()) != landed.rows_written:
        raise RuntimeError(
            f"read {landed.rows_written} rows from the source, but {target_dir} holds {target_count}"
        )
    return landed


def extract_jdbc_table(
    spark: SparkSession,
    connection: Connection,
    table_name: str,
    num_readers: int,
    target_dir: str,
    split_column: str | None = None,
) -> LandedTable:
    """Copy a relational table using parallel JDBC reads, lowercasing its column names."""
    source_df = read_jdbc_table(
        spark, connection, table_name, num_readers, split_column
    )
    return land(source_df.toDF(*map(str.lower, source_df.columns)), target_dir)


def extract_by_month(reports: DataFrame, target_dir: str) -> DataFrame:
    """Write reports as a versioned CSV table partitioned by month, and return the table."""
    table = VersionedTable(reports.sparkSession, target_dir, "report_month", "csv")
    table.overwrite(with_report_month(reports))
    return table.read()


def backfill_month(reports: DataFrame, target_dir: str, month: str) -> DataFrame:
    """Overwrite one ``yyyy-MM`` partition of an `extract_by_month` table, leaving other months' files unchanged."""
    month_start = F.lit(date.fromisoformat(f"{month}-01"))
    # A date range predicate is pushed down to the source, whereas a filter on a formatted month wouldn't be.
    month_reports = reports.where(
        F.col("report_date").between(month_start, F.last_day(month_start))
    )
    table = VersionedTable(reports.sparkSession, target_dir, "report_month", "csv")
    table.replace_partitions(with_report_month(month_reports), {month})
    return table.read()


def merge_reports(
    batch: DataFrame,
    target_dir: str,
    quarantine_dir: str,
    tie_breakers: Sequence[str] = (),
    period_format: str = "yyyy-MM",
) -> DataFrame:
    """Upsert a batch into a table of the latest report per location and day, and return the table.

    The table is partitioned by report date formatted with ``period_format``; use ``yyyy-MM-dd`` for large tables.
    Only partitions present in the batch are rewritten. Rows with a missing key are quarantined.
    """
    batch.where(f"NOT ({HAS_KEY})").write.mode("append").parquet(quarantine_dir)
    table = VersionedTable(batch.sparkSession, target_dir, partition_by="period")
    changes = batch.where(HAS_KEY).withColumn(
        "period", F.date_format("report_date", period_format)
    )
    table.merge(changes, lambda reports: get_latest_reports(reports, tie_breakers))
    return table.read().drop("period")
