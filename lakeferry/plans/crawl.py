"""Crawls directories of CSV files and registers them as catalog tables."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators.file_formats import detect_binary_format
from lakeferry.operators.records import select_data_files
from lakeferry.operators.schemas import (
    profile_files,
    is_first_block,
    infer_table_schemas,
)
from lakeferry.operators.sql import record_count
from lakeferry.scaling import collect_metadata, materialize
from lakeferry.session import run_concurrently
from lakeferry.sources.catalog import create_database, database_folder
from lakeferry.sources.lake_tables import (
    FILE_IDENTITY_COLUMNS,
    MAX_WHOLE_FILE_BYTES,
    LakeTable,
    TableRegistrar,
)
from lakeferry.sources.lake_texts import read_texts
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable


@dataclass(frozen=True)
class CrawlResult:
    """A crawl's full file listing, previous and current file profiles, and registered tables."""

    listing: DataFrame
    earlier_findings: DataFrame
    findings: DataFrame
    # Maps each lake table to its qualified name in the catalog.
    tables: dict[str, str]

    def record_counts(self) -> DataFrame:
        """Count each table's records by querying it through the catalog."""
        spark = self.findings.sparkSession
        counts = [
            record_count(spark, table).select(F.lit(name), "record_count")
            for name, table in self.tables.items()
        ]
        return reduce(
            DataFrame.union,
            counts,
            self.findings.select("table_name", "record_count").limit(0),
        )


def crawl_files(
    spark: SparkSession,
    lake: ObjectStore,
    layout: LakeLayout,
    database: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> CrawlResult:
    """Discover the tables under the layout's root, infer a schema for each and register them in a database.

    File profiles are persisted in the database directory, so later crawls read only new and changed files
    and produce the same catalog as a full crawl. Each database supports a single crawl root.

    A file in Parquet or another binary format fails the crawl before the catalog is modified, and the error
    names the file. Use `feed_crawl.crawl_feeds` for directories with mixed formats and delimiters.
    """
    create_database(spark, database)
    profile_table = get_profile_table(spark, database)
    listing = lake.listing(spark, layout.root)
    previous_profiles = _update_profiles(
        profile_table, lake, select_data_files(listing, layout)
    )
    profiles = profile_table.read()

    schemas = defaultdict(dict)
    for row in sorted(
        collect_metadata(infer_table_schemas(profiles), "columns"),
        key=lambda row: (row.position, row),
    ):
        schemas[row.table_name][row.column_name] = row.data_type
    registrar = TableRegistrar(spark, lake, database, whole_file_bytes)
    partitions = registrar.partitions(profiles.where(is_first_block()), layout)

    def register_table(name: str) -> str | None:
        partition_keys = tuple(
            dict.fromkeys(key for row in partitions[name] for key in row.partition_keys)
        )
        if not schemas[name] and not partition_keys:
            return None
        return registrar.register(
            LakeTable(
                name, partitions[name][0].table_folder, schemas[name], partition_keys
            ),
            partitions[name],
            profiles.where(is_first_block() & (F.col("table_name") == name)),
        )

    views = zip(partitions, run_concurrently(spark, register_table, partitions))
    return CrawlResult(
        listing,
        previous_profiles,
        profiles,
        {name: view for name, view in views if view},
    )


def get_profile_table(spark: SparkSession, database: str) -> VersionedTable:
    """Return the table that stores the file profiles from a database's crawls."""
    return VersionedTable(spark, f"{database_folder(spark, database)}/crawl.findings")


def declare_table(
    spark: SparkSession,
    lake: ObjectStore,
    table: LakeTable,
    database: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> str:
    """Register a table with a known schema and return its qualified name. Small plain files aren't read."""
    create_database(spark, database)
    layout = LakeLayout.of_table(table.folder)
    files = select_data_files(lake.listing(spark, table.folder), layout)
    registrar = TableRegistrar(spark, lake, database, whole_file_bytes)
    partitions = next(iter(registrar.partitions(files, layout).values()), [])
    return registrar.register(table, partitions, files)


def _update_profiles(
    profile_table: VersionedTable, lake: ObjectStore, files: DataFrame
) -> DataFrame:
    """Profile new and changed files, remove stale profiles, and return the previous profiles."""
    if not profile_table.exists():
        profile_table.overwrite(_read_and_profile(lake, files))
        return profile_table.read().limit(0)
    previous_profiles = profile_table.read()
    profiled_files = previous_profiles.where(is_first_block()).select(
        *FILE_IDENTITY_COLUMNS, F.lit(True).alias("known")
    )
    file_diff = files.join(profiled_files, FILE_IDENTITY_COLUMNS, "full").where(
        "known IS NULL OR file IS NULL"
    )
    file_diff, metrics = materialize(file_diff, gone=F.count("known"))
    unprofiled_files = file_diff.where("known IS NULL").select(files.columns)
    if metrics["gone"]:
        valid_profiles = previous_profiles.join(
            files, FILE_IDENTITY_COLUMNS, "left_semi"
        )
        profile_table.overwrite(
            valid_profiles.unionByName(_read_and_profile(lake, unprofiled_files))
        )
    elif metrics["rows"]:
        profile_table.append(_read_and_profile(lake, unprofiled_files))
    return previous_profiles


def _read_and_profile(lake: ObjectStore, files: DataFrame) -> DataFrame:
    binary_format = F.when(is_first_block(), detect_binary_format(F.col("content")))
    format_error = F.raise_error(
        F.format_string(
            "%s is %s, not CSV: move it, or crawl its folder as a feed",
            "path",
            binary_format,
        )
    )
    content = F.when(binary_format.isNull(), F.col("content")).otherwise(format_error)
    return profile_files(read_texts(lake, files).withColumn("content", content))
