"""Crawls folders of delimited, JSON lines, Parquet and gzip files into one catalog table per feed.

A single scan can't read mixed formats, so the crawler stores each folder's records in a common format under
the database folder. Each feed is registered as a view that applies its schema to those records. Only folders
with changed files are reprocessed, and filters on partition keys prune folders.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.lake_paths import (
    LakeLayout,
    parent_folder,
    partition_names,
    partition_value,
)
from lakeferry.functions.sql_text import identifier, literal
from lakeferry.functions.value_types import narrowest_type, spark_type
from lakeferry.operators.feed_records import (
    TABLE_FORMATS,
    cell_by_name_sql,
    parse_chunks,
)
from lakeferry.operators.records import select_data_files
from lakeferry.scaling import (
    collect_metadata,
    empty_frame,
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)
from lakeferry.session import run_concurrently
from lakeferry.sources import catalog
from lakeferry.sources.feed_files import CHUNK_BYTES, read_chunks
from lakeferry.sources.lake_tables import FILE_IDENTITY_COLUMNS, LakeTable
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable

_RECORDS_SCHEMA = "path string, record_no bigint, cells array<struct<name: string, value: string, fits: int>>"
_COLUMN_COUNTS_SCHEMA = """
    table_name string, column_name string, data_type string, is_partition boolean, value_count bigint,
    record_count bigint"""


@dataclass(frozen=True)
class FeedCrawlResult:
    """Per-file profiles (``findings``) and the registered feed tables, keyed by qualified name."""

    findings: DataFrame
    tables: dict[str, LakeTable]

    def refused(self) -> DataFrame:
        """Return the ``path`` and ``format`` of each file rejected as non-tabular."""
        return self.findings.where(~F.col("format").isin(*TABLE_FORMATS)).select(
            "path", "format"
        )

    def describe(self) -> DataFrame:
        """Summarize each feed's columns, formats and file counts, querying its view for value and record counts."""
        spark = self.findings.sparkSession
        is_tabular = F.col("format").isin(*TABLE_FORMATS)
        count_dfs = [
            _column_counts(spark.table(view), table)
            for view, table in self.tables.items()
        ]
        column_stats = reduce(
            DataFrame.union,
            count_dfs,
            empty_frame(spark, StructType.fromDDL(_COLUMN_COUNTS_SCHEMA)),
        )
        file_stats = self.findings.groupBy("table_name").agg(
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_tabular, F.col("format")))), ","
            ).alias("formats"),
            F.count_if(is_tabular).alias("file_count"),
            F.count_if(~is_tabular).alias("refused_files"),
        )
        return column_stats.join(file_stats, "table_name").select(
            *column_stats.columns[:-1], *file_stats.columns[1:], "record_count"
        )


def crawl_feeds(
    spark: SparkSession,
    lake: ObjectStore,
    layout: LakeLayout,
    database: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> FeedCrawlResult:
    """Register each feed under the layout's root with its files' merged schema, rejecting non-tabular files."""
    catalog.create_database(spark, database)
    database_folder = catalog.database_folder(spark, database)
    files = select_data_files(lake.listing(spark, layout.root), layout).withColumn(
        "folder", F.expr(parent_folder("path"))
    )
    fingerprints = files.groupBy("folder").agg(
        F.hex(F.bit_xor(F.xxhash64(*FILE_IDENTITY_COLUMNS))).alias("state")
    )
    profiles = _update_profiles(
        lake,
        files.join(broadcast_if_small(fingerprints), "folder"),
        database_folder,
        chunk_bytes,
    )

    tabular_files = profiles.where(F.col("format").isin(*TABLE_FORMATS))
    file_columns = tabular_files.select("table_name", F.inline("columns"))
    column_types = file_columns.groupBy("table_name", "name").agg(
        F.expr(narrowest_type("bit_and(fits)"))
    )
    columns_by_feed = defaultdict(dict)
    for feed, name, data_type in sorted(collect_metadata(column_types, "columns")):
        columns_by_feed[feed][name] = data_type
    partition_groups = tabular_files.groupBy(
        "table_name",
        layout.table_folder().alias("root"),
        "folder",
        partition_names("partition_spec").alias("names"),
    )
    partitions_by_feed = defaultdict(list)
    for row in sorted(
        collect_metadata(
            partition_groups.agg(F.max("location").alias("location")), "partitions"
        )
    ):
        partitions_by_feed[row.table_name].append(row)

    def register(feed: str) -> tuple[str | None, LakeTable]:
        partition_keys = tuple(
            dict.fromkeys(key for row in partitions_by_feed[feed] for key in row.names)
        )
        data_columns = {
            name: data_type
            for name, data_type in columns_by_feed[feed].items()
            if name not in partition_keys
        }
        table = LakeTable(
            feed, partitions_by_feed[feed][0].root, data_columns, partition_keys
        )
        return (
            _register_feed(spark, database, table, partitions_by_feed[feed])
            if data_columns or partition_keys
            else None
        ), table

    return FeedCrawlResult(
        profiles,
        {
            view: table
            for view, table in run_concurrently(spark, register, partitions_by_feed)
            if view
        },
    )


def _update_profiles(
    lake: ObjectStore, files: DataFrame, database_folder: str, chunk_bytes: int
) -> DataFrame:
    """Profile folders with a new fingerprint (``state``) and drop stale profiles of changed or deleted folders."""
    profile_table = VersionedTable(
        files.sparkSession, f"{database_folder}/feeds.findings"
    )
    previous_profiles = profile_table.read_or(files.limit(0))
    pending_files, metrics = broadcast_if_small_with_metrics(
        files.join(previous_profiles.select("state").distinct(), "state", "left_anti")
    )
    fingerprints = files.select("state").distinct()
    if (
        metrics["rows"]
        or not profile_table.exists()
        or not previous_profiles.join(fingerprints, "state", "left_anti").isEmpty()
    ):
        new_profiles = _store_records(
            lake,
            pending_files,
            f"{database_folder}/feeds.records/{uuid.uuid4().hex}",
            chunk_bytes,
        )
        profile_table.overwrite(
            new_profiles.unionByName(
                previous_profiles.join(fingerprints, "state", "left_semi"),
                allowMissingColumns=True,
            )
        )
    return profile_table.read()


def _store_records(
    lake: ObjectStore, files: DataFrame, location: str, chunk_bytes: int
) -> DataFrame:
    """Write records partitioned by ``state`` and return each file's format, columns and output ``location``."""
    parsed = parse_chunks(read_chunks(lake, files, chunk_bytes))
    records = parsed.records.select("path", "record_no", "cells").join(
        files.select("path", "state"), "path"
    )
    records.write.partitionBy("state").parquet(location)
    stored_records = files.sparkSession.read.schema(_RECORDS_SCHEMA).parquet(
        location, recursiveFileLookup=True
    )
    cells = stored_records.select("path", F.inline_outer("cells"))
    type_masks = cells.groupBy("path", "name").agg(F.bit_and("fits").alias("fits"))
    column_struct = F.expr(
        "if(name IS NULL, NULL, struct(name, string(NULL) AS value, fits))"
    )
    observed_columns = type_masks.groupBy("path").agg(
        F.collect_list(column_struct).alias("seen")
    )
    profile_columns = {
        "columns": F.coalesce("seen", "columns"),
        "location": F.when(
            F.isnotnull("seen"), F.concat(F.lit(f"{location}/state="), "state")
        ),
    }
    return (
        parsed.files.join(files, "path")
        .join(observed_columns, "path", "left")
        .withColumns(profile_columns)
        .drop("seen")
    )


def _register_feed(
    spark: SparkSession, database: str, table: LakeTable, partitions: list[Row]
) -> str:
    name = catalog.catalog_name(table.name)
    view = catalog.qualified(database, name)
    records_table = catalog.qualified(database, f"{name}__records")
    comment = catalog.state_comment(table, partitions)
    if catalog.has_comment(spark, view, comment):
        return view
    # Include a hash of the records' location in the partition name so a reprocessed folder gets a new partition.
    nonempty_partitions = [row for row in partitions if row.location]
    locations = {
        f"{row.folder}/{hashlib.md5(row.location.encode()).hexdigest()}": row.location
        for row in nonempty_partitions
    }
    root = f"{catalog.database_folder(spark, database)}/feeds.records"
    catalog.register_folders(
        spark, records_table, _RECORDS_SCHEMA, "parquet", root, locations
    )

    cell_exprs = [
        f"{cell_by_name_sql(literal(column))}.value" for column in table.columns
    ]
    value_exprs = [
        f"try_cast({expr} AS {spark_type(data_type)})"
        for expr, data_type in zip(cell_exprs, table.columns.values())
    ]
    value_exprs += [
        partition_value(f"substr(folder, {len(table.folder) + 1})", key)
        for key in table.partition_keys
    ]
    aliases = map(
        identifier, catalog.unique_names([*table.columns, *table.partition_keys])
    )
    select_list = ", ".join(
        f"{expr} AS {alias}" for expr, alias in zip(value_exprs, aliases)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' AS SELECT {select_list} FROM {records_table}"
    )
    return view


def _column_counts(df: DataFrame, table: LakeTable) -> DataFrame:
    stat_fields = [
        f"{literal(name)}, '{data_type}', false, count({identifier(column)})"
        for (name, data_type), column in zip(table.columns.items(), df.columns)
    ]
    stat_fields += [
        f"{literal(key)}, 'string', true, bigint(NULL)" for key in table.partition_keys
    ]
    structs_sql = ", ".join(
        f"struct({literal(table.name)}, {fields}, count(*))" for fields in stat_fields
    )
    return df.selectExpr(f"array({structs_sql}) AS columns").select(F.inline("columns"))
