"""Schema inference for lake tables.

`profile_files` scans every value once and produces compact file profiles. Everything else is aggregated
from those profiles, so an incremental crawl only has to profile new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout, partition_names
from lakeferry.functions.value_types import (
    ALL_TYPES_MASK,
    common_type_mask,
    narrowest_type,
)
from lakeferry.operators.records import map_columns_sql, split_line_blocks
from lakeferry.scaling import evaluate_once


def discover_tables(files: DataFrame, layout: LakeLayout) -> DataFrame:
    """Group listed data files into tables, without reading them."""
    return files.groupBy("table_name").agg(
        F.min(F.concat(layout.table_folder(), F.lit("/"))).alias("location"),
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        F.count_distinct(F.nullif("partition_spec", F.lit(""))).alias(
            "partition_count"
        ),
        F.max("modified_at").alias("last_modified_at"),
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Profile data files, returning the ``record_count`` and ``columns`` for each block of lines.

    Each column has a ``name``, a bitmask of the types compatible with all its values (``fits``) and a ``value_count``.
    """
    column_profile_sql = f"struct(name AS name, {common_type_mask('values')} AS fits, size(values) AS value_count)"
    blocks = split_line_blocks(files).selectExpr(
        "*", "bigint(size(lines)) AS record_count"
    )
    return evaluate_once(
        blocks, columns=F.expr(map_columns_sql(column_profile_sql))
    ).drop("lines")


def is_first_block() -> Column:
    """Return a predicate that matches exactly one profile row per file."""
    return F.col("records_before") == 0


def file_layout() -> Column:
    """Return a file's layout: its distinct header names in order, joined by commas."""
    return F.array_join(F.array_distinct("header"), ",")


def infer_schemas(profiles: DataFrame) -> DataFrame:
    """Infer the columns and types for each distinct file layout in each table."""
    columns = profiles.select(
        "table_name",
        file_layout().alias("layout"),
        "records_before",
        F.posexplode("columns").alias("index", "column"),
    )
    return columns.groupBy(
        "table_name", "layout", F.col("column.name").alias("column_name")
    ).agg(
        (F.min("index") + 1).alias("ordinal"),
        _data_type("column.fits"),
        F.count_if(is_first_block()).alias("file_count"),
        F.sum("column.value_count").alias("value_count"),
    )


def combine_schemas(profiles: DataFrame) -> DataFrame:
    """Merge file schemas per table, reporting each column's per-file types and the number of files missing it."""
    # Append a null sentinel column to every file to count the table's files in the same pass.
    columns = profiles.select(
        "table_name", "path", F.inline(F.array_append("columns", F.lit(None)))
    )
    file_columns = columns.groupBy("table_name", "path", "name").agg(
        F.bit_and("fits").alias("fits")
    )
    per_file_type = F.when(
        F.col("fits") != ALL_TYPES_MASK, F.expr(narrowest_type("fits"))
    )
    combined = file_columns.groupBy(
        "table_name", F.col("name").alias("column_name")
    ).agg(
        _data_type("fits"),
        F.nullif(
            F.array_join(F.sort_array(F.collect_set(per_file_type)), ","), F.lit("")
        ).alias("types_seen"),
        F.count("*").alias("files_with"),
    )
    files_missing_column = F.max("files_with").over(
        Window.partitionBy("table_name")
    ) - F.col("files_with")
    return combined.withColumn("files_without", files_missing_column).where(
        "column_name IS NOT NULL"
    )


def infer_table_schemas(profiles: DataFrame) -> DataFrame:
    """Infer the type and average ``position`` of each header column in each table."""
    columns = profiles.select(
        "table_name", F.posexplode("columns").alias("index", "column")
    )
    return columns.groupBy("table_name", F.col("column.name").alias("column_name")).agg(
        _data_type("column.fits"), F.avg("index").alias("position")
    )


def catalog_columns(profiles: DataFrame) -> DataFrame:
    """List each table's columns, including partition keys, with the table's file and record counts."""
    data_columns = profiles.select(
        "table_name", F.inline("columns"), F.lit(False).alias("is_partition")
    ).drop("value_count")
    partition_columns = profiles.select(
        "table_name",
        F.explode(partition_names("partition_spec")),
        F.lit(0),
        F.lit(True),
    )
    columns = (
        data_columns.union(partition_columns)
        .groupBy("table_name", F.col("name").alias("column_name"))
        .agg(_data_type("fits"), F.bool_or("is_partition").alias("is_partition"))
    )
    return columns.join(
        profiles.groupBy("table_name").agg(*_count_aggregates()), "table_name"
    )


def diff_schemas(
    previous_profiles: DataFrame, current_profiles: DataFrame
) -> DataFrame:
    """Detect new tables, new columns and column type changes between two profile snapshots."""
    old_schemas = infer_table_schemas(previous_profiles).selectExpr(
        "table_name", "column_name", "data_type AS old_type"
    )
    new_schemas = infer_table_schemas(current_profiles).selectExpr(
        "table_name", "column_name", "data_type AS new_type"
    )
    known_tables = previous_profiles.selectExpr(
        "table_name", "true AS known"
    ).distinct()
    change = (
        F.when(F.isnull("known"), "NEW_TABLE")
        .when(F.isnull("old_type"), "NEW_COLUMN")
        .otherwise("TYPE_CHANGED")
    )
    return (
        new_schemas.join(old_schemas, ["table_name", "column_name"], "left")
        .where("NOT old_type <=> new_type")
        .join(known_tables, "table_name", "left")
        .select(
            "table_name", "column_name", change.alias("change"), "old_type", "new_type"
        )
    )


def diff_partitions(
    previous_profiles: DataFrame, current_profiles: DataFrame
) -> DataFrame:
    """Classify each current partition as ADDED, UPDATED or UNCHANGED by checking its files against previous profiles."""
    previous_files = previous_profiles.where(is_first_block()).selectExpr(
        "path", "struct(size, modified_at) AS seen"
    )
    is_unchanged = F.col("seen").eqNullSafe(F.struct("size", "modified_at"))
    change = (
        F.when(F.count("seen") == 0, "ADDED")
        .when(F.bool_and(is_unchanged), "UNCHANGED")
        .otherwise("UPDATED")
    )
    partitions = (
        current_profiles.where("partition_spec <> ''")
        .join(previous_files, "path", "left")
        .groupBy("table_name", "partition_spec")
        .agg(change.alias("change"), *_count_aggregates())
    )
    return partitions.join(count_columns(current_profiles), "table_name")


def count_columns(profiles: DataFrame) -> DataFrame:
    """Count the distinct header names in each table."""
    header_names = profiles.select(
        "table_name", F.explode_outer("header").alias("name")
    )
    return header_names.groupBy("table_name").agg(
        F.count_distinct("name").alias("column_count")
    )


def _data_type(type_mask_column: str) -> Column:
    return F.expr(narrowest_type(f"bit_and({type_mask_column})")).alias("data_type")


def _count_aggregates() -> list[Column]:
    return [
        F.count_if(is_first_block()).alias("file_count"),
        F.sum("record_count").alias("record_count"),
    ]
