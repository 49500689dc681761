"""Compacts a catalog table's small CSV files into fewer, larger Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import MIB
from lakeferry.functions.lake_paths import partition_value, stored_partition
from lakeferry.functions.sql_text import identifier, literal
from lakeferry.plans.crawl import get_profile_table
from lakeferry.scaling import collect_metadata
from lakeferry.session import isolated_session
from lakeferry.sources import filesystem
from lakeferry.sources.catalog import catalog_name, qualified


def compact_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    partition_keys: Sequence[str],
    target_dir: str,
    target_file_bytes: int = 256 * MIB,
    findings: DataFrame | None = None,
) -> None:
    """Compact a crawled table into a new directory, validate its record counts, then repoint its view.

    ``target_file_bytes`` is the size, before Parquet encoding, up to which a partition is written as one file.
    The original files are not modified, and queries keep reading them until the view is switched. A later
    crawl switches it back only if the files have changed.

    Expected counts come from the file profiles in ``findings`` (by default, those of the last crawl), not
    from the table itself. A table whose files have changed since then must be recrawled first.
    """
    findings = (
        _load_table_profiles(spark, database, table_name)
        if findings is None
        else findings
    )
    target_dir = filesystem.to_absolute_location(target_dir)
    view = qualified(database, table_name)
    compacted_table = qualified(
        database, f"{table_name}__compact_{uuid.uuid4().hex[:8]}"
    )
    partition_columns = [F.col(identifier(key)) for key in partition_keys]
    file_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    session = isolated_session(spark, file_size_conf)
    source_df = session.table(view).withColumns(
        dict(zip(partition_keys, map(stored_partition, partition_columns)))
    )
    source_df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_keys
    ).parquet(target_dir)

    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partition_keys))})"
        if partition_keys
        else ""
    )
    spark.sql(
        f"CREATE TABLE {compacted_table} ({source_df.schema.toDDL()}) USING parquet {partition_clause} LOCATION {literal(target_dir)}"
    )
    if partition_keys:
        spark.catalog.recoverPartitions(compacted_table)

    partition_values = [
        stored_partition(F.expr(partition_value("partition_spec", key))).alias(key)
        for key in partition_keys
    ]
    expected_counts = findings.select(
        *partition_values, F.col("record_count").alias("_sign")
    )
    signed_counts = expected_counts.union(
        spark.table(compacted_table).select(*partition_columns, F.lit(-1))
    )
    if (
        mismatch := signed_counts.groupBy(*partition_columns)
        .agg(F.sum("_sign").alias("missing"))
        .where("missing <> 0")
        .first()
    ):
        raise RuntimeError(
            f"{view} was not switched, since a partition's record count differs: {mismatch}"
        )
    spark.sql(
        f"ALTER VIEW {view} AS SELECT {', '.join(map(identifier, source_df.columns))} FROM {compacted_table}"
    )


def _load_table_profiles(
    spark: SparkSession, database: str, table_name: str
) -> DataFrame:
    profiles = get_profile_table(spark, database).read()
    tables = [
        row.table_name
        for row in collect_metadata(profiles.select("table_name").distinct(), "tables")
    ]
    return profiles.where(
        F.col("table_name").isin(
            [table for table in tables if catalog_name(table) == table_name.lower()]
        )
    )
