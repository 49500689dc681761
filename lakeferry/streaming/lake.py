"""Streaming ingestion of files landing in the data lake."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.functions.value_types import narrowest_type
from lakeferry.operators import customers
from lakeferry.operators.ordering import keep_last
from lakeferry.operators.records import select_data_files
from lakeferry.operators.schemas import profile_files, is_first_block
from lakeferry.scaling import materialize
from lakeferry.sources.lake_tables import BINARY_FILE_SCHEMA
from lakeferry.sources.lake_texts import with_text_chunks
from lakeferry.sources.object_store import BLOCK_BYTES, ObjectStore
from lakeferry.streaming.base import StreamJob

FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"


def read_landing_stream(
    spark: SparkSession,
    lake_root: str,
    layout: LakeLayout,
    files_per_batch: int = 10_000,
    piece_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Stream the data files landing under the layout's root, as input for the jobs in this module.

    Each file is read once, the same way as in a crawl: decompressed and split into chunks on record boundaries.
    """
    store = ObjectStore(lake_root)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    # By default Spark ignores files that are a week older than the newest it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    root_pattern = f"^[^:]+:/*{re.escape(store.root.split(':', 1)[-1].strip('/'))}/?"
    files_df = reader.load(store.folder_uri(layout.root), **options).select(
        F.regexp_replace("path", root_pattern, "").alias("path"),
        F.expr(
            "timestamp_ntz '1970-01-01' + (modificationTime - timestamp_micros(0))"
        ).alias("modified_at"),
        F.col("length").alias("size"),
    )
    return with_text_chunks(store, files_df.where(layout.holds_data()), piece_bytes)


class CustomerIngest(StreamJob):
    """Maintains the latest valid record for each customer and quarantines invalid records.

    A batch's IDs are spread across the whole table, so copy-on-write would rewrite everything.
    Instead, each batch is appended as a layer of upserts that `customers` merges on read, and the layers
    are compacted every ``compact_every`` batches.
    """

    input_schema = FILE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: LakeLayout,
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.layout = layout
        self.compact_every = compact_every
        self.layers = self.table("customers")
        self.quarantine = self.table("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records, _ = materialize(
            customers.parse_customer_records(
                select_data_files(batch_df, self.layout, customers.CUSTOMER_TABLE)
            )
        )
        self.quarantine.append(customers.get_invalid_records(records), batch_id)
        if (batch_id + 1) % self.compact_every:
            self.layers.append(
                _get_latest_records(customers.get_valid_records(records)), batch_id
            )
        else:
            self.layers.merge(
                customers.get_valid_records(records), _get_latest_records, batch_id
            )

    def customers(self) -> DataFrame:
        """Return the latest record for each customer, with its source file."""
        return _get_latest_records(self.layers.read()).select(
            *customers.CUSTOMER_COLUMNS, "path", "modified_at"
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return keep_last(records, ["id"], customers.RECORD_ORDER)


class CatalogUpdate(StreamJob):
    """Incrementally updates each table's columns, types, partitions and counts, reading each file once.

    The catalog table has one row per partition, with a null ``column_name``, and one per column, with
    a null ``partition_spec``. Both kinds are updated in the same commit.
    """

    input_schema = FILE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, layout: LakeLayout) -> None:
        super().__init__(spark, folder)
        self.layout = layout
        self.catalog = self.table("catalog")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = profile_files(select_data_files(batch_df, self.layout))
        entries = profiles_df.withColumn(
            "column", F.explode(F.array_append("columns", F.lit(None)))
        )
        partition_fields = {
            "partition_spec": F.col("partition_spec"),
            "file_count": is_first_block().cast("bigint"),
            "total_bytes": F.when(is_first_block(), F.col("size")),
            "record_count": F.col("record_count"),
            "last_modified_at": F.col("modified_at"),
        }
        updates_df = entries.select(
            "table_name",
            F.col("column.name").alias("column_name"),
            "column.fits",
            *[
                F.when(F.isnull("column"), value).alias(name)
                for name, value in partition_fields.items()
            ],
        )
        self.catalog.merge(updates_df, _aggregate_catalog_entries, batch_id)

    def columns(self) -> DataFrame:
        """Return each table's columns and their inferred types."""
        columns_df = self.catalog.read().where("column_name IS NOT NULL")
        return columns_df.selectExpr(
            "table_name", "column_name", f"{narrowest_type('fits')} AS data_type"
        )

    def partitions(self) -> DataFrame:
        """Return each partition's statistics, with its table's full column list."""
        column_names = F.array_join(F.sort_array(F.collect_set("column_name")), ",")
        catalog_df = self.catalog.read()
        tables_df = catalog_df.groupBy("table_name").agg(
            column_names.alias("table_columns")
        )
        return (
            catalog_df.where("column_name IS NULL")
            .drop("column_name", "fits")
            .join(tables_df, "table_name")
        )


def _aggregate_catalog_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("table_name", "partition_spec", "column_name").agg(
        F.bit_and("fits").alias("fits"),
        *[
            F.sum(name).alias(name)
            for name in ("file_count", "total_bytes", "record_count")
        ],
        F.max("last_modified_at").alias("last_modified_at"),
    )
