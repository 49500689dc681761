"""Registers a folder of CSV files with schema drift as a catalog table.

The table is a view that maps values to columns using each file's own header, so every partition has
the table's schema and missing columns are null. The same expressions parse all files, regardless of
size or compression. The view reads from two external tables:

- ``NAME__files`` reads whole files. It has one catalog partition per folder, so filters on partition
  keys benefit from partition pruning.
- ``NAME__pieces`` stores compressed files and files larger than `MAX_WHOLE_FILE_BYTES`, split into chunks
  by the crawl. Each chunk has the header and complete records, so tasks can parse them in parallel.
  This table is created only if there are such files.

After a refresh, the view either includes every file in the registered folders or fails and asks for a
new crawl. It fails if a chunked file was modified or deleted, or a compressed file was added.
It never silently skips a file.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions import csv_text
from lakeferry.functions.arithmetic import MIB, epoch_micros
from lakeferry.functions.lake_paths import (
    LakeLayout,
    parent_folder,
    partition_names,
    partition_value,
)
from lakeferry.functions.sql_text import identifier, let, literal
from lakeferry.functions.value_types import typed
from lakeferry.scaling import collect_metadata
from lakeferry.sources import catalog
from lakeferry.sources.lake_texts import read_texts
from lakeferry.sources.object_store import ObjectStore

MAX_WHOLE_FILE_BYTES = 64 * MIB

# Change detection: a file is considered unchanged if all of these columns match.
FILE_IDENTITY_COLUMNS = ["path", "size", "modified_at"]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_CHUNKS_PER_WHOLE_FILE = 8
_IS_COMPRESSED_SQL = r"RLIKE r'\.(gz|bz2|zst)\z'"


@dataclass(frozen=True)
class LakeTable:
    """Table definition for a folder of CSV files: column names, column types and partition keys."""

    name: str
    folder: str
    columns: Mapping[str, str]
    partition_keys: Sequence[str] = ()


def _with_partitions(files: DataFrame) -> DataFrame:
    """Add each file's physical ``directory`` and its catalog partition value, ``folder``, to a listing."""
    folder = F.expr(parent_folder("path"))
    directory = F.expr(parent_folder("file"))
    # A very long escaped name is split into an extra directory, which needs its own partition.
    is_continuation = directory.endswith("+") & (directory != folder)
    partition_folder = F.when(
        is_continuation, F.concat(folder, F.lit("/"), F.md5(directory))
    ).otherwise(folder)
    return files.withColumns({"folder": partition_folder, "directory": directory})


@dataclass(frozen=True)
class TableRegistrar:
    """Registers a lake's tables in a catalog database."""

    spark: SparkSession
    lake: ObjectStore
    database: str
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES

    def partitions(self, files: DataFrame, layout: LakeLayout) -> dict[str, list[Row]]:
        """Return the catalog partitions for a listing of data files, grouped by table name."""
        by_directory = _with_partitions(files).groupBy(
            "table_name",
            layout.table_folder().alias("table_folder"),
            "folder",
            "directory",
            partition_names("partition_spec").alias("partition_keys"),
        )
        needs_chunking = F.expr(self._needs_cutting("file", "size"))
        fingerprint = F.xxhash64(*FILE_IDENTITY_COLUMNS)
        summaries = by_directory.agg(
            F.bit_xor(fingerprint).alias("files_digest"),
            F.bit_xor(F.when(needs_chunking, fingerprint)).alias("cut_digest"),
            F.max(F.when(needs_chunking, epoch_micros(F.col("modified_at")))).alias(
                "newest_cut"
            ),
        )
        rows = sorted(collect_metadata(summaries, "partitions"))
        return {
            name: list(partitions)
            for name, partitions in groupby(rows, lambda row: row.table_name)
        }

    def register(
        self, table: LakeTable, partitions: list[Row], listing: DataFrame
    ) -> str:
        """Create or update a table from its file listing and return its qualified name.

        Existing partitions are preserved. The view's comment stores a digest of the schema and files
        it was built from; if the digest is unchanged, the catalog update is skipped.
        """
        name = catalog.catalog_name(table.name)
        view = catalog.qualified(self.database, name)
        comment = catalog.state_comment(
            self.lake.root, self.whole_file_bytes, table, partitions
        )
        if catalog.has_comment(self.spark, view, comment):
            return view

        directories = {row.folder: row.directory for row in partitions}
        data_columns = {
            column: data_type
            for column, data_type in table.columns.items()
            if column not in table.partition_keys
        }
        positions_sql = f"array({', '.join(csv_text.find_column_index('header', literal(column)) for column in data_columns)})"

        files_table = self._external(
            f"{name}__files", BINARY_FILE_SCHEMA, "binaryFile", table, directories
        )
        records_sql = _build_records_sql(
            self._texts(name, files_table, partitions, listing), positions_sql
        )

        field_exprs = [
            csv_text.get_field("fields", f"positions[{index}]")
            for index in range(len(data_columns))
        ]
        value_exprs = list(map(typed, field_exprs, data_columns.values()))
        value_exprs += [
            partition_value(f"substr(folder, {len(table.folder) + 1})", key)
            for key in table.partition_keys
        ]
        columns = map(
            identifier, catalog.unique_names([*data_columns, *table.partition_keys])
        )
        select_list = ", ".join(
            f"{expr} AS {column}" for expr, column in zip(value_exprs, columns)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' AS SELECT {select_list} FROM ({records_sql})"
        )
        return view

    def _needs_cutting(self, file_col: str, size_col: str) -> str:
        return (
            f"({size_col} > {self.whole_file_bytes} OR {file_col} {_IS_COMPRESSED_SQL})"
        )

    def _texts(
        self, name: str, files_table: str, partitions: list[Row], listing: DataFrame
    ) -> str:
        """Build SQL that selects a table's raw text as ``folder`` and ``content``, which starts with a header."""
        stale_error_sql = "string(raise_error(concat('crawl again: a large or compressed file has changed in ', folder)))"
        # Spark's file listing treats a name such as _a=b as a partition and doesn't hide it.
        visible_files_sql = (
            f"{files_table} WHERE NOT startswith(_metadata.file_name, '_')"
        )
        content_sql = f"if(_metadata.file_name {_IS_COMPRESSED_SQL}, {stale_error_sql}, string(content))"
        whole_files_sql = (
            f"SELECT folder, {content_sql} AS content FROM {visible_files_sql}"
        )
        chunked_partitions = [row for row in partitions if row.cut_digest is not None]
        if not chunked_partitions:
            return whole_files_sql

        chunks_table = self._pieces(
            f"{name}__pieces", [row.cut_digest for row in chunked_partitions], listing
        )
        is_chunked_sql = f"""{self._needs_cutting("_metadata.file_name", "_metadata.file_size")}
            AND unix_micros(_metadata.file_modification_time) <= {max(row.newest_cut for row in chunked_partitions)}"""
        return f"""
            {whole_files_sql} AND NOT ({is_chunked_sql})
            UNION ALL SELECT folder, content FROM {chunks_table}
            UNION ALL SELECT folder, {stale_error_sql}
                FROM (SELECT folder, length, 1 AS sign FROM {visible_files_sql} AND {is_chunked_sql}
                      UNION ALL SELECT folder, size, -1 FROM {chunks_table} WHERE records_before = 0)
                GROUP BY folder, length HAVING sum(sign) <> 0"""

    def _pieces(self, name: str, digests: list[int], listing: DataFrame) -> str:
        """Write chunks of large or compressed files to a new table location, unless the table is up to date."""
        external_table = catalog.qualified(self.database, name)
        comment = catalog.state_comment(self.lake.root, digests)
        if not catalog.has_comment(self.spark, external_table, comment):
            location = f"{catalog.database_folder(self.spark, self.database)}/{name}.cut/{uuid.uuid4().hex}"
            files = _with_partitions(
                listing.where(self._needs_cutting("file", "size"))
            ).select("folder", "path", "size")
            chunks = read_texts(
                self.lake, files, self.whole_file_bytes // _CHUNKS_PER_WHOLE_FILE + 1
            )
            # By default Parquet checks row group size only after 100 rows, which is too late for rows this large.
            chunks.write.option("parquet.page.size.row.check.min", 1).parquet(location)
            catalog.unregister(self.spark, external_table)
            self.spark.sql(
                f"CREATE TABLE {external_table} USING parquet LOCATION {literal(location)} COMMENT '{comment}'"
            )
        return external_table

    def _external(
        self,
        name: str,
        schema: str,
        file_format: str,
        table: LakeTable,
        directories: Mapping[str, str],
    ) -> str:
        external_table = catalog.qualified(self.database, name)
        location = self.lake.folder_uri(table.folder)
        partition_locations = {
            folder: posixpath.join(self.lake.root, directory)
            for folder, directory in directories.items()
        }
        catalog.register_folders(
            self.spark,
            external_table,
            schema,
            file_format,
            location,
            partition_locations,
        )
        return external_table


def _build_records_sql(source_sql: str, positions_sql: str) -> str:
    return f"""
        SELECT folder, positions, {csv_text.split_fields("line")} AS fields
        FROM (SELECT *, {let("header", csv_text.parse_header_names("get(lines, 0)"), positions_sql)} AS positions
              FROM (SELECT folder, {csv_text.split_lines("content")} AS lines FROM ({source_sql})))
        LATERAL VIEW explode(slice(lines, 2, size(lines))) AS line"""
