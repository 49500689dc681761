"""A file-based table with atomic commits.

Spark's overwrite modes delete data before the write completes, so an interrupted job corrupts the table.
Here each change is written to a new subfolder and then committed by a small version file that lists the
table's folders. Nothing is deleted, so readers of older versions are unaffected.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.lake_paths import NULL_PARTITION, stored_partition
from lakeferry.functions.sql_text import identifier
from lakeferry.scaling import collect_metadata, empty_frame
from lakeferry.sources import filesystem
from lakeferry.sources.csv_files import csv_schema, read_csv, write_csv

# Number of appended folders in a tier that are compacted into one of the next tier. Tiering limits write amplification.
FOLDERS_PER_TIER = 16


@dataclass(frozen=True)
class Version:
    """Snapshot metadata stored in a version file."""

    number: int
    schema: dict
    # ID of the latest committed streaming batch.
    batch_id: int | None
    # Folders by partition value; an unpartitioned table uses the single key "".
    folders: dict[str, list[str]]
    # Compaction tier of each appended folder: the number of times its rows have been compacted.
    tiers: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet or CSV table, optionally partitioned by one column.

    Every write takes an optional streaming ``batch_id`` and is skipped if that batch is already
    committed, which makes micro-batch replays idempotent.
    """

    spark: SparkSession
    root: str
    partition_by: str | None = None
    file_format: str = "parquet"
    folders_per_tier: int = FOLDERS_PER_TIER

    def current(self) -> Version | None:
        version_files = filesystem.list_child_names(f"{self.root}/_versions")
        return (
            Version(
                **filesystem.read_json(f"{self.root}/_versions/{version_files[-1]}")
            )
            if version_files
            else None
        )

    def exists(self) -> bool:
        return self.current() is not None

    def partitions(self) -> set[str]:
        version = self.current()
        return set(version.folders) if version else set()

    def holds_batch(self, batch_id: int | None) -> bool:
        version = self.current() if batch_id is not None else None
        return (
            version is not None
            and version.batch_id is not None
            and batch_id <= version.batch_id
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.root}")
        selected = (
            version.folders
            if partitions is None
            else set(partitions) & set(version.folders)
        )
        return self._read(
            version,
            [folder for value in sorted(selected) for folder in version.folders[value]],
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the current snapshot, or return ``default_df`` if the table doesn't exist yet."""
        return self.read() if self.exists() else default_df

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Earlier appends are compacted periodically, so the folder count grows logarithmically."""
        self._fold()
        self._change(df, lambda value: True, batch_id, foldable=True)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._change(df, lambda value: False, batch_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Every row must belong to one of them or to a new partition."""
        self._change(df, lambda value: value not in partitions, batch_id)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[str]:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``updates_df``.

        Other partitions are neither read nor written. Returns the affected partitions, which are
        found in an initial pass over ``updates_df``.
        """
        affected_partitions = {""}
        if self.partition_by:
            value = F.coalesce(
                stored_partition(F.col(self.partition_by)).cast("string"),
                F.lit(NULL_PARTITION),
            )
            affected_partitions = {
                row[0]
                for row in collect_metadata(
                    updates_df.select(value).distinct(), "partitions"
                )
            }
        combined_df = (
            self.read(affected_partitions).unionByName(updates_df)
            if self.exists()
            else updates_df
        )
        self.replace_partitions(merge_fn(combined_df), affected_partitions, batch_id)
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List folders from superseded or incomplete writes, which a retention policy may expire."""
        version = self.current()
        used = {
            folder.split("/")[0]
            for folders in (version.folders if version else {}).values()
            for folder in folders
        }
        written = [
            name
            for name in filesystem.list_child_names(self.root)
            if name.startswith("write_id=")
        ]
        return [f"{self.root}/{name}" for name in written if name not in used]

    @property
    def _keys(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _read(self, version: Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return empty_frame(self.spark, schema)
        if self.file_format == "csv":
            return read_csv(self.spark, paths, schema, self._keys, basePath=self.root)
        df = (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )
        return df.select(*map(identifier, schema.names))

    def _change(
        self,
        df: DataFrame,
        should_keep: Callable[[str], bool],
        batch_id: int | None,
        foldable: bool = False,
    ) -> None:
        if self.holds_batch(batch_id):
            return
        previous = self.current() or Version(0, {}, None, {})
        folders = {
            value: names
            for value, names in previous.folders.items()
            if should_keep(value)
        }
        tiers = dict(previous.tiers)
        for value, folder in self._write(df, previous.number + 1).items():
            folders[value] = [*folders.get(value, []), folder]
            if foldable:
                tiers[folder] = 0

        schema = (
            csv_schema(df.schema)
            if self.file_format == "csv"
            else df.schema.toNullable()
        )
        latest_batch_id = previous.batch_id if batch_id is None else batch_id
        self._commit(
            Version(
                previous.number + 1, schema.jsonValue(), latest_batch_id, folders, tiers
            )
        )

    def _fold(self) -> None:
        """Compact each full tier into one folder, committing separate versions that leave the data unchanged."""
        while (previous := self.current()) and (
            to_compact := self._full_tiers(previous)
        ):
            df = self._read(
                previous, [folder for names in to_compact.values() for folder in names]
            )
            folders = previous.folders | {
                value: previous.folders[value][: -len(names)]
                for value, names in to_compact.items()
            }
            tiers = dict(previous.tiers)
            for value, folder in self._write(df, previous.number + 1).items():
                folders[value], tiers[folder] = [*folders[value], folder], tiers[
                    to_compact[value][0]
                ] + 1
            self._commit(
                replace(
                    previous, number=previous.number + 1, folders=folders, tiers=tiers
                )
            )

    def _full_tiers(self, version: Version) -> dict[str, list[str]]:
        """Return each partition's latest folders if they form a full tier."""

        def is_full_tier(folders: list[str]) -> bool:
            tiers = [
                version.tiers[folder] for folder in folders if folder in version.tiers
            ]
            return len(tiers) == self.folders_per_tier > 1 and len(set(tiers)) == 1

        latest_folders = {
            value: folders[-self.folders_per_tier :]
            for value, folders in version.folders.items()
        }
        return {
            value: folders
            for value, folders in latest_folders.items()
            if is_full_tier(folders)
        }

    def _commit(self, version: Version) -> None:
        used = {folder for folders in version.folders.values() for folder in folders}
        version = replace(
            version,
            tiers={
                folder: tier for folder, tier in version.tiers.items() if folder in used
            },
        )
        version_file = f"{self.root}/_versions/{version.number:012d}.json"
        if filesystem.exists(version_file):
            raise RuntimeError(f"another job changed {self.root} in the meantime")
        filesystem.write_json(version_file, asdict(version))

    def _write(self, df: DataFrame, version_number: int) -> dict[str, str]:
        folder = f"write_id=v{version_number}-{uuid.uuid4().hex[:8]}"
        location = f"{self.root}/{folder}"
        if self.file_format == "csv":
            write_csv(df, location, self._keys)
        elif self.partition_by:
            df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            ).parquet(location)
        else:
            df.write.parquet(location)
        if not self.partition_by:
            return {"": folder}
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in filesystem.list_child_names(location)
        }
