"""Object stores addressed by ``bucket/key``. All object I/O runs inside Spark tasks."""

from __future__ import annotations

import errno
import hashlib
import math
import posixpath
import time
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.functions.arithmetic import MIB
from lakeferry.scaling import (
    materialize,
    repartition_if_needed,
    estimate_task_count,
    with_task_results,
)
from lakeferry.session import scratch_folder, ship_package
from lakeferry.sources import file_names, filesystem
from lakeferry.sources.readable import ObjectSource
from lakeferry.sources.staging import STAGING_NAME_PATTERN, StagingArea, new_staging

BLOCK_BYTES = 8 * MIB

# After this many entries, a listing task returns its unvisited folders; each folder counts as several entries.
# The first task has a lower limit because it runs without parallelism.
FIRST_WALK_ENTRIES = 6_000
ENTRIES_PER_WALK = 100_000
ENTRIES_PER_FOLDER = 10
ENTRIES_PER_PAGE = 2_000

_LOOKUP_RETRY_SECONDS = 0.5

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "file": pa.string(),
    }
)


@dataclass
class ObjectStore:
    """An object store backed by files under ``root``: a folder, or a bare scheme such as ``s3://`` for all buckets.

    ``escape_keys`` allows any key to be stored on a hierarchical file system; see `file_names`.
    Uploads are staged under ``staging_root``, which defaults to ``root`` and must be on the same file
    system. ``system`` overrides the Arrow file system inferred from the root's scheme.
    ``max_object_bytes`` is an upper bound on object size that caps the estimates used to size tasks.
    """

    root: str
    escape_keys: bool = False
    staging_root: str | None = None
    system: fs.FileSystem | None = None
    max_object_bytes: float = math.inf

    def __post_init__(self) -> None:
        self.root = filesystem.to_absolute_location(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> ObjectStore:
        """Create an empty store in the shared scratch folder."""
        return cls(scratch_folder(spark, label), escape_keys=True)

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        system, path = filesystem.resolve(location)
        return self.system or system, path

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return an object's file system and physical file path."""
        system, base_path = self.resolve(self.root)
        if self.escape_keys:
            path = file_names.encode_path(path)
        elif filesystem.supports_directories(system) and {"", ".", ".."} & set(
            path.split("/")
        ):
            raise ValueError(f"{path!r} is not a file name under the store's root")
        return system, posixpath.join(base_path, path)

    def folder_uri(self, folder: str) -> str:
        """Return a folder's URI for use with Spark's built-in readers."""
        return posixpath.join(
            self.root,
            file_names.encode_folder(folder) if self.escape_keys and folder else folder,
        )

    def open(self, path: str) -> pa.NativeFile:
        system, file_path = self.locate(path)
        return system.open_input_file(file_path)

    def blocks(
        self, path: str, block_bytes: int = BLOCK_BYTES, decompress: bool = False
    ) -> Iterator[bytes]:
        """Yield an object's bytes in blocks, optionally decompressing based on the file extension."""
        system, file_path = self.locate(path)
        with system.open_input_stream(
            file_path, "detect" if decompress else None
        ) as stream:
            while block := stream.read(block_bytes):
                yield block

    def staging(self, spark: SparkSession) -> AbstractContextManager[StagingArea]:
        """Return a context manager for a temporary staging folder on this store's file system."""
        return new_staging(spark, *self._staging_base())

    def staging_folders(self) -> list[str]:
        """List the staging folders of running jobs and those orphaned by jobs killed before cleanup."""
        system, base_path = self._staging_base()
        entries = system.get_file_info(fs.FileSelector(base_path, allow_not_found=True))
        return sorted(
            entry.path
            for entry in entries
            if STAGING_NAME_PATTERN.fullmatch(entry.base_name)
        )

    def listing(self, spark: SparkSession, folder: str = "") -> DataFrame:
        """List ``path``, ``size`` and ``modified_at`` for all objects under a folder, including empty and hidden ones.

        ``file`` is the object's physical path relative to the root. Tasks traverse the tree and return
        unvisited folders for the next round, so a large tree fans out across the cluster. Tasks emit entries
        in pages; see `filesystem.list_directory` for how a single folder is listed.
        """
        ship_package(spark)
        start_path = self.resolve(self.folder_uri(folder.rstrip("/")))[1].rstrip("/")
        if self.escape_keys and folder and file_names.is_digest(start_path):
            # Subfolders of a digest-named folder are stored as its siblings, so list the parent.
            parent_listing = self.listing(spark, posixpath.dirname(folder.rstrip("/")))
            return parent_listing.where(
                F.col("path").startswith(f"{folder.rstrip('/')}/")
            )
        pending_folders = spark.range(0, 1, 1, 1).select(
            F.lit(start_path).alias("path")
        )
        listings = []
        while True:
            walk = partial(
                self._walk, ENTRIES_PER_WALK if listings else FIRST_WALK_ENTRIES
            )
            entries = pending_folders.mapInArrow(
                walk, from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
            )
            entries, metrics = materialize(
                entries, folders=F.expr("count_if(size IS NULL)")
            )
            listings.append(entries.where("size IS NOT NULL"))
            if not metrics["folders"]:
                return reduce(DataFrame.union, listings)
            pending_folders = (
                entries.where("size IS NULL")
                .select("path")
                .repartition(estimate_task_count(spark, metrics["folders"]))
            )

    def stat(self, paths: DataFrame) -> DataFrame:
        """Return ``path``, ``size`` and ``etag`` for paths confirmed to exist. File systems don't provide ETags."""
        return self.look_up(paths).where("size IS NOT NULL").drop("lookup_error")

    def look_up(self, paths: DataFrame) -> DataFrame:
        """Return the same metadata as `stat`, plus a row with a ``lookup_error`` for each failed lookup."""
        spark = paths.sparkSession
        distinct_paths = paths.select("path").where("path IS NOT NULL").distinct()
        distinct_paths = distinct_paths.repartition(
            spark.sparkContext.defaultParallelism
        )
        results = with_task_results(
            distinct_paths,
            ["path"],
            "size bigint, etag string, lookup_error string",
            self._stat,
        )
        return results.where("size IS NOT NULL OR lookup_error IS NOT NULL")

    def for_reading(self, paths: DataFrame) -> AbstractContextManager[ObjectSource]:
        """Return a context manager providing an `ObjectSource` for byte-range reads in tasks."""
        return nullcontext(ObjectSource(self.open, self.max_object_bytes))

    def with_md5(self, objects: DataFrame) -> DataFrame:
        """Read objects, given by ``path`` and ``size``, and add ``content_md5`` and ``bytes_read`` columns."""
        objects, metrics = materialize(objects, bytes=F.sum("size"))
        num_tasks = estimate_task_count(
            objects.sparkSession, metrics["rows"], metrics["bytes"]
        )
        return with_task_results(
            objects.repartition(num_tasks),
            ["path"],
            "content_md5 string, bytes_read bigint",
            self._md5,
        )

    def put(self, objects: DataFrame) -> Row:
        """Write each row's ``content`` to its ``path``, encoding text as UTF-8.

        Returns a row with the object count (``objects``) and the maximum object size (``largest``).
        """
        ship_package(objects.sparkSession)
        contents = repartition_if_needed(
            objects.select("path", F.col("content").cast("binary")), "path"
        )
        with self.staging(objects.sparkSession) as staging:
            written_sizes = contents.mapInArrow(
                partial(self._put, staging), "size bigint"
            )
            return written_sizes.selectExpr(
                "count(*) AS objects", "zeroifnull(max(size)) AS largest"
            ).first()

    def commit(self, staging: StagingArea, staged_path: str, path: str) -> None:
        """Commit a staged upload to its final object path."""
        file_path = self.locate(path)[1]
        if self.escape_keys and file_names.is_digest(file_path):
            staged_sidecar, stream = staging.create()
            with stream:
                stream.write(path.encode())
            staging.commit(staged_sidecar, file_names.key_sidecar_path(file_path))
        staging.commit(staged_path, file_path)

    def info(self, path: str) -> fs.FileInfo:
        """Return an object's metadata, retrying once if the lookup fails."""
        system, file_path = self.locate(path)
        try:
            return system.get_file_info(file_path)
        except OSError as error:
            time.sleep(
                0 if error.errno == errno.ENAMETOOLONG else _LOOKUP_RETRY_SECONDS
            )
            return system.get_file_info(file_path)

    def _staging_base(self) -> tuple[fs.FileSystem, str]:
        system, base_path = self.resolve(self.staging_root or self.root)
        if not base_path:
            raise ValueError(
                f"the store {self.root} needs a staging_root inside one of its buckets"
            )
        return system, base_path

    def _walk(
        self, entry_budget: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start_paths = (
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        for page in batched(
            (
                row
                for start_path in start_paths
                for row in self._entries(start_path, entry_budget)
            ),
            ENTRIES_PER_PAGE,
        ):
            yield pa.RecordBatch.from_pylist(list(page), _LISTING_SCHEMA)

    def _entries(self, start_path: str, entry_budget: int) -> Iterator[dict]:
        """Traverse a folder breadth-first within the entry budget, yielding files and unvisited folder paths."""
        system, base_path = self.resolve(self.root)
        pending_folders = deque([start_path])
        while pending_folders and entry_budget > 0:
            entry_budget -= ENTRIES_PER_FOLDER
            for entry in filesystem.list_directory(system, pending_folders.popleft()):
                if entry.is_file and not (
                    self.escape_keys and file_names.is_key_sidecar(entry.path)
                ):
                    entry_budget -= 1
                    relative_path = entry.path.removeprefix(base_path).lstrip("/")
                    path = (
                        _resolve_object_key(system, entry.path, relative_path)
                        if self.escape_keys
                        else relative_path
                    )
                    yield dict(
                        zip(
                            _LISTING_SCHEMA.names,
                            (
                                path,
                                entry.size,
                                (entry.mtime_ns or 0) // 1000,
                                relative_path,
                            ),
                        )
                    )
                elif (
                    entry.type == fs.FileType.Directory
                    and not STAGING_NAME_PATTERN.fullmatch(entry.base_name)
                ):
                    if len(pending_folders) * ENTRIES_PER_FOLDER < entry_budget:
                        pending_folders.append(entry.path)
                    else:
                        yield {"path": entry.path}
        yield from ({"path": folder} for folder in pending_folders)

    def _put(
        self, staging: StagingArea, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                staged_path, stream = staging.create()
                with stream:
                    stream.write(content.as_buffer())
                self.commit(staging, staged_path, path)
            yield pa.record_batch(
                {"size": pc.binary_length(batch["content"]).cast(pa.int64())}
            )

    def _stat(self, path: str) -> dict:
        try:
            file_info = self.info(path)
        except (OSError, ValueError) as error:
            return {"lookup_error": f"{type(error).__name__}: {error}"}
        return {"size": file_info.size if file_info.is_file else None}

    def _md5(self, path: str) -> dict:
        digest, bytes_read = hashlib.md5(), 0
        for block in self.blocks(path):
            digest.update(block)
            bytes_read += len(block)
        return {"content_md5": digest.hexdigest(), "bytes_read": bytes_read}


def _resolve_object_key(
    system: fs.FileSystem, file_path: str, relative_path: str
) -> str:
    if not file_names.is_digest(relative_path):
        return file_names.decode_path(relative_path)
    with system.open_input_stream(
        file_names.key_sidecar_path(file_path), compression=None
    ) as sidecar:
        return sidecar.read().decode()
