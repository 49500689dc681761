"""Objects stored as table rows instead of individual files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.functions.arithmetic import MIB
from lakeferry.scaling import join_lookup, materialize
from lakeferry.session import ship_package
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.readable import ObjectSource
from lakeferry.sources.staging import StagingArea

_ADDRESS_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "address": pa.string(),
        "bytes": pa.int64(),
        "reads": pa.int64(),
    }
)


@dataclass(frozen=True)
class PackedObjects:
    """A copy source backed by a DataFrame with ``path``, ``size``, ``etag`` and ``content`` columns.

    ``size`` is the listed size and may differ from the content length. Objects with null content are unreadable.
    """

    objects: DataFrame

    def stat(self, paths: DataFrame) -> DataFrame:
        """Return the full listing for the caller to join against. The content column is pruned from the scan."""
        return self.objects.select("path", "size", "etag")

    def look_up(self, paths: DataFrame) -> DataFrame:
        """Return the result of `stat` with a null ``lookup_error``, since table lookups can't fail."""
        return self.stat(paths).selectExpr("*", "string(NULL) AS lookup_error")

    @contextmanager
    def for_reading(self, paths: DataFrame) -> Iterator[ObjectSource]:
        """Spool the requested objects for the duration of the ``with`` block, so tasks can read byte ranges.

        Each object is written once, concatenated with the rest of its batch. Joining the content to the copies would
        shuffle a hot source once per copy, and creating and deleting a file per object costs more than the copy itself.
        """
        spark = paths.sparkSession
        readable_objects = self.objects.where("content IS NOT NULL")
        ship_package(spark)
        contents = readable_objects.select("path", F.col("content").cast("binary"))
        requested_objects = join_lookup(
            contents, paths.groupBy("path").agg(F.count("*").alias("reads")), "path"
        )
        with ObjectStore.scratch(spark, "spool").staging(spark) as staging:
            spool = _Spool(staging)
            spool_index = requested_objects.mapInArrow(
                spool.write, from_arrow_schema(_ADDRESS_SCHEMA)
            ).dropDuplicates(["source_path"])
            spool_index, metrics = materialize(
                spool_index,
                largest=F.max("bytes"),
                total=F.expr("sum(double(bytes) * reads)"),
            )
            addresses = spool_index.select("source_path", "address")
            yield ObjectSource(
                spool.open, metrics["largest"] or 0, addresses, metrics["total"] or 0
            )


@dataclass(frozen=True)
class _Spool:
    """Temporary storage that packs multiple objects into each file, addressed as ``file:start:size``."""

    space: StagingArea

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_path, stream = self.space.create()
            with pa.BufferedOutputStream(stream, MIB) as buffered_stream:
                buffered_stream.writelines(
                    content.as_buffer() for content in batch["content"]
                )
            file_name, sizes = (
                file_path.removeprefix(f"{self.space.folder}/"),
                pc.binary_length(batch["content"]).to_pylist(),
            )
            addresses = [
                f"{file_name}:{start}:{size}"
                for start, size in zip(accumulate(sizes, initial=0), sizes)
            ]
            yield pa.record_batch(
                [batch["path"], addresses, sizes, batch["reads"]],
                schema=_ADDRESS_SCHEMA,
            )

    def open(self, address: str | None) -> _SpooledObject:
        if address is None:
            raise FileNotFoundError("the source has no content")
        file_name, start, size = address.split(":")
        return _SpooledObject(
            self.space.system.open_input_file(f"{self.space.folder}/{file_name}"),
            int(start),
            int(size),
        )


class _SpooledObject:
    """A reader for one object's byte range within an open spool file."""

    def __init__(self, file: pa.NativeFile, start: int, size: int) -> None:
        self._file = file
        self._start = start
        self._size = size

    def size(self) -> int:
        return self._size

    def read_at(self, nbytes: int, offset: int) -> bytes:
        return self._file.read_at(
            max(min(nbytes, self._size - offset), 0), self._start + offset
        )

    def close(self) -> None:
        self._file.close()
