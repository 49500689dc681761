"""Reads files of unknown format as text chunks, detecting the format from content rather than file names."""

from __future__ import annotations

import codecs
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.functions.value_types import TYPE_BITS
from lakeferry.scaling import materialize, get_shuffle_partitions, estimate_task_count
from lakeferry.session import ship_package
from lakeferry.sources.object_store import ObjectStore

CHUNK_BYTES = 2 << 20
GZIP_SIGNATURE = b"\x1f\x8b"
PARQUET_SIGNATURE = b"PAR1"

_CELLS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "value": pa.string(), "fits": pa.int32()})
)
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "piece_no": pa.int32(),
        "text": pa.string(),
        "first_line": pa.string(),
        "kind": pa.string(),
        "declared": _CELLS_TYPE,
        "body_sha256": pa.string(),
    }
)
_FIRST_LINE = re.compile(r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))++')
_PARQUET_ROWS_PER_CHUNK = 8192


def read_chunks(
    store: ObjectStore, files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split files, given by ``path`` and ``size``, into numbered ``text`` chunks at record boundaries.

    Gzip files are decompressed first. Text chunks include the file's ``first_line``, and Parquet rows are
    serialized as JSON arrays of strings. Each file ends with an empty trailer chunk containing its ``kind``
    (``text``, ``parquet``, ``binary`` or ``unreadable``), the digest of the decompressed body and,
    for Parquet, the ``declared`` columns.
    """
    spark = files.sparkSession
    ship_package(spark)
    files, metrics = materialize(
        files.select("path", "size"), bytes=F.sum("size"), largest=F.max("size")
    )
    num_tasks = estimate_task_count(spark, metrics["rows"], metrics["bytes"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk_index, chunk in enumerate(_pieces(store, path, chunk_bytes)):
                rows.append(
                    {"path": path, "piece_no": chunk_index, "text": "", **chunk}
                )
                buffered_chars += len(rows[-1]["text"])
                if buffered_chars >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    def split_files(df: DataFrame) -> DataFrame:
        return df.repartition(num_tasks).mapInArrow(
            read_partition, from_arrow_schema(_CHUNK_SCHEMA)
        )

    chunks = split_files(files.where(F.col("size") <= chunk_bytes))
    if (metrics["largest"] or 0) > chunk_bytes:
        large_file_chunks = split_files(files.where(F.col("size") > chunk_bytes))
        chunks = chunks.union(
            large_file_chunks.repartition(
                max(num_tasks, get_shuffle_partitions(spark)), "path", "piece_no"
            )
        )
    return materialize(chunks)[0]


def _pieces(store: ObjectStore, path: str, chunk_bytes: int) -> Iterator[dict]:
    digest = hashlib.sha256()

    def read_and_hash_blocks(body: BinaryIO) -> Iterator[bytes]:
        for block in iter(partial(body.read, chunk_bytes), b""):
            digest.update(block)
            yield block

    try:
        with store.open(path) as file:
            body = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if _starts_with(file, GZIP_SIGNATURE)
                else file
            )
            if _starts_with(body, PARQUET_SIGNATURE):
                sum(map(len, read_and_hash_blocks(body)))
                parquet_file = pq.ParquetFile(body)
                yield from map(
                    _to_text_chunk,
                    parquet_file.iter_batches(
                        _PARQUET_ROWS_PER_CHUNK, use_threads=False
                    ),
                )
                declared_columns = [
                    {"name": field.name, "fits": _compatible_type_mask(field.type)}
                    for field in parquet_file.schema_arrow
                ]
                trailer = {"kind": "parquet", "declared": declared_columns}
            else:
                yield from _iter_text_chunks(read_and_hash_blocks(body))
                trailer = {"kind": "text"}
        yield {**trailer, "body_sha256": digest.hexdigest()}
    except UnicodeError:
        yield {"kind": "binary"}
    except (
        OSError,
        EOFError,
        ValueError,
        OverflowError,
        zlib.error,
        pa.ArrowException,
    ):
        yield {"kind": "unreadable"}


def _starts_with(stream: BinaryIO, signature: bytes) -> bool:
    has_signature = stream.read(len(signature)) == signature
    stream.seek(0)
    return has_signature


def _iter_text_chunks(blocks: Iterable[bytes]) -> Iterator[dict]:
    first_line = None
    for text in _split_at_record_boundaries(codecs.iterdecode(blocks, "utf-8-sig")):
        if "\0" in text:
            raise UnicodeError("text holds no NUL")
        if first_line is None and (match := _FIRST_LINE.search(text)):
            first_line = match[0]
        yield {"text": text, "first_line": first_line}


def _split_at_record_boundaries(texts: Iterable[str]) -> Iterator[str]:
    """Split text at newlines outside quotes. JSON Lines may have unbalanced quotes and can split at any newline."""
    buffer, is_json = "", None
    for text in texts:
        buffer += text
        if is_json is None and len(stripped := buffer.lstrip()) > 1:
            is_json = stripped.startswith('{"')
        split_pos = buffer.rfind("\n") + 1
        in_quotes = not is_json and buffer.count('"', 0, split_pos) % 2
        while in_quotes:
            line_start = buffer.rfind("\n", 0, split_pos - 1) + 1
            in_quotes = buffer.count('"', line_start, split_pos) % 2 == 0
            split_pos = line_start
        if split_pos:
            yield buffer[:split_pos]
            buffer = buffer[split_pos:]
    if buffer:
        yield buffer


def _to_text_chunk(rows: pa.RecordBatch) -> dict:
    columns = [_stringify_column(column) for column in rows.columns]
    return {"text": "".join(f"{json.dumps(row)}\n" for row in zip(*columns))}


def _stringify_column(column: pa.Array) -> list[str | None]:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us"), safe=False)
    return [None if value is None else str(value) for value in column.to_pylist()]


def _compatible_type_mask(arrow_type: pa.DataType) -> int:
    """Return the bitmask of types compatible with an Arrow type, as defined in `value_types`."""
    if pa.types.is_integer(arrow_type):
        fits_int32 = (
            arrow_type.bit_width + pa.types.is_unsigned_integer(arrow_type) <= 32
        )
        return TYPE_BITS["int"] * fits_int32 + TYPE_BITS["bigint"] + TYPE_BITS["double"]
    if pa.types.is_date(arrow_type):
        return TYPE_BITS["date"] + TYPE_BITS["timestamp"]
    predicates = {
        "double": pa.types.is_floating,
        "boolean": pa.types.is_boolean,
        "timestamp": pa.types.is_timestamp,
    }
    return sum(
        TYPE_BITS[name]
        for name, predicate in predicates.items()
        if predicate(arrow_type)
    )
