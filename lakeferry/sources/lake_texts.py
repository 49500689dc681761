"""Reads the CSV files in a listing as rows of text, splitting large files into chunks."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.csv_text import BYTE_ORDER_MARK, QUOTED
from lakeferry.scaling import materialize, get_shuffle_partitions, estimate_task_count
from lakeferry.session import ship_package
from lakeferry.sources.object_store import BLOCK_BYTES, ObjectStore

# Matches a complete line, including its terminator. Doesn't match if a quoted field is unclosed.
_FIELD_PATTERN = rf'(?:{QUOTED}|(?!"))[^,\n]*+'
_COMPLETE_LINE_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n")


def read_texts(
    store: ObjectStore, files: DataFrame, chunk_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read files, given by ``path`` and ``size``, adding ``content`` and ``records_before`` as `records` expects.

    Unlike Spark's file readers, this takes its file list from a DataFrame, so a crawl can read only new
    files. Chunks of large files are repartitioned so that multiple tasks can parse one file in parallel.
    """
    spark = files.sparkSession
    is_large = F.col("size") > chunk_bytes
    files, metrics = materialize(files, bytes=F.sum("size"), large=F.count_if(is_large))
    num_tasks = estimate_task_count(spark, metrics["rows"], metrics["bytes"])
    small_file_chunks = with_text_chunks(
        store, files.where(~is_large).repartition(num_tasks), chunk_bytes
    )
    if not metrics["large"]:
        return small_file_chunks
    large_file_chunks = with_text_chunks(
        store, files.where(is_large).repartition(num_tasks), chunk_bytes
    )
    return small_file_chunks.union(
        large_file_chunks.repartition(
            max(num_tasks, get_shuffle_partitions(spark)), "path", "records_before"
        )
    )


def with_text_chunks(
    store: ObjectStore, files: DataFrame, chunk_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read files like `read_texts`, but without repartitioning. Also supports streaming DataFrames."""
    ship_package(files.sparkSession)
    schema = (
        StructType(list(files.schema))
        .add("content", "string")
        .add("records_before", "long")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, buffered_chars = [], 0
            for row_index, path in enumerate(batch["path"].to_pylist()):
                for text, records_before in split_into_chunks(
                    store.blocks(path, chunk_bytes, decompress=True)
                ):
                    chunks.append((row_index, text, records_before))
                    buffered_chars += len(text)
                    if buffered_chars >= chunk_bytes:
                        yield _append_text_columns(batch, chunks)
                        chunks, buffered_chars = [], 0
            if chunks:
                yield _append_text_columns(batch, chunks)

    return files.mapInArrow(read_partition, schema)


def split_into_chunks(blocks: Iterable[bytes]) -> Iterator[tuple[str, int]]:
    """Yield chunks containing the header and complete records, each with the number of preceding records."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    blocks = iter(blocks)
    header = ""
    buffer = decoder.decode(next(blocks, b""))
    records_before = 0
    for block in blocks:
        position = int(not header and buffer.startswith(BYTE_ORDER_MARK))
        record_count = 0
        chunk_header = header
        while line_match := _COMPLETE_LINE_PATTERN.match(buffer, position):
            position = line_match.end()
            if line_match[0] not in ("\n", "\r\n"):
                record_count += bool(header)
                header = header or buffer[:position]
        if header and record_count:
            yield chunk_header + buffer[:position], records_before
        if header:
            buffer = buffer[position:]
            records_before = records_before + record_count
        buffer += decoder.decode(block)
    yield header + buffer + decoder.decode(b"", final=True), records_before


def _append_text_columns(
    batch: pa.RecordBatch, chunks: list[tuple[int, str, int]]
) -> pa.RecordBatch:
    row_indices, texts, records_before = zip(*chunks)
    expanded_batch = batch.take(pa.array(row_indices)).append_column(
        "content", pa.array(texts, pa.string())
    )
    return expanded_batch.append_column(
        "records_before", pa.array(records_before, pa.int64())
    )
