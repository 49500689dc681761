"""Runs NumPy work inside tasks on Arrow batches, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.llm.arrays import run_starts
from lakeferry.session import ship_package

# Small enough that the arrays derived from a slice stay in the processor's cache.
SLICE_BYTES = 128 * 1024

Columns = Sequence


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn each partition's batches into any number of column lists, laid out as the DDL ``schema`` says."""
    ship_package(frame.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            if columns and len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=layout)

    return frame.mapInArrow(run, fields)


def map_texts(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each of a frame's `text_slices` into one list of columns."""
    return map_batches(
        frame,
        lambda batches: map(work, slice_text_batches(batches, slice_bytes)),
        schema,
    )


def apply_text_udf(
    documents: DataFrame, work: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """A struct with the fields of ``schema`` that ``work`` computes from slices of the ``text`` column alone."""
    ship_package(documents.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        results = [
            pa.RecordBatch.from_arrays(list(work(rows["text"])), schema=layout)
            for rows in slices
        ]
        return pa.Table.from_batches(results, layout).to_struct_array().combine_chunks()

    return F.arrow_udf(run, fields)(F.col("text").cast("string"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose ``text`` takes about ``slice_bytes``."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        for first, end in pairwise(
            [*run_starts(np.cumsum(sizes) // slice_bytes), batch.num_rows]
        ):
            yield batch.slice(first, end - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, least_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows that are sorted by ``key`` into tables of about ``least_bytes`` that split no key."""
    held, size = [], 0
    for rows in slice_text_batches(batches):
        if size >= least_bytes:
            rest_of_key = pc.index(
                pc.equal(rows[key], held[-1][key][-1]), False
            ).as_py()
            if rest_of_key >= 0:
                yield pa.Table.from_batches([*held, rows.slice(0, rest_of_key)])
                held, size, rows = [], 0, rows.slice(rest_of_key)
        held.append(rows)
        size += rows.nbytes
    if held:
        yield pa.Table.from_batches(held)


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text as UTF-8; null gives no bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_text_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a space, and the offsets at which they start and the last ends."""
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(b" ".join([*texts, b""]), np.uint8), offsets


def transposed(rows: Iterable[Sequence]) -> Columns:
    """The columns of some rows."""
    return list(zip(*rows))
