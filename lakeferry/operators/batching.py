"""Bin-packs objects into batches that fit within the copier's time limit."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div
from lakeferry.operators.ordering import with_window_columns
from lakeferry.scaling import collect_metadata

# Maximum duration of one copy run.
TIME_LIMIT_SECONDS = 900

# Copy cost model: a fixed overhead per object plus transfer time at a constant throughput.
OVERHEAD_MS = 500
BYTES_PER_MS = 50_000

_CLASSES_PER_DOUBLING = 32


class _BatchRange(NamedTuple):
    """Consecutive batches with the same remaining capacity."""

    first_batch: int
    batches: int
    room_ms: int


class _Allocation(NamedTuple):
    """Consecutive objects of a size class, assigned evenly to consecutive batches."""

    size_class: int
    first_place: int
    last_place: int
    first_batch: int
    per_batch: int


def pack_batches(
    listing: DataFrame, limit_ms: int = TIME_LIMIT_SECONDS * 1000
) -> DataFrame:
    """Assign each object a ``batch_no`` so that no batch's total ``cost_ms`` exceeds the limit.

    An object that exceeds the limit by itself is flagged ``oversize`` and gets its own batch.

    Uses first-fit decreasing over size classes whose costs differ by about 2%. There are only a few
    hundred classes regardless of the object count, and only the classes are packed sequentially. Each
    object's batch is then derived from its row number within its class.
    """
    cost = OVERHEAD_MS + ceil_div(F.col("size"), BYTES_PER_MS)
    size_class = F.greatest(
        F.floor(F.log2(limit_ms / cost) * _CLASSES_PER_DOUBLING), F.lit(-1)
    )
    objects = listing.select(
        "path", cost.alias("cost_ms"), size_class.alias("size_class")
    )

    size_classes = objects.groupBy("size_class").agg(
        F.count("*").alias("members"), F.max("cost_ms").alias("cost_ms")
    )
    records = [
        alloc._asdict()
        for alloc in _first_fit(
            sorted(collect_metadata(size_classes, "size classes")), limit_ms
        )
    ]
    schema = pa.schema(dict.fromkeys(_Allocation._fields, pa.int64()))
    allocations = listing.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, schema)
    )

    return (
        with_window_columns(
            objects, ["size_class"], ["path"], totals={"place": F.lit(1)}
        )
        .join(F.broadcast(allocations), "size_class")
        .where("place BETWEEN first_place AND last_place")
        .selectExpr(
            "path",
            "cost_ms",
            f"cost_ms > {limit_ms} AS oversize",
            "first_batch + (place - first_place) div per_batch AS batch_no",
        )
    )


def _first_fit(size_classes: list[Row], limit_ms: int) -> Iterator[_Allocation]:
    """Allocate size classes in descending cost order to the first batches with capacity for the class's maximum cost."""
    batch_ranges = [_BatchRange(1, sum(row.members for row in size_classes), limit_ms)]
    for size_class, num_objects, cost_ms in size_classes:
        cost_ms = min(cost_ms, limit_ms)
        num_assigned = 0
        index = 0
        while num_assigned < num_objects:
            first_batch, num_batches, remaining_ms = batch_ranges[index]
            if per_batch := min(remaining_ms // cost_ms, num_objects - num_assigned):
                num_used = min(num_batches, (num_objects - num_assigned) // per_batch)
                yield _Allocation(
                    size_class,
                    num_assigned + 1,
                    num_assigned + num_used * per_batch,
                    first_batch,
                    per_batch,
                )
                num_assigned += num_used * per_batch
                batch_ranges[index] = _BatchRange(
                    first_batch, num_used, remaining_ms - per_batch * cost_ms
                )
                if num_used < num_batches:
                    batch_ranges.insert(
                        index + 1,
                        _BatchRange(
                            first_batch + num_used, num_batches - num_used, remaining_ms
                        ),
                    )
            index += 1
