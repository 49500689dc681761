"""Order-dependent operations on skewed groups that may be too large for one task.

A window function sorts each group in a single task. These operators instead use aggregates, which
combine map-side before the shuffle, or split groups into ranges that are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.scaling import join_null_safe, materialize


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order (nulls first), plus any group aggregates.

    The remaining columns break ties, so the result does not depend on input row order.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    last_row = F.max(F.struct(*order_by, *other_cols)).alias("_last")
    grouped = df.groupBy(*keys).agg(
        last_row, *[value.alias(name) for name, value in aggregates.items()]
    )
    return grouped.select(*keys, "_last.*", *aggregates).select(
        *df.columns, *aggregates
    )


def filter_since_batch_start(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to rows at or after the batch's minimum ``column`` value, so the scan skips older data."""
    return history.where(F.col(column) >= batch.agg(F.min(column)).scalar())


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    group_totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lag/lead values within each group, in ascending ``order_by`` order.

    ``totals`` sum non-null values up to and including the current row, and ``group_totals`` over the
    whole group; ``previous`` and ``following`` are lag and lead values. ``order_by`` must be unique
    within a group, and ``keys`` may be empty.

    Rows are range-partitioned, so a hot key spans many partitions. Each partition is processed
    independently, then adjusted with summaries of the group's other partitions.
    """
    totals, group_totals, previous, following = (
        totals or {},
        group_totals or {},
        previous or {},
        following or {},
    )
    # Range bounds are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned, metrics = materialize(partitioned, last_slice=F.max("_slice"))

    local_window = Window.partitionBy("_slice", *keys)
    ordered_window = local_window.orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        **{name: F.sum(value).over(running_window) for name, value in totals.items()},
        **{
            name: F.sum(value).over(local_window)
            for name, value in group_totals.items()
        },
        **{name: F.lag(value).over(ordered_window) for name, value in previous.items()},
        **{
            name: F.lead(value).over(ordered_window)
            for name, value in following.items()
        },
    }
    if not metrics["last_slice"]:
        return partitioned.withColumns(window_cols).drop("_slice")

    sort_key = F.struct(*order_by)
    summaries = partitioned.groupBy("_slice", *keys).agg(
        *[
            F.sum(value).alias(name)
            for name, value in {**totals, **group_totals}.items()
        ],
        *[F.max_by(value, sort_key).alias(name) for name, value in previous.items()],
        *[F.min_by(value, sort_key).alias(name) for name, value in following.items()],
    )
    group_window = Window.partitionBy(*keys)
    cross_partition_window = group_window.orderBy("_slice")
    carryover = F.struct(
        *[
            (F.sum(name).over(cross_partition_window) - F.col(name)).alias(name)
            for name in totals
        ],
        *[
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in group_totals
        ],
        *[F.lag(name).over(cross_partition_window).alias(name) for name in previous],
        *[F.lead(name).over(cross_partition_window).alias(name) for name in following],
    )
    # Only a partition's first and last groups can span partitions, so each has at most two correction rows.
    partition_count = F.count("*").over(group_window).alias("_slices")
    corrections = summaries.select(
        "_slice", *keys, carryover.alias("_carried"), partition_count
    ).where("_slices > 1")
    # Checkpointing loses partitioning metadata, and hash partitioning would colocate several ranges of a hot key.
    repartitioned = partitioned.repartitionById(metrics["last_slice"] + 1, "_slice")
    joined = join_null_safe(
        repartitioned, F.broadcast(corrections), ["_slice", *keys], "left"
    )

    for name in (*totals, *group_totals):
        window_cols[name] += F.zeroifnull(f"_carried.{name}")
    for offset_fn, names in ((F.lag, previous), (F.lead, following)):
        for name in names:
            is_boundary = offset_fn(F.lit(True)).over(ordered_window).isNull()
            window_cols[name] = F.when(
                is_boundary, F.col(f"_carried.{name}")
            ).otherwise(window_cols[name])
    return joined.withColumns(window_cols).drop("_slice", "_slices", "_carried")


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id_col: str
) -> DataFrame:
    """Add each row's 1-based ``rank`` among its group's non-null values, and their count as ``ranked``.

    Rows with a null value get rank 0. Exact quantiles can be looked up by rank.
    """
    non_null_flag = F.col(value_col).isNotNull().cast("int")
    return with_window_columns(
        df,
        keys,
        [value_col, row_id_col],
        totals={"rank": non_null_flag},
        group_totals={"ranked": non_null_flag},
    )
