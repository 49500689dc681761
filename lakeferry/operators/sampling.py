"""Exact, deterministic stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div
from lakeferry.functions.sql_text import identifier
from lakeferry.scaling import explode_count, join_null_safe, broadcast_if_small

_MIN_BAND_BITS = 8
_ROWS_PER_BAND = 2_000_000


def stratified_sample(
    table: DataFrame, stratum_column: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows from each stratum, rounded up, without replacement.

    Each row's values are hashed with the seed and the lowest hashes are selected, so the sample is
    independent of row order and partitioning. Duplicate rows are numbered so that each gets its own
    hash. The hash range is split into bands, and only bands that contain sampled rows are ranked,
    each separately, which avoids sorting an entire stratum.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    columns = list(map(identifier, table.columns))
    row_counts = table.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unique_rows = row_counts.where("_copies = 1").withColumn("_copy", F.col("_copies"))
    numbered_rows = unique_rows.unionByName(
        explode_count(row_counts.where("_copies > 1"), "_copies", "_copy")
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns), "_copy")
    band_bits = max(_MIN_BAND_BITS, (table.count() // _ROWS_PER_BAND).bit_length())
    hashed_rows = numbered_rows.withColumn("_ticket", row_hash).withColumn(
        "_band", F.shiftright("_ticket", 64 - band_bits)
    )

    stratum_window = Window.partitionBy(stratum_column)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    remaining_quota = (
        ceil_div(F.sum("count").over(stratum_window), one_in) - preceding_count
    )
    bands = (
        hashed_rows.groupBy(stratum_column, "_band")
        .count()
        .select(stratum_column, "_band", remaining_quota.alias("_places"))
    )

    # Broadcast up front: switching to a broadcast join after the shuffle may leave all rows in a single task.
    candidates = join_null_safe(
        hashed_rows,
        broadcast_if_small(bands.where("_places > 0")),
        [stratum_column, "_band"],
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_column, "_band").orderBy("_ticket", *columns)
    )
    return (
        candidates.withColumn("_rank", rank).where("_rank <= _places").select(*columns)
    )
