"""Utilities that maintain parallelism and bound resource usage regardless of input size and skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add, and_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from lakeferry.functions.arithmetic import MIB, int_div
from lakeferry.functions.sql_text import identifier
from lakeferry.session import prepare_session, ship_package
from lakeferry.sources import filesystem

BROADCAST_BYTES = 64 * MIB
METADATA_ROWS = 1_000_000

# File I/O tasks are sized by bytes; the cost of opening an object is estimated as an equivalent transfer size.
BYTES_PER_TASK = 1024 * MIB
FILE_OPEN_COST_BYTES = MIB // 4

_FILTER_BITS_PER_KEY = 64
_MAX_FILTER_BITS = 1 << 28
_MAX_FILES_INSPECTED = 64
_MIN_SPLIT_BYTES = 4 * MIB
_NUMBERS_PER_ROW = 65_536


def materialize(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame to shared storage and compute aggregate metrics in the same pass.

    The metrics always include ``rows``. Checkpointing prevents recomputation after executor loss,
    which matters when the lineage includes file operations or sampling.
    """
    prepare_session(df.sparkSession)
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return df.observe(observation, *metric_exprs).checkpoint(), observation.get


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame's measured size allows it, otherwise a sort-merge join.

    Use this when the other side is expensive to shuffle, such as object content. Choosing the strategy
    up front avoids a speculative shuffle of that side. As with `prepare_for_skew_join`, the result
    supports skew join optimization.
    """
    return broadcast_if_small_with_metrics(df)[0]


def broadcast_if_small_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `broadcast_if_small`, but also return the metrics from `materialize`."""
    row_bytes = reduce(
        add, map(_estimate_field_bytes, df.schema), F.lit(32).cast("bigint")
    )
    checkpointed_df, observed_metrics = materialize(
        df, bytes=F.sum(row_bytes), **metrics
    )
    if (observed_metrics["bytes"] or 0) > BROADCAST_BYTES:
        return checkpointed_df.hint("merge"), observed_metrics
    return (
        checkpointed_df.coalesce(df.sparkSession.sparkContext.defaultParallelism).hint(
            "broadcast"
        ),
        observed_metrics,
    )


def join_lookup(
    large_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi join with a lookup table, minimizing the shuffle of the large side.

    A small lookup is broadcast. Otherwise, its keys are hashed into a bounded-size Bloom filter with one
    bit set per key. The filter is broadcast to drop most unmatched rows before the shuffle.
    """
    lookup_df, metrics = broadcast_if_small_with_metrics(lookup_df)
    if (metrics["bytes"] or 0) > BROADCAST_BYTES:
        bit_index_sql = f"pmod(xxhash64({identifier(key)}), {min(_FILTER_BITS_PER_KEY * metrics['rows'], _MAX_FILTER_BITS)})"
        word_index = F.expr(f"{bit_index_sql} div 64")
        bit_mask = F.expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
        bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        large_df = large_df.join(
            F.broadcast(materialize(bloom_filter_df)[0]), is_bit_set, "left_semi"
        )
    return large_df.join(lookup_df, key, how)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance per-key aggregates before joining them back to rows with potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if each side of the join has its own
    shuffle, so the join must not reuse the aggregation's partitioning.
    """
    return aggregated_df.hint("rebalance")


def _estimate_field_bytes(field: StructField) -> Column:
    column = F.col(identifier(field.name))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return F.coalesce(F.octet_length(F.to_json(column)), F.lit(0)) + 16


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata, such as table or partition listings, to the driver; raise if it exceeds `METADATA_ROWS`."""
    rows = df.limit(METADATA_ROWS + 1).collect()
    if len(rows) > METADATA_ROWS:
        raise ValueError(f"more than {METADATA_ROWS} {description}")
    return rows


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from the left side."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in right_key_aliases.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_key_aliases), condition, how).drop(
        *right_key_aliases.values()
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a column's expression into every filter that uses it.
    Producing the column with a generator blocks that pushdown.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, or the default parallelism if that is higher."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work, but only if the input splits would use at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        0 < len(files) <= min(cores / 2, _MAX_FILES_INSPECTED)
        and sum(map(_estimate_file_splits, files)) <= cores / 2
    ):
        return df.repartition(cores, *keys)
    return df


def _estimate_file_splits(file_uri: str) -> float:
    if not file_uri.endswith(".parquet"):
        return 1
    try:
        fs, path = filesystem.resolve(unquote(file_uri))
        num_row_groups = pq.read_metadata(path, filesystem=fs).num_row_groups
    except (OSError, pa.ArrowException):
        # Only Spark can access this store, so rely on its default input splits.
        return math.inf
    return min(
        num_row_groups, math.ceil(fs.get_file_info(path).size / _MIN_SPLIT_BYTES)
    )


def explode_count(df: DataFrame, count_col: str, number: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1. Large counts are split across tasks to avoid skew."""
    last_block = int_div(F.col(count_col) - 1, _NUMBERS_PER_ROW)
    blocks_df = df.withColumn(
        "_block",
        F.explode(F.when(F.col(count_col) > 0, F.sequence(F.lit(0), last_block))),
    )
    block_offset = F.col("_block") * _NUMBERS_PER_ROW
    numbers = F.sequence(
        block_offset + 1, F.least(block_offset + _NUMBERS_PER_ROW, F.col(count_col))
    )
    return (
        blocks_df.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(number, F.explode(numbers))
        .drop("_block")
    )


def estimate_task_count(
    spark: SparkSession, objects: int, total_bytes: float | None = 0
) -> int:
    """Estimate the number of tasks to use for file I/O.

    AQE would size tasks by the rows holding the file paths rather than by the size of the files.
    """
    tasks_by_cost = math.ceil(
        (objects * FILE_OPEN_COST_BYTES + (total_bytes or 0)) / BYTES_PER_TASK
    )
    return max(
        1,
        min(
            objects,
            4 * get_shuffle_partitions(spark),
            max(tasks_by_cost, spark.sparkContext.defaultParallelism),
        ),
    )


def with_task_results(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    row_func: Callable[..., dict],
) -> DataFrame:
    """Call ``row_func`` for each row on the executors, and append its results as columns.

    Intended for file operations that have no Spark expression. The ``input_cols`` values are passed as
    keyword arguments. ``output_ddl`` is the result schema; columns missing from a result are null.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [row_func(**row) for row in batch.select(input_cols).to_pylist()]
            result_columns = pa.RecordBatch.from_pylist(results, arrow_schema).columns
            yield pa.RecordBatch.from_arrays(
                batch.columns + result_columns, batch.schema.names + arrow_schema.names
            )

    return df.mapInArrow(
        process_batches, StructType(df.schema.fields + output_schema.fields)
    )
