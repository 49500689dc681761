"""A uniform random shuffle into shards of exact sizes, using only built-in Spark functions.

The number of rows each partition sends to each shard is sampled first, from the distribution induced by
a uniform permutation. Rows are then permuted within their partition, exchanged once, and permuted
within their shard; see Gustedt, "Efficient Sampling of Random Permutations" (2008). There is no global
sort, and data values cannot cause task skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div, int_div
from lakeferry.llm.hypergeometric import hypergeometric
from lakeferry.scaling import broadcast_if_small, materialize, get_shuffle_partitions

# Repartition the matrix rows across the cluster after this many halvings.
_HALVINGS_PER_STAGE = 7


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, *, stored: bool = False
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` in it, both zero-based; shard sizes differ by at most one.

    The input is read twice and must have the same partitions each time. Set ``stored`` for a table read
    directly from files, which guarantees this. Otherwise the input is checkpointed first. The result is
    deterministic for the same partitions and seed.

    Assignment ignores column values, so nulls, empty or long texts and duplicate rows each get their own
    slot. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved. With fewer
    rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(F.struct("*").alias("row"))
    if not stored:
        packed, _ = materialize(packed)
    partition_counts = (
        packed.select(F.spark_partition_id().alias("origin")).groupBy("origin").count()
    )
    partition_counts, metrics = materialize(partition_counts, total=F.sum("count"))
    total_rows = metrics["total"] or 0
    # Divide shards into splits so that a large shard is spread over many tasks. Split p belongs to shard p % num_shards.
    num_splits = num_shards * math.ceil(
        2 * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    matrix = sample_communication_matrix(
        partition_counts, metrics["rows"], total_rows, num_splits, seed
    )

    with_sort_key = packed.withColumn(
        "draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    ranked = with_sort_key.sortWithinPartitions("draw").select(
        "row",
        F.spark_partition_id().alias("origin"),
        (F.monotonically_increasing_id() % (1 << 33)).alias("rank"),
    )
    assigned = ranked.join(broadcast_if_small(matrix), "origin", "left").select(
        "row",
        _find_split_for_rank(num_splits).alias("piece"),
        F.xxhash64(F.lit(seed), "origin", "rank").alias("draw"),
    )

    split = F.col("piece")
    shard = split % num_shards
    preceding_splits = int_div(split, num_shards)
    larger_splits = ceil_div(total_rows % num_splits - shard, num_shards)
    first_slot = preceding_splits * (total_rows // num_splits) + F.least(
        preceding_splits, larger_splits
    )
    slot = (
        first_slot + F.row_number().over(Window.partitionBy(split).orderBy("draw")) - 1
    )
    row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    return assigned.withColumn("slot", slot).select(row.alias("row")).select("row.*")


def sample_communication_matrix(
    counts: DataFrame, num_partitions: int, total_rows: int, num_splits: int, seed: int
) -> DataFrame:
    """Sample how each source partition (``origin``) distributes its ``count`` rows among evenly sized splits.

    ``counts`` has ``num_partitions`` rows that sum to ``total_rows``. The result's ``bounds`` are prefix sums
    starting at 0: a partition's rows from ``bounds[p]`` up to ``bounds[p + 1]`` go to split ``p``. The set of
    partitions is halved recursively, and the bounds are divided between the halves at each level.
    """
    base_size, remainder = divmod(total_rows, num_splits)
    padded_splits = 1 << (num_splits - 1).bit_length()
    bounds = f"transform(sequence(0L, {padded_splits}L), p -> least(p, {num_splits}) * {base_size}L + least(p, {remainder}))"
    senders = F.sort_array(F.collect_list(F.struct("origin", "count")))
    groups = counts.agg(senders.alias("senders")).withColumn("bounds", F.expr(bounds))
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _HALVINGS_PER_STAGE == 0:
            groups = groups.repartition(get_shuffle_partitions(counts.sparkSession))
        halves = groups.selectExpr(
            "bounds",
            "filter(senders, (sender, i) -> i % 2 = 0) AS some",
            "filter(senders, (sender, i) -> i % 2 = 1) AS others",
        )
        sample_size = "aggregate(some, 0L, (rows, sender) -> rows + sender.count)"
        sampled_bounds = _sample_split_bounds(
            sample_size,
            f"xxhash64({seed}L, {level}, get(some, 0).origin)",
            padded_splits,
        )
        groups = halves.withColumn("share", F.expr(sampled_bounds)).selectExpr(
            """inline(array(
                struct(some AS senders, share AS bounds),
                struct(others AS senders, zip_with(bounds, share, (whole, part) -> whole - part) AS bounds)))"""
        )
    return groups.selectExpr("explode(senders.origin) AS origin", "bounds")


def _sample_split_bounds(sample_size: str, seed: str, padded_splits: int) -> str:
    """Build SQL for a multivariate hypergeometric sample from the splits defined by ``bounds``, as prefix sums.

    The first and last sums are known. Each pass samples the sum midway between each adjacent pair of known sums.
    """
    if padded_splits == 1:
        return f"array(0L, {sample_size})"
    strides = ", ".join(
        str(padded_splits >> level) for level in range(padded_splits.bit_length() - 1)
    )
    low = "bounds[i * stride]"
    middle = "bounds[i * stride + shiftright(stride, 1)]"
    high = "bounds[(i + 1) * stride]"
    successes = hypergeometric(
        f"{high} - {low}",
        f"{middle} - {low}",
        "sums[i + 1] - known",
        f"xxhash64({seed}, stride, i)",
    )
    with_midpoint = (
        f"if(i + 1 < size(sums), array(known, known + {successes}), array(known))"
    )
    refined_sums = f"flatten(transform(sums, (known, i) -> {with_midpoint}))"
    return f"aggregate(array({strides}), array(0L, {sample_size}), (sums, stride) -> {refined_sums})"


def _find_split_for_rank(num_splits: int) -> Column:
    """Binary search ``bounds`` for the split that contains a row's ``rank``."""

    def advance(split: Column, step: Column) -> Column:
        return F.when(
            F.get("bounds", split + step) <= F.col("rank"), split + step
        ).otherwise(split)

    split_index = F.aggregate(
        F.lit([1 << level for level in reversed(range(num_splits.bit_length()))]),
        F.lit(0),
        advance,
    )
    in_bounds = F.col("rank") < F.element_at("bounds", -1)
    return F.when(in_bounds, split_index).otherwise(
        F.raise_error(F.lit("the input's partitions changed between two reads"))
    )
