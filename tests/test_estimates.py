"""Tests for sketches, sampling and bin packing, whose results are checked against bounds rather than exact values."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeferry.operators import sampling
from lakeferry.operators.batching import pack_batches
from lakeferry.operators.copy_log import find_hot_sources
from lakeferry.operators.inventory import size_quantiles
from lakeferry.operators.profiling import estimate_column_cardinality
from lakeferry.operators.sampling import stratified_sample
from lakeferry.queries import copy_log, objects, warehouse
from tests.support.compare import (
    assert_counts_within_tolerance,
    assert_same_rows,
    connect_duckdb,
    read_table_rows,
)


def test_warehouse_column_cardinality_matches_exact_counts(spark, data_dir):
    rows = warehouse.approx_column_cardinality(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len(rows) == 11
    for name, *counts in rows:
        exact_counts_sql = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM outbreak_daily"
        assert [tuple(counts)] == connection.sql(exact_counts_sql).fetchall()


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    values_df = spark.range(0, 300_000, 1, 1).withColumn(
        "nothing", F.lit(None).cast("int")
    )
    unique_stats, duplicated_stats = (
        estimate_column_cardinality(df).collect()
        for df in (values_df, values_df.union(values_df).repartition(5))
    )
    assert (
        unique_stats[0].distinct_estimate
        == duplicated_stats[0].distinct_estimate
        == pytest.approx(300_000, rel=0.05)
    )
    assert unique_stats[1].distinct_estimate == 0


def assert_quantiles(rows, sizes_by_bucket):
    assert len(rows) == 3 * len(sizes_by_bucket)
    for bucket, percentile, count, size in rows:
        sizes = sorted(sizes_by_bucket[bucket])
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert count == len(sizes) and size in sizes[max(min_rank - 1, 0) : max_rank]


def test_size_quantiles(spark, data_dir):
    sizes_by_bucket = defaultdict(list)
    for row in read_table_rows(data_dir, "source_objects"):
        sizes_by_bucket[row["bucket"]].append(row["size"])
    assert_quantiles(
        objects.approx_size_quantiles(spark, data_dir).collect(), sizes_by_bucket
    )
    squares_df = (
        spark.range(200_000)
        .selectExpr("'b' AS bucket", "id * id AS size")
        .repartition(5)
    )
    assert_quantiles(
        size_quantiles(squares_df).collect(),
        {"b": [number**2 for number in range(200_000)]},
    )


def assert_hot_sources(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.source_uri: row.copies_estimate for row in rows}
    assert {uri for uri, count in exact_counts.items() if count >= total / 100} <= set(
        estimates
    )
    assert all(
        exact_counts[uri] >= total / 200 >= abs(exact_counts[uri] - estimate)
        for uri, estimate in estimates.items()
    )
    assert {row.total_copies for row in rows} == {total}


def test_hot_sources(spark, data_dir):
    uri_by_copy_id = {
        row["copy_id"]: row["source_uri"]
        for row in read_table_rows(data_dir, "copy_history")
    }
    assert_hot_sources(
        copy_log.approx_hot_sources(spark, data_dir).collect(),
        Counter(uri_by_copy_id.values()),
    )
    uri_expr = "CASE WHEN id % 100 = 0 THEN 'just hot' WHEN id % 201 = 1 THEN 'just cold' ELSE string(id) END AS source_uri"
    log_df = spark.range(100_000).selectExpr("id AS copy_id", uri_expr)
    assert_hot_sources(
        find_hot_sources(log_df.union(log_df)).collect(),
        Counter(row.source_uri for row in log_df.collect()),
    )


def test_sample_is_proportionally_stratified_by_country(spark, data_dir):
    sample_df = warehouse.sample_extract(spark, data_dir)
    source_rows = [
        tuple(row[name] for name in sample_df.columns)
        for row in read_table_rows(data_dir, "outbreak_daily")
    ]
    sampled_rows = list(map(tuple, sample_df.collect()))
    assert Counter(sampled_rows) <= Counter(source_rows)
    stratum_sizes = Counter(row[0] for row in source_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        code: math.ceil(size / 100) for code, size in stratum_sizes.items()
    }


def test_duplicate_rows_are_sampled_independently_regardless_of_partitioning(spark):
    df = spark.range(150_000).selectExpr(
        "'one' AS stratum", "if(id < 90000, -1, id) AS value"
    )
    sampled_rows = stratified_sample(df, "stratum", 100, seed=1).collect()
    assert_counts_within_tolerance(
        Counter(row.value // 30_000 for row in sampled_rows), {-1: 900, 3: 300, 4: 300}
    )
    assert len(sampled_rows) == 1500
    assert_same_rows(
        stratified_sample(df.repartition(7), "stratum", 100, seed=1), sampled_rows
    )
    assert Counter(stratified_sample(df, "stratum", 100, seed=2).collect()) != Counter(
        sampled_rows
    )


def test_sample_candidate_join_avoids_partition_skew(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    # Simulate a large table, where plan-time size estimates cannot show that a join side is small enough to broadcast.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "99k",
        }
    )
    joined_dfs = []
    original_join = sampling.join_null_safe

    def capture_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(sampling, "join_null_safe", capture_join)
    df = spark.range(40_000).selectExpr("id % 30 AS stratum", "id % 39990 AS value")
    stratified_sample(df, "stratum", 100, seed=1)
    rows_per_partition = Counter(
        row.task
        for row in joined_dfs[0].withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def get_batch_count_and_lower_bound(rows):
    costs_by_batch = defaultdict(list)
    for row in rows:
        assert row.batch_no is not None and row.oversize == (row.cost_ms > 900_000)
        costs_by_batch[row.batch_no].append(row.cost_ms)
    assert all(
        len(costs) == 1 or sum(costs) <= 900_000 for costs in costs_by_batch.values()
    )
    batch_totals = [
        sum(costs) for costs in costs_by_batch.values() if sum(costs) <= 900_000
    ]
    return len(batch_totals), math.ceil(sum(batch_totals) / 900_000)


def test_packs_source_objects_into_batches(spark, data_dir):
    rows = objects.pack_transfer_batches(spark, data_dir).collect()
    expected_costs = [
        (row["path"], 500 + math.ceil(max(row["size"], 0) / 50_000))
        for row in read_table_rows(data_dir, "source_objects")
    ]
    assert_same_rows([row[:2] for row in rows], expected_costs)
    batch_count, lower_bound = get_batch_count_and_lower_bound(rows)
    assert batch_count <= 2 * lower_bound


def test_bin_packing_is_near_optimal_and_deterministic(spark, many_partitions):
    rng = random.Random(8)
    sizes = [int(10 ** rng.uniform(0, 10.8)) for _ in range(20_000)] + [
        899_500 * 50_000,
        899_500 * 50_000 + 1,
    ]
    listing_df = spark.createDataFrame(
        [(str(index), size) for index, size in enumerate(sizes)], ["path", "size"]
    )
    rows = pack_batches(listing_df).collect()
    batch_count, lower_bound = get_batch_count_and_lower_bound(rows)
    assert batch_count <= 1.25 * lower_bound
    assert_same_rows(pack_batches(listing_df.repartition(3)), rows)
