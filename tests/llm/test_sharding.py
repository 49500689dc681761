import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm.hypergeometric import hypergeometric
from lakeferry.llm.sharding import sample_communication_matrix, shuffle_into_shards
from tests.llm.support import create_documents_df
from tests.support.compare import assert_counts_within_tolerance, assert_same_rows


def sample_hit_counts(spark, total, marked, drawn, num_samples):
    hits_df = spark.range(num_samples).select(
        F.expr(hypergeometric(f"{total}L", f"{marked}L", f"{drawn}L", "id"))
    )
    return hits_df.toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    ("total", "marked", "drawn"),
    [(2, 1, 1), (9, 9, 4), (30, 27, 22), (900, 2, 5), (200, 60, 90)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    combination_counts = {
        hits: math.comb(marked, hits) * math.comb(total - marked, drawn - hits)
        for hits in range(drawn + 1)
    }
    expected = {
        hits: 40_000 * count / math.comb(total, drawn)
        for hits, count in combination_counts.items()
        if count
    }
    assert_counts_within_tolerance(
        Counter(sample_hit_counts(spark, total, marked, drawn, 40_000).tolist()),
        expected,
    )


def test_large_population_samples_have_expected_mean_and_std(spark):
    hits = sample_hit_counts(spark, 10**11, 10**10, 5 * 10**10, 10_000)
    expected_std = math.sqrt(5e10 * 0.1 * 0.9 * 0.5)
    assert abs(hits.mean() - 5e9) < expected_std / 20 and hits.std() == pytest.approx(
        expected_std, rel=0.04
    )


def test_communication_matrix_has_exact_marginals_and_random_cells(spark):
    sizes = {origin * 3: 400 + origin for origin in range(150)}
    total = sum(sizes.values())
    counts_df = spark.createDataFrame(list(sizes.items()), "origin int, count bigint")
    bounds = dict(
        sample_communication_matrix(counts_df, len(sizes), total, 6, seed=1).collect()
    )
    matrix = np.diff([bounds[origin] for origin in sizes])[:, :6]
    assert matrix.sum(axis=1).tolist() == list(sizes.values())
    assert matrix.sum(axis=0).tolist() == [
        total // 6 + (partition < total % 6) for partition in range(6)
    ]
    means = matrix.sum(axis=1, keepdims=True) / 6
    assert ((matrix - means) ** 2 / means).sum() == pytest.approx(149 * 5, rel=0.2)


@pytest.mark.parametrize(("count", "shards"), [(0, 4), (3, 40), (50, 1), (1_001, 3)])
def test_assigns_each_row_a_unique_shard_slot(spark, count, shards):
    edge_case_rows = [(None, None), (1, "x" * 2_000_000), (2, "")]
    rows = (edge_case_rows + [(i // 400, "repeated") for i in range(count)])[:count]
    input_df = create_documents_df(spark, rows).withColumn("slot", F.lit("stale"))
    sharded = shuffle_into_shards(input_df, shards)
    assert sharded.columns == [*input_df.columns, "shard"]
    sharded = sharded.collect()
    assert_same_rows([row[:2] for row in sharded], rows)
    assert_same_rows(
        [(row.shard, row.slot) for row in sharded],
        [(i % shards, i // shards) for i in range(count)],
    )


def test_shuffle_order_is_random_and_reproducible(spark):
    def get_shuffled_ids(seed):
        sharded_df = shuffle_into_shards(
            spark.range(0, 20_000, numPartitions=5), 4, seed, stored=True
        )
        return (
            sharded_df.toArrow()
            .sort_by([("shard", "ascending"), ("slot", "ascending")])["id"]
            .to_numpy()
        )

    shuffled_ids = get_shuffled_ids(1)
    assert (shuffled_ids == get_shuffled_ids(1)).all() and (
        shuffled_ids == get_shuffled_ids(2)
    ).sum() < 10
    decile_counts = Counter(zip(np.arange(20_000) // 2_000, shuffled_ids // 2_000))
    assert_counts_within_tolerance(
        decile_counts, dict.fromkeys(np.ndindex(10, 10), 200)
    )
    assert (np.diff(shuffled_ids) > 0).mean() == pytest.approx(0.5, abs=0.01)
