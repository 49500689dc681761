import random
from itertools import combinations, pairwise

import pytest

from lakeferry.operators import layouts, similar_sets
from lakeferry.operators.components import (
    components_within_blocks,
    connected_components,
)
from tests.support import models
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("solve", "links_per_task"),
    [
        (components_within_blocks, 10_000),
        (components_within_blocks, 60),
        (connected_components, 60),
    ],
)
def test_per_block_and_distributed_components_match_reference(
    spark, many_partitions, solve, links_per_task
):
    rng = random.Random(4)
    chain_edges = [(0, *edge) for edge in pairwise(rng.sample(range(-100, 100), 120))]
    star_edges = [(0, 500, leaf) for leaf in range(400, 600, 3)]
    random_edges = [
        (block, block * 1000 + rng.randrange(9), block * 1000 + rng.randrange(9))
        for block in range(1, 20)
        for _ in range(6)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:9]
    actual_df = solve(
        spark.createDataFrame(edges, "block int, left bigint, right bigint"),
        links_per_task,
    )
    expected = models.find_connected_components([edge[1:] for edge in edges])
    assert_same_rows(
        actual_df,
        [(node, min_node) for node, min_node in expected.items() if node != min_node],
    )


def test_empty_edge_list_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "block int, left bigint, right bigint")
    ).isEmpty()


@pytest.mark.parametrize(
    "max_subsets", [similar_sets.MAX_SUBSETS, 10, 1], ids=["narrow", "mixed", "wide"]
)
def test_layout_groups_match_brute_force_comparison(spark, monkeypatch, max_subsets):
    monkeypatch.setattr(similar_sets, "MAX_SUBSETS", max_subsets)
    monkeypatch.setattr(similar_sets, "SETS_PER_TILE_SIDE", 20)
    rng = random.Random(6)
    column_names = [f"c{index}" for index in range(18)]
    headers = {
        ",".join(rng.sample(column_names, rng.randint(1, 10))) for _ in range(400)
    }
    headers |= {",".join([*"abcdef", f"own{index}"]) for index in range(100)}
    sets = {header: set(header.split(",")) for header in headers}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    group_by_header = models.find_connected_components(edges)

    files_df = spark.createDataFrame(
        [("t", header, header) for header in headers], ["table_name", "path", "content"]
    )
    grouped_df = layouts.group_layouts(files_df).select("layout", "group_layout")
    assert_same_rows(
        grouped_df,
        [(header, group_by_header.get(header, header)) for header in headers],
    )
