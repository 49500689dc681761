import math

import numpy as np
import pytest

from lakeferry.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.models import find_connected_components

SCHEMA = "vec_id bigint, label int, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def deduplicate_brute_force(rows):
    groups = {}
    for vec_id, label, vector in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), {})[vec_id] = np.array(
                vector
            ) / math.hypot(*vector)
    edges = []
    for group in groups.values():
        ids, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ]
    components = find_connected_components(edges)
    endpoints = [endpoint for edge in edges for endpoint in edge]
    return [
        (i, endpoints.count(i), components.get(i, i), components.get(i, i) == i)
        for i, _, _ in rows
    ]


@pytest.mark.parametrize(
    "method",
    [EmbeddingDedupConfig(), EmbeddingDedupConfig(block_dimensions=3, cell_vectors=8)],
    ids=["few", "many"],
)
def test_dedup_matches_brute_force_with_few_or_many_cells(spark, method):
    rng = np.random.default_rng(5)
    centroids = np.repeat(rng.normal(size=(40, 20)), [120] + [6] * 39, axis=0)
    noisy_vectors = (
        centroids + rng.normal(scale=0.14, size=centroids.shape)
    ) * rng.uniform(0.1, 9, (len(centroids), 1))
    labelled = [(int(rng.integers(2)), vector) for vector in noisy_vectors.tolist()]
    labelled += (
        [labelled[0]] * 30
        + [(None, labelled[0][1])] * 2
        + [(0, vector) for vector in INVALID_EMBEDDINGS * 2]
    )
    labelled += [
        (0, [1e300, 1e300]),
        (0, [1e-300, 1e-300]),
        (0, [1.0, -1.0]),
        (7, [2.0]),
        (7, [3.0]),
        (7, [-3.0]),
    ]
    rows = [
        (int(vec_id) - 9, *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    dirty_df = spark.createDataFrame([*rows, rows[0], (None, *labelled[0])], SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(with_conflicting_columns(dirty_df), method),
        deduplicate_brute_force(rows),
    )


def test_empty_splits_of_oversized_cell_add_no_edges(spark):
    dense_cluster = 1 + np.random.default_rng(6).normal(scale=0.002, size=(80, 4))
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(dense_cluster.tolist())]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA),
        EmbeddingDedupConfig(block_dimensions=1, cell_vectors=1),
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows))


def test_no_vectors(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
