import numpy as np
import pytest

from lakeferry.llm.vector_codes import BlockCode


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "dimensions, block", [(1, slice(0, 1)), (20, slice(16, 20)), (64, slice(8, 16))]
)
def test_pairs_exactly_at_distance_thresholds_are_not_pruned(dimensions, block):
    rng = np.random.default_rng(3)
    codec = BlockCode(dimensions, block)
    # A heavy-tailed distribution produces coordinates outside the 8-bit quantization range.
    left_vectors = normalize_vectors(rng.standard_t(2, size=(500, dimensions)))
    right_vectors = normalize_vectors(
        left_vectors
        + rng.normal(size=left_vectors.shape)
        * rng.uniform(0, 0.1, (len(left_vectors), 1))
    )
    for left, right in zip(left_vectors, right_vectors):
        squared_diffs = (left - right) ** 2
        decoded = [codec.decode(codec.encode(vector[None])) for vector in (left, right)]
        assert (
            len(
                codec.possible_pairs(
                    *decoded, squared_diffs[block].sum(), squared_diffs.sum()
                )[0]
            )
            == 1
        )


def test_prunes_nearly_all_pairs_matching_only_within_block():
    codec = BlockCode(64, slice(0, 8))
    vectors = normalize_vectors(np.random.default_rng(4).normal(size=(600, 64)))
    vectors[:, :8] = vectors[0, :8]
    left, right = (codec.decode(codec.encode(half)) for half in np.split(vectors, 2))
    assert len(codec.possible_pairs(left, right, 0.005, 0.04)[0]) < 0.002 * 300 * 300
