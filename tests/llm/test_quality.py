import random

import numpy as np
import pytest

from lakeferry.llm import quality
from lakeferry.llm.quality import QualityModel, TrainingConfig
from tests.llm.support import (
    create_documents_df,
    with_conflicting_columns,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_texts(spark):
    rng = random.Random(9)
    vocabulary = generate_words(rng, 300)
    # Simulate low-quality documents with deliberately corrupted text.
    formatters = [
        " ".join,
        " ".join,
        " | ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    texts = {
        i: formatters[i % 4](rng.choices(vocabulary, k=rng.randint(10, 200)))
        for i in range(600)
    }
    texts[600] = " ".join(rng.choices(vocabulary[:20], k=200_000))
    labels = [(i, int(i % 4 < 2)) for i in range(500)] + [
        (None, 1),
        (0, 1),
        (1, 0),
        (-1, None),
        (-2, 7),
        (-3, 0),
    ]
    documents_df = create_documents_df(
        spark,
        [*texts.items(), (0, texts[0]), (-1, None), (-2, ""), (-3, None), (None, "x")],
    )
    model = QualityModel.fit(
        documents_df,
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
        TrainingConfig(300),
    )

    scored_rows = model.score(documents_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all((scores[i] >= 0.3) == (i % 4 < 2) for i in range(500, 601))
    assert scores[-1] == scores[-2]
    assert model.score(create_documents_df(spark, {})).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)],
    ids=["none", "one class"],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, share):
    documents_df = create_documents_df(spark, {1: "a", 2: "b", 3: None})
    scored_df = QualityModel.fit(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).score(documents_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 3)


def test_coordinate_descent_finds_maximum_margin():
    points = np.array([[2, 0], [3, 5], [-2, 0], [-4, -1]], np.float32)
    vectors = [(np.arange(2), point) for point in points]
    labels = np.array([True, True, False, False])
    config = TrainingConfig(cost=100, epochs=500, tolerance=1e-6)
    weights, bias = quality._dual_coordinate_descent(
        vectors, labels, np.arange(4), config
    )
    assert [*weights[:2], bias] == pytest.approx([0.5, 0, 0], abs=1e-3)
