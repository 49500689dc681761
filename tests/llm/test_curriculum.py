import random
from collections import Counter

import pytest

from lakeferry.llm.curriculum import MixConfig, mix_documents, plan_mix
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows

MIX = MixConfig([(4, 2), (0, 2), (2,)], budget=1.5, max_epochs=2)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    )


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sampled_source_sizes_approximate_targets(spark, many_partitions):
    rng = random.Random(4)
    counts = {
        "B": 300,
        "a": 20,
        "b": 5,
        "blank": 0,
        "é": 100,
        "\U0001f600": 60,
        "￿": 3,
        None: 40,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, "w\x0bw\xa0w " * rng.randint(1, 20))
        for i, source in enumerate(sources)
    ]
    rows += [
        (-1, "blank", None),
        (-2, "blank", " \n"),
        (-3, "B", ""),
        (-4, "B", "w " * 3_000),
    ]
    dirty_df = table(spark, [*rows, rows[0], (None, "a", "no id")])
    plan = plan_mix(dirty_df, MIX).collect()

    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    source_by_id = {doc_id: source for doc_id, source, _ in rows}
    assert sorted(row.doc_id for row in plan) == sorted(source_by_id)
    for source, target in targets.items():
        source_rows = [row for row in plan if source_by_id[row.doc_id] == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.taken == row.size * len(row.positions) <= 2 * row.size for row in plan
    )
    assert_same_rows(plan_mix(dirty_df.repartition(3), MIX), plan)


def test_mixed_stream_follows_source_schedules(spark):
    rows = [
        (i, ["fading", "growing", "unlisted"][i % 3], "one word") for i in range(3_000)
    ]
    schedules_df = spark.createDataFrame(
        [("fading", [2.0, 0.0]), ("growing", [0.0, 1.0, 2.0])], ["source", "schedule"]
    )
    input_df = table(spark, rows)
    stream = mix_documents(input_df, MixConfig(schedules_df, budget=1)).collect()
    assert list(stream[0].asDict()) == input_df.columns and stream[0]["size"] == {
        "own": "size"
    }
    assert len(stream) == 3_000
    for index, row in enumerate(stream):
        assert row.position == pytest.approx(index / len(stream), abs=0.002)
    for decile in range(10):
        growing_count = sum(
            row.source == "growing" for row in stream[300 * decile : 300 * (decile + 1)]
        )
        assert growing_count / 300 == pytest.approx((decile + 0.5) / 10, abs=0.01)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no documents", "no words"]
)
def test_plan_samples_nothing_from_empty_corpus(spark, rows):
    assert_same_rows(
        plan_mix(table(spark, rows), MIX), [(1, 0, 0, 0.0, 0, [])] * len(rows)
    )
