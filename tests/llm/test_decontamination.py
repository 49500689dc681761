import random

from lakeferry.llm import decontamination
from lakeferry.llm.decontamination import find_benchmark_matches, mark_contamination
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# The benchmark items are synthetic test data.
QUESTION = "Alice walks 12 km and meets Bob there. If Alice walks 12 km again while Bob rests, how far did she go?"
ITEMS = [
    (1, QUESTION),
    (9, QUESTION),
    (2, "Wie groß ist die Fläche über dem Fluß, wenn man außen herum geht?"),
    (3, "name the largest ocean"),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (None, "一个篮子里有苹果和梨一共多少个水果"),
]


def create_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def test_detects_verbatim_and_reparameterised_items(spark):
    rng = random.Random(2)
    format_question = "{} walks {} and meets {} there. If {} walks {} again while {} rests, how far did she go?".format
    texts = {
        1: f"{generate_text(rng, 50)}\n{QUESTION} {generate_text(rng, 9)}",
        2: format_question("Chen", "3.5 miles", "Dana", "Chen", "3.5 miles", "Dana"),
        3: format_question(
            "Chen", "seven yards", "Dana", "Chen", "seven yards", "Dana"
        ),
        4: format_question("alice", "40km", "bob", "alice", "40km", "bob").lower(),
        5: ITEMS[2][1].upper().replace(" ", "!!\n"),
        6: QUESTION.title(),
        7: f"{generate_text(rng, 200_000)} Name the largest ocean.",
        8: f"问题：{ITEMS[-1][1]}？",
    }
    expected = [
        (1, 1, False),
        (2, 1, True),
        (3, 1, True),
        (4, 1, True),
        (5, 2, False),
        (6, 1, False),
        (7, 3, False),
    ]
    matches_df = find_benchmark_matches(
        create_dirty_documents_df(spark, texts), create_benchmark_df(spark)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "reparameterised"),
        [*expected, (8, None, False)],
    )


def test_inconsistent_substitutions_and_fragments_are_not_flagged(spark):
    format_question = "{} walks {} km and meets {} there. If {} walks {} km again while {} rests, how far did she go?".format
    texts = {
        1: format_question("Chen", 3, "Dana", "Emil", 3, "Dana"),
        2: format_question("Chen", 3, "Dana", "Chen", 4, "Dana"),
        3: format_question("Chen", 3, "Chen", "Chen", 3, "Chen"),
        4: "so how far did she go, yes or no",
        5: "name the largest",
        6: "ocean",
        7: None,
        8: "",
        9: QUESTION,
    }
    marked_df = mark_contamination(
        create_dirty_documents_df(spark, texts).coalesce(1), create_benchmark_df(spark)
    )
    assert_same_rows(
        marked_df,
        [
            *[(doc_id, False, 0, 0, False) for doc_id in range(1, 9)],
            (9, True, 1, 22, False),
        ],
    )


def test_boilerplate_shared_by_items_and_documents_is_evaluated_once(
    spark, monkeypatch, many_partitions
):
    rng = random.Random(3)
    phrase = "which of the following is the best answer to this"
    items = [(item_id, f"{phrase} {generate_text(rng, 20)}") for item_id in range(50)]
    snippets = (
        [phrase] * 300
        + [items[7][1]] * 200
        + [items[8][1], f"{items[7][1]} {items[8][1]}"]
    )
    texts = [
        f"{generate_text(rng, rng.randint(1, 30), 'qrstuvwx')} {text} {generate_text(rng, 5, 'qrstuvwx')}"
        for text in snippets
    ]
    evaluated_ids = []
    original_matches = decontamination._matches

    def matches_spy(candidates_df, *args):
        evaluated_ids.extend(
            row.id for row in candidates_df.select("id").distinct().collect()
        )
        return original_matches(candidates_df, *args)

    monkeypatch.setattr(decontamination, "_matches", matches_spy)
    marked_df = mark_contamination(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_items"),
        list(enumerate([0] * 300 + [1] * 201 + [2])),
    )
    assert sorted(evaluated_ids) == [0, 300, 500, 501]


def test_empty_tables(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, {}), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        not mark_contamination(
            create_documents_df(spark, {1: QUESTION}), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
