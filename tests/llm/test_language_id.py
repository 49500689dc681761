import random

import pytest

from lakeferry.llm import language_id
from lakeferry.llm.language_id import LanguageModel
from tests.llm.support import create_documents_df, generate_text

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "жзиклмно"}
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (lang, generate_text(rng, 100, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(60)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("aa", None),
        ("aa", ""),
        ("digits", "123"),
        rows[0],
    ]
    return LanguageModel.fit(spark.createDataFrame(rows + edge_case_rows, SCHEMA))


def test_estimates_language_proportions_for_mixed_and_monolingual_texts(spark, model):
    rng = random.Random(8)
    word_counts = [
        {"aa": 200},
        {"bb": 12},
        {"aa": 280, "bb": 120},
        {"aa": 100, "bb": 100, "cc": 200},
    ]
    word_counts.append({"aa": 20_000, "cc": 180_000})
    texts = [
        " ".join(
            generate_text(rng, count, ALPHABETS[lang]) for lang, count in counts.items()
        )
        for counts in word_counts
    ]
    for row in model.identify(
        create_documents_df(spark, enumerate(map(str.upper, texts)))
    ).collect():
        proportions = {
            lang: count / sum(word_counts[row.doc_id].values())
            for lang, count in word_counts[row.doc_id].items()
        }
        assert row.mixture == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_handles_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́!"),
        (4, "ef"),
        (5, "жз"),
        (4, "ef"),
        (None, "中"),
    ]
    predictions = model.identify(create_documents_df(spark, rows).coalesce(1)).collect()
    assert list(model.languages) == list(ALPHABETS)
    assert [tuple(row) for row in predictions[:3]] == [
        (doc_id, "und", 0.0, {}) for doc_id in (1, 2, 3)
    ]
    assert (
        predictions[3] == predictions[5]
        and predictions[3].lang_pred in ("aa", "bb")
        and 0.3 < predictions[3].score < 0.7
    )
    assert predictions[6].lang_pred in ALPHABETS and 0 < predictions[6].score <= 1
    assert model.identify(create_documents_df(spark, {})).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    assert tuple(
        empty_model.identify(create_documents_df(spark, {1: "words"})).first()
    ) == (1, "und", 0.0, {})


def test_fit_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(spark.createDataFrame(list(ALPHABETS.items()), SCHEMA))
