import random
from itertools import combinations

import pytest

from lakeferry.llm.minhash import MinHashConfig, find_near_duplicate_groups
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.models import find_connected_components


def deduplicate_brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    components = find_connected_components(
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
        ]
    )
    return [
        (i, len(shingles[i]), components.get(i, i), components.get(i, i) == i)
        for i in shingles
    ]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = generate_words(rng, 1)[0]
    return edited


def corpus():
    rng = random.Random(1)
    base_words = generate_words(rng, 120)
    boilerplate = generate_text(rng, 70)
    edited_words = generate_words(rng, 200)
    short_doc = generate_words(rng, 11)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 4)))
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    for _ in range(25):
        edited_words = apply_random_edits(rng, edited_words, 5)
        texts.append(" ".join(edited_words))
    long_doc = generate_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:52_000]),
        " ".join(long_doc[:9_000] + generate_words(rng, 9_000)),
    ]
    texts += [" ".join(short_doc[:size]) for size in (6, 7, 8, 11)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "two words",
        "TWO\x0bwords ",
        "two\xa0words",
        "É b c d e",
        "é b c d e",
    ]
    texts += [texts[-1]] * 40
    rng.shuffle(texts)
    return {index * 3 - 50: text for index, text in enumerate(texts)}


@pytest.mark.parametrize(
    "method",
    [MinHashConfig(), MinHashConfig(block_documents=4)],
    ids=["whole groups", "split groups"],
)
def test_duplicate_groups_match_brute_force(spark, method):
    texts = corpus()
    assert_same_rows(
        find_near_duplicate_groups(create_dirty_documents_df(spark, texts), method),
        deduplicate_brute_force(texts),
    )


def test_no_documents(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, {})).collect() == []


def test_sketch_agreement_threshold_allows_for_sampling_error():
    assert 28 <= MinHashConfig().least_agreement() <= 32
    assert (
        MinHashConfig(min_percent=100).least_agreement() == MinHashConfig().sketch_size
    )
