import random
import re
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm.repeated_spans import SpanDedupConfig, remove_repeated_spans
from lakeferry.llm.run_length_index import RunLengthIndex
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support.compare import assert_same_rows

PASSAGES_STRATEGY = st.lists(
    st.text("a \x00", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=6
)


def find_repeated_spans_brute_force(texts, window_bytes):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                removal_mask[start : start + window_bytes] = b"x" * window_bytes
            seen.add(data[start : start + window_bytes])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return rows


@given(PASSAGES_STRATEGY)
def test_matching_statistics_agree_with_suffix_and_lcp_arrays(passages):
    index = RunLengthIndex(passages)
    ranks, pointers, lengths = index.matching_statistics(12)
    suffixes = sorted(
        (text[i:], offset + i)
        for offset, text in zip(index.offsets, passages)
        for i in range(len(text))
    )
    for rank, ((prev_suffix, prev_position), (suffix, position)) in enumerate(
        zip([(b"", None), *suffixes], suffixes)
    ):
        assert ranks[position] == len(passages) + rank
        assert lengths[position] == min(12, len(commonprefix([prev_suffix, suffix])))
        assert not lengths[position] or pointers[position] == prev_position


@given(PASSAGES_STRATEGY, st.integers(1, 12))
def test_repeats_flags_all_but_first_occurrence(passages, window_bytes):
    windows = [
        text[i : i + window_bytes] for text in passages for i in range(len(text) + 1)
    ]
    expected = [
        len(window) == window_bytes and window in windows[:i]
        for i, window in enumerate(windows)
    ]
    assert RunLengthIndex(passages).repeats(window_bytes).tolist() == expected


def test_duplicate_passages_do_not_change_run_count():
    text = generate_text(random.Random(0), 100).encode()
    assert RunLengthIndex([text] * 50).run_count == RunLengthIndex([text]).run_count


@pytest.mark.parametrize(
    "method",
    [
        SpanDedupConfig(),
        SpanDedupConfig(common_stretches=4, key_bytes=600),
        SpanDedupConfig(window_bytes=7),
    ],
    ids=["defaults", "heavy keys", "short windows"],
)
def test_removed_spans_match_brute_force(spark, method):
    rng = random.Random(3)
    shared_text = generate_text(rng, 60, "aéß中")
    long_text = generate_text(rng, 40_000)
    passage = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))}{shared_text[rng.randint(0, 90) :]}{generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        long_text[5_000:90_000] + "!" + long_text[90_000:],
        f"{passage}|{passage}",
        "a" * 5_000,
        "ab" * 51,
        "xyz" * 34,
    ]
    texts += [
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[:100],
        passage[:100] + long_text[:100],
        "q" * 100,
        "r" * 101,
    ]
    texts += [None, "", "short", "short", *[texts[0]] * 300]
    rng.shuffle(texts)
    texts = {index * 7 - 100: text for index, text in enumerate(texts)}
    result_df = remove_repeated_spans(create_dirty_documents_df(spark, texts), method)
    assert_same_rows(
        result_df, find_repeated_spans_brute_force(texts, method.window_bytes)
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "tiny"}], ids=["no documents", "no windows"]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, texts)),
        find_repeated_spans_brute_force(texts, 100),
    )
