import random
from collections import defaultdict

import numpy as np
import pytest

from lakeferry.llm.cuckoo import CuckooFilter, ShardedFilters
from lakeferry.llm.line_dedup import LineIndex, LineDedupConfig, drop_frequent_lines
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def deduplicate_brute_force(texts):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines_by_doc:
        for line in lines_by_doc[doc_id]:
            doc_ids_by_line[line.encode().strip().lower().decode()].add(doc_id)

    def should_drop(doc_id, line):
        key = line.encode().strip().lower().decode()
        return (
            len(key) >= 20
            and len(doc_ids_by_line[key]) >= 3
            and doc_id != max(doc_ids_by_line[key])
        )

    for doc_id, lines in lines_by_doc.items():
        dropped_indices = [
            index for index, line in enumerate(lines) if should_drop(doc_id, line)
        ]
        yield doc_id, len(lines), dropped_indices, "\n".join(
            line for line in lines if not should_drop(doc_id, line)
        )


def corpus():
    rng = random.Random(6)
    line_pool = [generate_text(rng, 8) for _ in range(200)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "\xa0" * 25,
    ] * 4
    formatters = [str, str.upper, " \t{}\x0b\r".format]
    texts = {
        i: "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(12))
        for i in range(60)
    }
    return texts | {
        60: None,
        61: "",
        62: "\n",
        -1: f"{line_pool[0]}\n" * 20_000,
        63: "only in this one document\n" * 3,
    }


def check_filter_membership(cuckoo_filter: CuckooFilter, hashes):
    return ShardedFilters(1, {0: cuckoo_filter.to_bytes()}).may_hold(
        np.zeros(len(hashes), int), hashes
    )


def test_cuckoo_filter_retains_undeleted_hashes():
    retained, deleted, inserted, absent = np.random.default_rng(0).integers(
        -(2**63), 2**63, (4, 8_000)
    )
    cuckoo_filter = CuckooFilter.holding(np.concatenate([retained, deleted]))
    assert cuckoo_filter.insert(inserted)
    cuckoo_filter.delete(deleted)
    assert (
        check_filter_membership(cuckoo_filter, retained).all()
        and check_filter_membership(cuckoo_filter, inserted).all()
    )
    assert (
        check_filter_membership(cuckoo_filter, deleted).sum()
        + check_filter_membership(cuckoo_filter, absent).sum()
        < 10
    )
    with pytest.raises(KeyError):
        cuckoo_filter.delete(absent)
    assert not CuckooFilter.holding(retained[:10]).insert(inserted)


@pytest.mark.parametrize(
    "rules",
    [LineDedupConfig(), LineDedupConfig(shards=8, broadcast_bytes=300)],
    ids=["all", "some"],
)
def test_dedup_matches_brute_force_with_all_or_some_filters_loaded(spark, rules):
    texts = corpus()
    assert_same_rows(
        drop_frequent_lines(create_dirty_documents_df(spark, texts), rules),
        deduplicate_brute_force(texts),
    )


def test_index_delete_reverts_insert(spark, tmp_path):
    texts = corpus()
    initial_texts = {doc_id: text for doc_id, text in texts.items() if doc_id < 12}
    new_texts = {doc_id: text for doc_id, text in texts.items() if doc_id >= 12}
    LineIndex.empty(spark, LineDedupConfig(shards=2)).insert(
        create_documents_df(spark, initial_texts | {20: texts[0]})
    ).save(str(tmp_path))

    updated_index = LineIndex.load(spark, str(tmp_path)).insert(
        create_documents_df(spark, new_texts)
    )
    assert_same_rows(
        updated_index.clean(create_documents_df(spark, texts)),
        deduplicate_brute_force(texts),
    )
    reverted_index = updated_index.delete(
        create_documents_df(spark, new_texts | {999: None, None: None})
    )
    assert_same_rows(
        reverted_index.clean(create_documents_df(spark, initial_texts)),
        deduplicate_brute_force(initial_texts),
    )
    occupied_slots = sum(
        np.count_nonzero(np.frombuffer(row.buckets, "<u2"))
        for row in reverted_index.filters.collect()
    )
    assert occupied_slots == reverted_index.counts.where("documents >= 3").count() > 0


def test_no_documents(spark):
    assert drop_frequent_lines(create_documents_df(spark, {})).collect() == []
