"""Integration tests for the predefined queries and the corpus pipeline on a full dataset."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeferry.llm import queries, queries_sql
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, read_table_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def dataset(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.frequent_lines, queries_sql.FREQUENT_LINES),
    ],
    ids=["documents", "embeddings", "lines"],
)
def test_query_matches_sql(spark, dataset, query, sql):
    assert_matches_sql(query(spark, dataset), sql, dataset)


def test_language_accuracy_on_held_out_documents(spark, dataset):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(dataset, "documents")
    }
    held_out = queries.document_languages(spark, dataset).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_quality_accuracy_on_held_out_documents(spark, dataset):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(dataset, "labels")
    }
    rows = queries.document_quality(spark, dataset).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct) > 0


@pytest.mark.parametrize("query", [queries.source_mix, queries.document_shards])
def test_plan_has_no_python_udfs_or_cartesian_products(spark, dataset, query, capsys):
    query(spark, dataset).explain()
    assert not re.search("Python|Pandas|Arrow|Cartesian", capsys.readouterr().out)


def test_pipeline_outputs_decontaminated_deduplicated_documents_in_balanced_shards(
    spark, dataset
):
    input_texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(dataset, "documents")
    }
    benchmark_items = [row["text"] for row in read_table_rows(dataset, "benchmark")]
    rows = corpus_pipeline.run(spark, dataset).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert texts.items() <= input_texts.items() and len(set(texts.values())) == len(
        texts
    ) > 0.7 * len(input_texts)
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, queries.SHARDS) for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    ("stage", "surviving"),
    [
        (corpus_pipeline.keep_known_languages, [None, 1, 1, 2, 5, 6]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 4, 5, 6]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 4, 5]),
        (corpus_pipeline.mix_sources, [1, 1, 2, 2, 5, 6, 6]),
        (corpus_pipeline.shard, [None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, dataset, stage, surviving):
    benchmark_item = read_table_rows(dataset, "benchmark")[0]["text"]
    rows = [(1, "same words", "en", "a", 1)] * 2 + [
        (2, "same words", None, None, None),
        (None, "no id", "en", "a", 1),
    ]
    rows += [
        (3, None, "en", "a", 0),
        (4, "", "en", "a", 0),
        (5, "long " * 300_000, "en", "b", 1),
    ]
    rows += [(6, benchmark_item, "en", "a", 1)]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    result_df = stage(spark, documents_df, dataset)
    assert result_df.dtypes[: len(documents_df.columns)] == documents_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(surviving)
    assert stage(spark, documents_df.where(F.lit(False)), dataset).collect() == []
