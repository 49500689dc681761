"""Pipeline that transforms a documents table into shuffled training shards.

Each stage consumes the output of the previous stage, and all but the last preserve the input schema,
including extra columns. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.curriculum import mix_documents
from lakeferry.llm.decontamination import mark_contamination
from lakeferry.llm.language_id import LanguageModel
from lakeferry.llm.minhash import find_near_duplicate_groups
from lakeferry.llm.queries import SHARDS, TRAINING_MIX
from lakeferry.llm.rows import deduplicate_by_id
from lakeferry.llm.sharding import shuffle_into_shards
from lakeferry.scaling import broadcast_if_small
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text is mainly in one of the languages learned from the ``lang`` labels.

    Texts that are null or contain no letters are dropped. If no language is learned, this is the only filter.
    Scoring uses only the text, so duplicate rows get the same result and nulls in other columns are ignored.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(docs.text.rlike(r"\p{L}"))
    return docs.where(model.prediction(docs).score >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest ID in each group and all texts that contain no words.

    Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, find_near_duplicate_groups(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs,
        mark_contamination(docs, load_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, in training order.

    A null source is treated as a separate source. Texts with no words and rows with a null ID are excluded,
    and rows with the same ID count as one document.
    """
    return mix_documents(docs, TRAINING_MIX, position=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, overwriting any existing columns with those names."""
    return shuffle_into_shards(docs, SHARDS, stored=bool(docs.inputFiles()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(excluded_docs.selectExpr("doc_id AS unwanted_id"))
    return docs.join(excluded_ids, docs.doc_id == excluded_ids.unwanted_id, "left_anti")
