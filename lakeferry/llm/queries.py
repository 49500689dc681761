"""Predefined queries that run each operator with production settings on a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.curriculum import MixConfig, plan_mix
from lakeferry.llm.decontamination import mark_contamination
from lakeferry.llm.embedding_dedup import find_near_duplicate_vectors
from lakeferry.llm.language_id import LanguageModel
from lakeferry.llm.line_dedup import drop_frequent_lines
from lakeferry.llm.minhash import find_near_duplicate_groups
from lakeferry.llm.quality import QualityModel
from lakeferry.llm.repeated_spans import remove_repeated_spans
from lakeferry.llm.rows import assign_fold
from lakeferry.llm.sharding import shuffle_into_shards
from lakeferry.sources.connectors import load_table

# Sources cycle through three weight schedules: decreasing (mean 3), increasing (mean 1) and constant (2).
TRAINING_MIX = MixConfig(
    schedules=[(4, 3, 2), (0.25, 0.75, 2.25), (2, 2, 2)], budget=1.5, max_epochs=2
)
SHARDS = 40
# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 16
MIN_QUALITY_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return mark_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of at least 100 bytes, and a digest of the remaining bytes."""
    return remove_repeated_spans(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix and its first and last positions in training order."""
    plan = plan_mix(load_table(spark, data_dir, "documents"), TRAINING_MIX)
    with_bounds = plan.withColumns(
        {
            "first_position": F.array_min("positions"),
            "last_position": F.array_max("positions"),
        }
    )
    return with_bounds.drop("positions").orderBy(
        F.asc_nulls_last("first_position"), "doc_id"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and whether it is kept."""
    return find_near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    return drop_frequent_lines(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a quarter of the documents from training."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    predictions = LanguageModel.fit(documents.where(~held_out)).identify(documents)
    n_languages = F.size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    documents = load_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    scored = QualityModel.fit(
        documents, load_table(spark, data_dir, "labels").where(~held_out)
    ).score(documents)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards balanced by row count."""
    sharded = shuffle_into_shards(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        SHARDS,
        stored=True,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
