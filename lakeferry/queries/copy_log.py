"""Reports and models built from the copy log in ``copy_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import copy_log, copy_models
from lakeferry.operators.copy_models import (
    FAILURE_MODEL_SPEC,
    DURATION_MODEL_SPEC,
    CopyModel,
    ModelSpec,
)
from lakeferry.operators.manifest import build_requests
from lakeferry.plans.listing import merge_copy_log
from lakeferry.queries import dataset
from lakeferry.scaling import materialize
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table

# Time-based split: train on copies started before the cutoff and score the rest.
_IS_TRAINING_ROW = "started_at < timestamp_ntz '2024-03-01 00:00:00'"
_HAS_DURATION = "actual_seconds IS NOT NULL"


def transfer_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report copy and failure counts, bytes, throughput and p95 duration per day and source bucket."""
    return copy_log.daily_report(_load_copy_log(spark, data_dir))


def rank_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank copy failure causes by descending frequency."""
    return copy_log.failure_causes(_load_copy_log(spark, data_dir))


def run_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the time limit and report the first object that would exceed it."""
    return copy_log.check_time_budget(_load_copy_log(spark, data_dir))


def peak_copy_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent copies per day."""
    return copy_log.peak_concurrency(_load_copy_log(spark, data_dir))


def compare_copy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the throughput and failure rate of large copies across option combinations."""
    return copy_log.compare_options(_load_copy_log(spark, data_dir))


def approx_hot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caching candidates: sources that account for at least 1% of copies."""
    return copy_log.find_hot_sources(_load_copy_log(spark, data_dir))


def retry_failed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies whose latest attempt failed and write a table of retry requests for them."""
    failures, _ = materialize(
        copy_log.find_unresolved_failures(_load_copy_log(spark, data_dir))
    )
    build_requests(copy_log.build_retry_payloads(failures), "retry").write.parquet(
        scratch_folder(spark, "requests")
    )
    return failures.select(
        "source_uri",
        "target_uri",
        "attempts",
        "open_failures",
        "failing_since",
        "last_copy_id",
        "last_error",
    )


def upsert_target_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successful copies from the log into a scratch copy of the target listing."""
    merged = merge_copy_log(
        dataset.create_target_listing(spark, data_dir), _load_copy_log(spark, data_dir)
    )
    return merged.select("path", "size", "etag", "encryption", "modified_at", "action")


def predict_copy_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on copies started before March 2024 and predict the duration of later copies."""
    examples = copy_models.extract_training_examples(
        _load_copy_log(spark, data_dir)
    ).where(_HAS_DURATION)
    return _fit_and_predict(DURATION_MODEL_SPEC, examples).select(
        "copy_id", "actual_seconds", DURATION_MODEL_SPEC.output
    )


def predict_copy_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on copies started before March 2024 and predict the failure probability of later copies."""
    examples = copy_models.extract_training_examples(_load_copy_log(spark, data_dir))
    return _fit_and_predict(FAILURE_MODEL_SPEC, examples).select(
        "copy_id", "failed", FAILURE_MODEL_SPEC.output
    )


def recommend_copy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a chunk size and worker count for each source bucket and size class."""
    examples, _ = materialize(
        copy_models.extract_training_examples(_load_copy_log(spark, data_dir))
    )
    duration_model = CopyModel.fit(DURATION_MODEL_SPEC, examples.where(_HAS_DURATION))
    failure_model = CopyModel.fit(FAILURE_MODEL_SPEC, examples)
    return copy_models.recommend_options(examples, duration_model, failure_model)


def _load_copy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "copy_history")


def _fit_and_predict(spec: ModelSpec, examples: DataFrame) -> DataFrame:
    model = CopyModel.fit(spec, examples.where(_IS_TRAINING_ROW))
    model.save(scratch_folder(examples.sparkSession, "model"))
    return model.predict(examples.where(f"NOT {_IS_TRAINING_ROW}"))
