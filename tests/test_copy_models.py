import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from lakeferry.operators.copy_models import (
    FAILURE_MODEL_SPEC,
    DURATION_MODEL_SPEC,
    CopyModel,
    extract_training_examples,
    recommend_options,
)
from lakeferry.queries import copy_log
from lakeferry.sources.connectors import load_table
from tests.support.compare import assert_same_rows, connect_duckdb

MIB = 1 << 20


def test_duration_model_outperforms_median_baseline_on_holdout(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    rows = copy_log.predict_copy_seconds(spark, dataset_dir).collect()
    ((median,),) = (
        connect_duckdb(dataset_dir)
        .sql(
            "SELECT median(execution_time) FROM copy_history WHERE started_at < '2024-03-01'"
        )
        .fetchall()
    )
    model_error = statistics.mean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in rows
    )
    assert (
        model_error
        <= statistics.mean(abs(math.log(median / row.actual_seconds)) for row in rows)
        / 3
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_failure_model_meets_minimum_roc_auc_on_holdout(
    spark, data_root, size, least_area
):
    rows = copy_log.predict_copy_failure(spark, str(data_root / size)).collect()
    successes = sorted(row.failure_probability for row in rows if not row.failed)
    failures = [row.failure_probability for row in rows if row.failed]
    mean_rank = (
        statistics.mean(
            bisect_left(successes, prob) + bisect_right(successes, prob)
            for prob in failures
        )
        / 2
    )
    assert mean_rank / len(successes) >= least_area


@pytest.mark.parametrize(
    "spec", [DURATION_MODEL_SPEC, FAILURE_MODEL_SPEC], ids=lambda spec: spec.output
)
def test_saved_model_matches_model_trained_on_repartitioned_data(
    spark, data_dir, tmp_path, spec
):
    examples_df = extract_training_examples(load_table(spark, data_dir, "copy_history"))
    train_df = examples_df.where(
        "source_bucket <> ''"
        + " AND actual_seconds IS NOT NULL" * (spec is DURATION_MODEL_SPEC)
    )
    CopyModel.fit(spec, train_df).save(str(tmp_path))
    predictions = (
        CopyModel.load(spec, str(tmp_path))
        .predict(examples_df)
        .select("copy_id", spec.output)
        .collect()
    )
    assert all(
        0 < value < (math.inf if spec is DURATION_MODEL_SPEC else 1)
        for _, value in predictions
    )
    assert_same_rows(
        CopyModel.fit(spec, train_df.repartition(5))
        .predict(examples_df)
        .select("copy_id", spec.output),
        predictions,
    )


def test_empty_training_set_gives_neutral_predictions(spark, data_dir, tmp_path):
    examples_df = extract_training_examples(load_table(spark, data_dir, "copy_history"))
    for spec, expected in ((DURATION_MODEL_SPEC, 1.0), (FAILURE_MODEL_SPEC, 0.5)):
        CopyModel.fit(spec, examples_df.where("copy_id > 1e9")).save(
            str(tmp_path / spec.output)
        )
        predictions_df = CopyModel.load(spec, str(tmp_path / spec.output)).predict(
            examples_df
        )
        assert {row[spec.output] for row in predictions_df.collect()} == {expected}
    with pytest.raises(ValueError):
        CopyModel.load(DURATION_MODEL_SPEC, str(tmp_path / FAILURE_MODEL_SPEC.output))


@pytest.mark.parametrize("condition", ["failed", "NOT failed", "copy_id = 1"])
def test_single_class_training_set_gives_valid_probabilities(
    spark, data_dir, condition
):
    examples_df = extract_training_examples(load_table(spark, data_dir, "copy_history"))
    predictions_df = CopyModel.fit(
        FAILURE_MODEL_SPEC, examples_df.where(condition)
    ).predict(examples_df)
    assert all(0 <= row.failure_probability <= 1 for row in predictions_df.collect())


def test_recommends_fast_options_within_store_limits(spark):
    def make_example(size, chunk_size, workers):
        failed = size > chunk_size and chunk_size < 5 * MIB
        seconds = (
            None
            if failed
            else 0.4 + size / 4e7 / min(workers, math.ceil(size / chunk_size)) ** 0.7
        )
        return (
            "b",
            datetime(2024, 1, 1),
            size,
            chunk_size,
            workers,
            True,
            failed,
            seconds,
        )

    sizes = (1000, 200 * MIB, 900 << 30)
    rows = [
        make_example(size, chunk * MIB, workers)
        for size in sizes
        for chunk in (1, 16, 256)
        for workers in (1, 8)
    ] * 20
    examples_df = spark.createDataFrame(
        rows,
        """source_bucket string, started_at timestamp_ntz, source_size bigint, chunk_size bigint, max_workers int,
           checksum boolean, failed boolean, actual_seconds double""",
    )
    models = CopyModel.fit(
        DURATION_MODEL_SPEC, examples_df.where("NOT failed")
    ), CopyModel.fit(FAILURE_MODEL_SPEC, examples_df)
    small, medium, huge = sorted(
        recommend_options(examples_df, *models).collect(), key=lambda row: row.mean_size
    )
    assert (small.chunk_size, small.max_workers) == (64 * MIB, 2)
    assert (medium.chunk_size, medium.max_workers) == (16 * MIB, 8)
    assert huge.max_workers == 8 and huge.chunk_size * 10_000 >= 900 << 30


def test_failure_model_handles_high_cardinality_source_bucket(spark):
    examples_df = spark.range(1200 * 40).selectExpr(
        "format_string('b%04d', id % 1200) AS source_bucket",
        "timestamp_ntz '2024-01-01 00:00:00' AS started_at",
        "100L AS source_size",
        "100L AS chunk_size",
        "1 AS max_workers",
        "true AS checksum",
        "id % 1200 IN (0, 1199) OR id % 49 = 0 AS failed",
    )
    predictions_df = (
        CopyModel.fit(FAILURE_MODEL_SPEC, examples_df)
        .predict(examples_df)
        .select("source_bucket", "failure_probability")
    )
    probabilities = dict(predictions_df.distinct().collect())
    assert (
        probabilities["b0000"] == probabilities["b1199"] > 0.8
        and probabilities["b0600"] < 0.1
    )
