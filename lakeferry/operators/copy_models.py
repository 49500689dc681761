"""Models of copy duration and failure probability, trained on the copy log.

Both are regularized linear models over features known before a copy starts. Features are coarsely binned,
so the log is first aggregated to one weighted row per feature combination, making the fitting cost
independent of log size. Categorical features, such as the bucket, are target-encoded by joining a table of
per-value effects, so any cardinality is supported. Unseen values get a zero (average) effect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import MIB, positive_or_null
from lakeferry.functions.payloads import DEFAULT_CHUNK_SIZE, DEFAULT_MAX_WORKERS
from lakeferry.operators.batching import BYTES_PER_MS, OVERHEAD_MS
from lakeferry.operators.copy_log import (
    deduplicate_copies,
    failed,
    source_bucket,
    is_successful,
)
from lakeferry.operators.copy_plan import MAX_PARTS, MIN_PART_SIZE
from lakeferry.operators.ordering import keep_last
from lakeferry.scaling import broadcast_if_small, materialize
from lakeferry.sources import filesystem

# Lower bound of each size class in bytes. Objects in the first class are always copied in a single part.
SIZE_CLASSES = {
    "under 5 MiB": 0,
    "5 to 64 MiB": MIN_PART_SIZE,
    "64 MiB to 1 GiB": 64 * MIB,
    "1 to 16 GiB": 1024 * MIB,
    "16 GiB and more": 16 * 1024 * MIB,
}

_SETTINGS = ("chunk_size", "max_workers", "checksum")
_CELLS_PER_TASK = 100_000

_CHUNK_SIZE = f"greatest(coalesce(chunk_size, {DEFAULT_CHUNK_SIZE}), 1)"
_PARTS = f"if(source_size >= {MIN_PART_SIZE}, ceil(source_size / {_CHUNK_SIZE}), 1)"
_WORKERS = f"least(greatest(coalesce(max_workers, {DEFAULT_MAX_WORKERS}), 1), {_PARTS})"
_IS_REJECTED = f"({_PARTS} > 1 AND {_CHUNK_SIZE} < {MIN_PART_SIZE})"
# The duration model learns a multiplicative correction to this baseline estimate.
_NOMINAL_SECONDS = (
    f"(({OVERHEAD_MS} + greatest(source_size, 0) / {BYTES_PER_MS}) / 1000)"
)
_TRANSFER_TIME_FRACTION = f"round(1 - {OVERHEAD_MS / 1000} / {_NOMINAL_SECONDS}, 1)"


@dataclass(frozen=True)
class ModelSpec:
    """A model's label, features and output, defined as SQL expressions over a copy's columns."""

    output: str
    learner: Callable[..., Estimator]
    model_type: type[Model]
    label: str
    categories: dict[str, str]
    numbers: dict[str, str]
    # SQL that converts the regression's `prediction` to the output value.
    finish: str
    # Default output when there is no training data.
    fallback: float
    # Regularization strength, as a pseudo-count of copies that shrinks every effect towards zero.
    prior_strength: float
    # SQL for a categorical value's effect, given the numeric-only model's mean prediction (`expected`),
    # the sum of its residuals (`excess`) and the example count (`copies`).
    effect: str

    @property
    def features(self) -> dict[str, str]:
        terms = ", ".join(
            f"concat('{name}=', {value})" for name, value in self.categories.items()
        )
        return {"terms": f"array({terms})", **self.numbers}


DURATION_MODEL_SPEC = ModelSpec(
    output="predicted_seconds",
    learner=partial(
        regression.LinearRegression, solver="normal", standardization=False
    ),
    model_type=regression.LinearRegressionModel,
    label=f"ln(actual_seconds) - ln({_NOMINAL_SECONDS})",
    categories={
        "bucket": f"concat(if({_TRANSFER_TIME_FRACTION} > 0.5, 'speed of ', 'latency of '), source_bucket)",
        "hour": "hour(started_at)",
    },
    numbers={
        "moving": _TRANSFER_TIME_FRACTION,
        "moving_workers": f"{_TRANSFER_TIME_FRACTION} * round(log2({_WORKERS}), 1)",
        "moving_checksum": f"{_TRANSFER_TIME_FRACTION} * int(checksum <=> true)",
        "log_parts": f"round(log2({_PARTS}))",
    },
    finish=f"round(exp(least(greatest(prediction, -9), 30)), 6) * {_NOMINAL_SECONDS}",
    fallback=1.0,
    prior_strength=1,
    effect="excess / (copies + prior)",
)
FAILURE_MODEL_SPEC = ModelSpec(
    output="failure_probability",
    learner=partial(
        regression.GeneralizedLinearRegression, family="binomial", tol=1e-3
    ),
    model_type=regression.GeneralizedLinearRegressionModel,
    label="double(failed)",
    categories={"bucket": "source_bucket"},
    numbers={
        "refused": f"double({_IS_REJECTED})",
        "large": f"double(source_size >= {MIN_PART_SIZE})",
        "log_parts": f"round(log2({_PARTS}))",
        "with_checksum": "double(checksum <=> true)",
    },
    finish="round(prediction, 6)",
    fallback=0.5,
    prior_strength=10,
    effect="ln(1 + excess / (copies * expected + prior)) - ln(1 - excess / (copies * (1 - expected) + prior))",
)


@dataclass(frozen=True)
class CopyModel:
    """A fitted regression and a lookup table of each ``term``'s ``effect``; both are None without training data."""

    spec: ModelSpec
    effects: DataFrame | None = None
    fitted: Model | None = None

    @classmethod
    def fit(cls, spec: ModelSpec, examples: DataFrame) -> CopyModel:
        """Fit a model to the output of `extract_training_examples`.

        The first fit uses only the numeric features. Its residuals determine the effect of each categorical
        term, and the final fit combines the numeric features with those effects.
        """
        training_df = (
            _with_features(examples, spec)
            .groupBy(*spec.features)
            .agg(F.avg(F.expr(spec.label)).alias("label"), F.count("*").alias("weight"))
        )
        training_df, metrics = materialize(training_df, examples=F.sum("weight"))
        if not metrics["rows"]:
            return cls(spec)
        training_df = training_df.coalesce(1 + metrics["rows"] // _CELLS_PER_TASK)
        estimator = spec.learner(
            weightCol="weight", regParam=spec.prior_strength / metrics["examples"]
        )
        numeric_df = VectorAssembler(
            inputCols=list(spec.numbers), outputCol="features"
        ).transform(training_df)
        predictions = (
            estimator.fit(numeric_df)
            .transform(numeric_df)
            .withColumn("term", F.explode("terms"))
        )
        term_stats = predictions.groupBy("term").agg(
            F.expr("sum(weight) AS copies"),
            F.expr("sum(weight * prediction) / sum(weight) AS expected"),
            F.expr("sum(weight * (label - prediction)) AS excess"),
            F.lit(spec.prior_strength).alias("prior"),
        )
        effects = broadcast_if_small(
            term_stats.selectExpr("term", f"{spec.effect} AS effect")
        )
        return cls(
            spec, effects, estimator.fit(cls(spec, effects)._vectorized(training_df))
        )

    @classmethod
    def load(cls, spec: ModelSpec, folder: str) -> CopyModel:
        metadata = filesystem.read_json(f"{folder}/card.json")
        if (
            metadata is None
            or metadata["features"] != spec.features
            or "fitted" not in metadata
        ):
            raise ValueError(
                f"{folder} holds no model of {spec.output} with the current features"
            )
        if not metadata["fitted"]:
            return cls(spec)
        effects = broadcast_if_small(
            SparkSession.active().read.parquet(f"{folder}/effects")
        )
        return cls(spec, effects, spec.model_type.load(f"{folder}/regression"))

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        if self.fitted:
            self.fitted.save(f"{folder}/regression")
            self.effects.write.parquet(f"{folder}/effects")
        filesystem.write_json(
            f"{folder}/card.json",
            {"features": self.spec.features, "fitted": bool(self.fitted)},
        )

    def predict(self, copies: DataFrame) -> DataFrame:
        """Add the output column. Requires ``source_bucket``, ``started_at``, ``source_size`` and the copy settings."""
        if self.fitted is None:
            return copies.withColumn(self.spec.output, F.lit(self.spec.fallback))
        scored = self.fitted.transform(
            self._vectorized(_with_features(copies, self.spec))
        )
        return scored.selectExpr(
            *copies.columns, f"{self.spec.finish} AS {self.spec.output}"
        )

    def _vectorized(self, df: DataFrame) -> DataFrame:
        effect_columns = [f"{category}_effect" for category in self.spec.categories]
        for index, name in enumerate(effect_columns):
            df = df.withColumn("term", F.col("terms")[index]).join(
                self.effects, "term", "left"
            )
            df = df.withColumn(name, F.zeroifnull("effect")).drop("term", "effect")
        return VectorAssembler(
            inputCols=[*effect_columns, *self.spec.numbers], outputCol="features"
        ).transform(df)


def extract_training_examples(log: DataFrame) -> DataFrame:
    """Return one example per copy of an existing source, labelled with ``failed`` and, if reliable, ``actual_seconds``."""
    has_all_settings = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _SETTINGS))
    return deduplicate_copies(
        log.where("source_size IS NOT NULL"),
        source_bucket(),
        "started_at",
        "source_size",
        *_SETTINGS,
        failed().alias("failed"),
        F.when(
            is_successful() & has_all_settings,
            positive_or_null(F.col("execution_time")),
        ).alias("actual_seconds"),
    )


def recommend_options(
    examples: DataFrame,
    duration_model: CopyModel,
    failure_model: CopyModel,
    min_copies: int = 5,
) -> DataFrame:
    """Recommend the settings that minimize expected time to a successful copy, per source bucket and size class.

    The candidates are the defaults and all settings with at least ``min_copies`` successful copies in the
    size class, across all buckets. Each is scored at the bucket's mean object size for that class. The
    chunk size is increased where the target store would otherwise reject the largest object.
    """
    size_class = F.coalesce(
        *[
            F.when(F.col("source_size") >= min_size, name)
            for name, min_size in reversed(SIZE_CLASSES.items())
        ],
        F.lit(next(iter(SIZE_CLASSES))),
    )
    with_size_class = examples.withColumn("size_class", size_class)
    defaults = F.struct(
        F.lit(DEFAULT_CHUNK_SIZE).cast("bigint").alias("chunk_size"),
        F.lit(DEFAULT_MAX_WORKERS).alias("max_workers"),
    )
    # Round settings to the nearest power of two to bound the number of candidates per size class.
    successful_settings = (
        with_size_class.where(
            f"NOT failed AND source_size >= {MIN_PART_SIZE} AND chunk_size > 0 AND max_workers > 0"
        )
        .groupBy(
            "size_class",
            _round_to_power_of_two("chunk_size", "bigint", 62),
            _round_to_power_of_two("max_workers", "int", 30),
        )
        .count()
        .where(F.col("count") >= min_copies)
        .groupBy("size_class")
        .agg(F.collect_set(F.struct("chunk_size", "max_workers")).alias("proven"))
    )
    groups = with_size_class.groupBy("source_bucket", "size_class").agg(
        F.count("*").alias("copies"),
        F.avg(F.col("source_size").cast("decimal(20,0)"))
        .cast("bigint")
        .alias("source_size"),
        F.expr(
            f"greatest({MIN_PART_SIZE}, max(source_size) div {MAX_PARTS} + 1)"
        ).alias("min_chunk_size"),
        F.max("started_at").alias("started_at"),
        F.lit(True).alias("checksum"),
    )
    candidates = (
        groups.join(successful_settings, "size_class", "left")
        .select(
            *groups.columns,
            F.inline(F.array_union(F.coalesce("proven", F.array()), F.array(defaults))),
        )
        .withColumn("chunk_size", F.greatest("chunk_size", "min_chunk_size"))
    )
    scored = failure_model.predict(duration_model.predict(candidates)).withColumn(
        "expected_seconds",
        F.expr("round(predicted_seconds / greatest(1 - failure_probability, 1e-6), 3)"),
    )
    # Break ties by fewest workers, then by the chunk size closest to the default.
    sort_key = F.expr(
        f"struct(-expected_seconds, -max_workers, -abs(log2(chunk_size / {DEFAULT_CHUNK_SIZE})))"
    )
    return keep_last(
        scored.withColumn("merit", sort_key), ["source_bucket", "size_class"], ["merit"]
    ).selectExpr(
        "source_bucket",
        "size_class",
        "copies",
        "source_size AS mean_size",
        "chunk_size",
        "max_workers",
        "predicted_seconds",
        "failure_probability",
        "expected_seconds",
    )


def _round_to_power_of_two(name: str, data_type: str, max_exponent: int) -> Column:
    return F.expr(
        f"cast(power(2, least(round(log2({name})), {max_exponent})) AS {data_type})"
    ).alias(name)


def _with_features(copies: DataFrame, spec: ModelSpec) -> DataFrame:
    return copies.withColumns(
        {name: F.expr(sql) for name, sql in spec.features.items()}
    )
