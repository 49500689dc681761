"""Document quality classifier using a linear support vector machine with naive Bayes features (NBSVM).

Each text is represented by its distinct n-grams, scaled by their log-count ratios in good and bad texts; see
Wang and Manning, "Baselines and Bigrams" (2012). The hinge loss is minimised by dual coordinate descent;
see Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import MIB
from lakeferry.llm.arrays import (
    hash_windows,
    offsets_to_segment_ids,
    mix64,
    sorted_distinct,
)
from lakeferry.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    apply_text_udf,
    slice_text_batches,
)
from lakeferry.llm.characters import TokenKind, tokenize
from lakeferry.llm.rows import select_id_and_text
from lakeferry.scaling import broadcast_if_small

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
# Every nth example is held out to calibrate margins into probabilities.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Log-count ratios are always computed from all labelled texts."""

    # The SVM is trained on a hash-based sample bounded by both of these limits.
    sample_documents: int = 12_000
    sample_bytes: int = 48 * MIB
    # Pseudocount per n-gram, split between the classes in proportion to their sizes to downweight rare n-grams.
    smoothing: float = 20.0
    cost: float = 0.1
    epochs: int = 30
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log-odds that a text is good: an intercept plus one weight per hashed n-gram present."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Null ids, null labels and ids with conflicting labels are ignored. Duplicate documents are counted
        each time, and null text is treated as empty. With fewer than two classes, the model predicts the
        smoothed fraction of good examples for every text.
        """
        doc_labels = (
            labels.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
        )
        doc_labels = doc_labels.where("quality IN (0, 1)").selectExpr(
            "doc_id", "quality = 1 AS good"
        )
        examples = select_id_and_text(documents).join(
            broadcast_if_small(doc_labels), "doc_id"
        )
        feature_sets, is_good = _sample_examples(examples, config)
        if is_good.all() or not is_good.any():
            return cls(
                np.zeros(_NUM_FEATURES, np.float32),
                float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
            )

        # Use leave-one-out ratios so that an example's rare n-grams do not leak its label.
        counts = _class_counts(examples)
        loo_ratios = [
            _log_count_ratios(counts, one_hot[:, None], config) for one_hot in np.eye(2)
        ]
        vectors = [
            (features, loo_ratios[label][features])
            for features, label in zip(feature_sets, is_good.astype(int))
        ]
        calibration_mask = (
            np.arange(len(feature_sets)) % _CALIBRATION_STEP == _CALIBRATION_STEP - 1
        )
        weights, bias = _dual_coordinate_descent(
            vectors, is_good, np.flatnonzero(~calibration_mask), config
        )
        margins = (
            np.array([weights[features] @ values for features, values in vectors])
            + bias
        )
        if len(set(is_good[calibration_mask])) < 2:
            calibration_mask[:] = True
        slope, offset = _platt_scaling(
            margins[calibration_mask], is_good[calibration_mask]
        )
        scaled_weights = slope * weights * _log_count_ratios(counts, 0, config)
        return cls(scaled_weights.astype(np.float32), float(slope * bias + offset))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a quality ``score`` between 0 and 1 for its full ``text``.

        Null text is scored as empty. Rows with null or duplicate ids are scored like any other row,
        other columns are ignored, and empty input returns an empty result.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> Columns:
            text_indices, features = _extract_features(texts)
            weight_sums = np.bincount(
                text_indices, broadcast_model.value.weights.take(features), len(texts)
            )
            return [_logistic(weight_sums + broadcast_model.value.intercept)]

        return documents.select(
            "doc_id",
            apply_text_udf(documents, predict_proba, "score double").score.alias(
                "score"
            ),
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs as two parallel arrays.

    Features are token unigrams, token bigrams, shape trigrams and the order of magnitude of the text length.
    A symbol's shape is the symbol itself; a word's is its capitalisation and whether it repeats the previous word.
    """
    tokens = tokenize(texts)
    text_keys = offsets_to_segment_ids(tokens.offsets) << _FEATURE_BITS
    shape_codes = 2 * tokens.kinds
    shape_codes[1:] += (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        text_keys[1:] == text_keys[:-1]
    )
    shapes = np.where(
        tokens.kinds == TokenKind.SYMBOL,
        tokens.hashes,
        mix64(np.arange(256)).take(shape_codes),
    )
    pair_arrays = [
        (np.arange(len(texts)) << _FEATURE_BITS) + np.frexp(np.diff(tokens.offsets))[1]
    ]
    for sequence, width in ((tokens.hashes, 1), (tokens.hashes, 2), (shapes, 3)):
        ngrams = hash_windows(sequence, width) & (_NUM_FEATURES - 1)
        start_keys = text_keys[: len(ngrams)]
        end_keys = text_keys[width - 1 :]
        pair_arrays.append((start_keys + ngrams)[start_keys == end_keys])
    pairs = sorted_distinct(np.concatenate(pair_arrays))
    return pairs >> _FEATURE_BITS, pairs & (_NUM_FEATURES - 1)


def _class_counts(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in bad texts (row 0) and good texts (row 1)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in slice_text_batches(batches):
            text_indices, features = _extract_features(batch["text"])
            np.add.at(
                totals,
                features
                + _NUM_FEATURES
                * batch["good"].to_numpy(zero_copy_only=False)[text_indices],
                1,
            )
        bad_counts, good_counts = totals.reshape(2, -1)
        feature_ids = np.flatnonzero(bad_counts + good_counts)
        yield [feature_ids, bad_counts[feature_ids], good_counts[feature_ids]]

    partial_counts = map_batches(
        examples, count_features, "feature int, bad bigint, good bigint"
    )
    feature_ids, *count_columns = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, _NUM_FEATURES))
    counts[:, feature_ids.to_numpy()] = [column.to_numpy() for column in count_columns]
    return counts


def _log_count_ratios(
    counts: np.ndarray, excluded_counts: np.ndarray | int, config: TrainingConfig
) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True)
    bad_freqs, good_freqs = (
        np.maximum(counts - excluded_counts, 0) / totals
        + config.smoothing / totals.sum()
    )
    return np.log(good_freqs / bad_freqs).astype(np.float32)


def _sample_examples(
    examples: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample distinct examples in hash order up to the configured limits and return their feature sets and labels."""
    hashed = examples.select(
        F.xxhash64("text", "good", F.lit(config.seed)).alias("draw"), "good", "text"
    )
    sizes = hashed.groupBy("draw").agg(F.max(F.zeroifnull(F.octet_length("text"))))
    hashes, sizes = (
        sizes.orderBy("draw").limit(config.sample_documents).toArrow().columns
    )
    sampled_hashes = hashes.to_numpy()[
        np.cumsum(sizes.to_numpy()) - sizes.to_numpy() < config.sample_bytes
    ]
    if not len(sampled_hashes):
        return [], np.empty(0, bool)

    def featurize(batch: pa.RecordBatch) -> Columns:
        text_indices, features = _extract_features(batch["text"])
        offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
        packed = [
            features[start:end].astype("<i4").tobytes()
            for start, end in pairwise(offsets)
        ]
        return [batch["draw"], batch["good"], packed]

    sample = hashed.where(F.col("draw") <= int(sampled_hashes[-1])).distinct()
    rows = sorted(
        map_texts(
            sample, featurize, "draw bigint, good boolean, features binary"
        ).toLocalIterator(True)
    )
    return [np.frombuffer(row.features, "<i4") for row in rows], np.array(
        [row.good for row in rows]
    )


def _dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    is_good: np.ndarray,
    train_indices: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise regularised hinge loss on the sparse vectors at ``train_indices``."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    signs = np.where(is_good, 1.0, -1.0)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        max_violation = 0.0
        for index in rng.permutation(train_indices).tolist():
            features, values = vectors[index]
            gradient = signs[index] * (weights.take(features) @ values + bias) - 1
            step = (
                min(max(duals[index] - gradient / hessian_diag[index], 0), config.cost)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights[features] += np.float32(step * signs[index]) * values
                bias += step * signs[index]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < config.tolerance:
            break
    return weights, bias


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the slope and offset that map margins to log-odds, using damped Newton steps on Platt's smoothed labels."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    parameters = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(design @ parameters)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-6 * np.eye(2)
        parameters -= np.linalg.solve(hessian, design.T @ (probabilities - targets)) / 2
    return parameters


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
