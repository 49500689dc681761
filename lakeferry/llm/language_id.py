"""Language identification that models each document as a mixture of languages.

Each language is a distribution over character n-grams, and each document is a sequence of short monolingual
segments. Expectation-maximisation estimates the mixture weights, and a language is selected for a
document only if it improves the likelihood by more than a penalty; compare Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from lakeferry.llm.arrays import offsets_to_segment_ids, run_lengths, run_starts
from lakeferry.llm.batches import (
    Columns,
    map_batches,
    apply_text_udf,
    slice_text_batches,
)
from lakeferry.llm.characters import (
    TokenKind,
    alphabet,
    concat_code_points,
    decode_texts,
)

UNDETERMINED = "und"
# The model uses 0.5 MiB per language, so this limit bounds task memory and broadcast size.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Clip log-odds at this magnitude; larger values add no information and would underflow.
_DECISIVE_MARGIN = 30
_RESULT_SCHEMA = "lang_pred string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageMixtureConfig:
    """Parameters for inferring a document's language mixture."""

    segment_words: int = 4
    # Log-likelihoods are divided by this because overlapping n-grams aren't independent.
    temperature: float = 4.0
    iterations: int = 6
    most_languages: int = 4
    # Log-likelihood gain required per additional language, on top of the BIC penalty of log(segment count) / 2.
    penalty: float = 6.0


class _NgramBatch(NamedTuple):
    """Hash buckets of the n-grams ending at each retained character of a batch, with word ends and text offsets."""

    short: np.ndarray
    long: np.ndarray
    word_ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log-probabilities, with log priors from each language's share of the training text."""

    languages: Sequence[str]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(cls, documents_df: DataFrame, smoothing: float = 0.01) -> LanguageModel:
        """Fit the model on n-gram counts from every ``text`` with a non-null ``lang``, including duplicate rows.

        Each distribution is interpolated with the mean of all languages, weighted by ``smoothing``, so unseen
        n-grams neither favour nor rule out low-resource languages. Languages whose texts have no letters are skipped.
        """
        labelled_df = documents_df.selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        ).where("lang IS NOT NULL")
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
            for rows in slice_text_batches(batches):
                ngrams = _extract_ngrams(rows["text"])
                language_idx = (
                    pc.index_in(rows["lang"], pa.array(languages))
                    .to_numpy()
                    .astype(np.int64)
                )
                language_offsets = np.repeat(
                    language_idx << _BUCKET_BITS, np.diff(ngrams.offsets)
                )
                np.add.at(totals, language_offsets + ngrams.short, 1)
                np.add.at(totals, language_offsets + ngrams.long, 1)
            yield [np.flatnonzero(totals), totals[totals > 0]]

        counts_table = (
            map_batches(labelled_df, count_ngrams, "cell int, grams bigint")
            .groupBy("cell")
            .sum("grams")
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        counts.flat[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
        totals = counts.sum(axis=1)
        observed_idx = np.flatnonzero(totals)
        frequencies = counts[observed_idx] / totals[observed_idx, None]
        smoothed = (1 - smoothing) * frequencies + smoothing * (
            frequencies.sum(axis=0) / max(len(observed_idx), 1) + 1e-9
        )
        return cls(
            [languages[i] for i in observed_idx],
            np.log(smoothed),
            np.log(totals[observed_idx] / totals.sum()),
        )

    def identify(
        self,
        documents_df: DataFrame,
        method: LanguageMixtureConfig = LanguageMixtureConfig(),
    ) -> DataFrame:
        """Return ``doc_id`` and the `prediction` fields for each row. Other columns are ignored."""
        return documents_df.select(
            "doc_id", self.prediction(documents_df, method).alias("found")
        ).select("doc_id", "found.*")

    def prediction(
        self,
        documents_df: DataFrame,
        method: LanguageMixtureConfig = LanguageMixtureConfig(),
    ) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``mixture``, computed solely from each row's full ``text``.

        ``mixture`` maps the selected languages to their weights. ``lang_pred`` has the largest weight, with ties
        broken alphabetically. ``score`` is that weight times the probability that no unselected language
        fits better. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
        model has no languages. Rows with null or duplicate ids are treated like any other.
        """
        broadcast_model = documents_df.sparkSession.sparkContext.broadcast(self)
        return apply_text_udf(
            documents_df,
            lambda texts: broadcast_model.value._predict(texts, method),
            _RESULT_SCHEMA,
        )

    def _predict(self, texts: pa.Array, method: LanguageMixtureConfig) -> Columns:
        ngrams = _extract_ngrams(texts)
        word_offsets = np.searchsorted(ngrams.word_ends, ngrams.offsets)
        word_to_text = offsets_to_segment_ids(word_offsets)
        segment_word_starts = np.flatnonzero(
            (np.arange(len(word_to_text)) - word_offsets[word_to_text])
            % method.segment_words
            == 0
        )
        weights = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        if len(segment_word_starts) and self.languages:
            segment_char_starts = np.append(0, ngrams.word_ends + 1)[
                segment_word_starts
            ]
            char_log_likelihoods = (
                row.take(ngrams.short) + row.take(ngrams.long)
                for row in self.log_likelihoods
            )
            segment_log_likelihoods = np.array(
                [
                    np.add.reduceat(values, segment_char_starts)
                    for values in char_log_likelihoods
                ]
            )
            text_starts = run_starts(word_to_text[segment_word_starts])
            scored_idx = word_to_text[segment_word_starts[text_starts]]
            weights[scored_idx, 1:], scores[scored_idx] = _infer_mixture(
                segment_log_likelihoods, text_starts, self.log_priors, method
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        text_idx, language_idx = np.nonzero(weights)
        map_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        mixtures = pa.MapArray.from_arrays(
            map_offsets,
            labels.take(language_idx),
            pa.array(weights[text_idx, language_idx]),
        )
        return [labels.take(weights.argmax(axis=1)), scores, mixtures]


def _extract_ngrams(texts: pa.Array) -> _NgramBatch:
    """Extract hashed bigrams and 4-grams from lower-cased, zero-padded words. Texts without letters produce none."""
    char_tables = alphabet()
    code_points, offsets = concat_code_points(decode_texts(texts))
    is_letter = char_tables.is_letter.take(code_points)
    text_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    in_word = is_letter | (
        (char_tables.kind.take(code_points) == TokenKind.WORD) & text_has_letter
    )
    retained_idx = np.flatnonzero(in_word | np.roll(in_word, 1))
    chars = (char_tables.lower.take(code_points) * in_word).take(retained_idx)
    prev_chars = np.roll(chars, 1)
    bigrams = (prev_chars * _HASH_MULTIPLIER + chars) * _HASH_MULTIPLIER
    context = np.roll(bigrams * (chars != 0), 2) * (prev_chars != 0)
    fourgrams = (
        (context ^ (context >> 15)) * _HASH_MULTIPLIER + bigrams + 1
    ) * _HASH_MULTIPLIER
    bigrams, fourgrams = (
        (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        for hashes in (bigrams, fourgrams)
    )
    return _NgramBatch(
        bigrams,
        fourgrams,
        np.flatnonzero(chars == 0),
        np.searchsorted(retained_idx, offsets),
    )


def _infer_mixture(
    segment_log_likelihoods: np.ndarray,
    text_starts: np.ndarray,
    log_priors: np.ndarray,
    method: LanguageMixtureConfig,
) -> tuple[np.ndarray, ...]:
    """Infer each text's weights and score from language-by-segment log-likelihoods and its first segment index."""
    log_likelihoods = np.maximum(
        (segment_log_likelihoods - segment_log_likelihoods.max(axis=0))
        / method.temperature,
        -_DECISIVE_MARGIN,
    )
    likelihoods = np.exp(log_likelihoods)
    segment_counts = run_lengths(text_starts, segment_log_likelihoods.shape[1])
    text_idx = np.arange(len(text_starts))

    def run_em(language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        for _ in range(method.iterations):
            joint = likelihoods * np.repeat(weights, segment_counts, axis=1)
            evidence = joint.sum(axis=0)
            weights = np.add.reduceat(
                joint / evidence, text_starts, axis=1
            ) / segment_counts.astype(np.float32)
            weights = np.where(language_mask, np.maximum(weights, 1e-12), 0)
        return weights, np.add.reduceat(np.log(evidence), text_starts, dtype=np.float64)

    # Compare the best single language with mixtures of the top k languages, ranked by weight in the full mixture.
    monolingual_loglik = np.add.reduceat(
        log_likelihoods, text_starts, axis=1, dtype=np.float64
    )
    best_weights = np.eye(len(segment_log_likelihoods))[
        :, (monolingual_loglik + log_priors[:, None]).argmax(axis=0)
    ]
    best_loglik = monolingual_loglik.max(axis=0)
    full_weights, full_loglik = run_em(np.ones(monolingual_loglik.shape, bool))
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for k in range(2, min(method.most_languages, len(segment_log_likelihoods)) + 1):
        penalty = (k - 1) * (method.penalty + np.log(segment_counts) / 2)
        if not (full_loglik - penalty > best_loglik).any():
            break
        weights, loglik = run_em(ranks < k)
        best_weights = np.where(loglik - penalty > best_loglik, weights, best_weights)
        best_loglik = np.maximum(loglik - penalty, best_loglik)

    best_weights /= best_weights.sum(axis=0)
    primary_language = best_weights.argmax(axis=0)
    # Evaluate unselected languages on the segments that the selected mixture assigns to the primary language.
    is_primary_segment = (
        likelihoods * np.repeat(best_weights, segment_counts, axis=1)
    ).argmax(axis=0) == np.repeat(primary_language, segment_counts)
    log_posteriors = (
        np.add.reduceat(log_likelihoods * is_primary_segment, text_starts, axis=1)
        + log_priors[:, None]
    )
    unselected_odds = np.exp(
        np.minimum(
            log_posteriors - log_posteriors[primary_language, text_idx],
            _DECISIVE_MARGIN,
        )
    ) * (best_weights == 0)
    return best_weights.T, best_weights[primary_language, text_idx] / (
        1 + unselected_odds.sum(axis=0)
    )
