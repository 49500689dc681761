"""Detects benchmark items in documents, even when their numbers, names and units have been changed.

Texts are converted to templates by masking those slots with typed placeholders. Document token windows
are then hash-joined with item token windows. Aligned windows match only if the document substitutes slot
values consistently, which distinguishes a re-parameterised question from a coincidental overlap.

Documents with the same benchmark windows at the same relative offsets have the same matches, so only one
representative per group is evaluated. This avoids a join explosion on phrases common to many items and documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.arrays import hash_windows, mix64
from lakeferry.llm.batches import Columns, map_batches, slice_text_batches
from lakeferry.llm.characters import TokenKind, Tokens, tokenize
from lakeferry.llm.rows import select_deduplicated_texts
from lakeferry.scaling import (
    join_lookup,
    broadcast_if_small,
    materialize,
    broadcast_if_small_with_metrics,
    prepare_for_skew_join,
)

# English number and unit words. A unit word only counts as a unit when it follows a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
"""

_PREFILTER_BITS = 1 << 26
_WINDOW_SCHEMA = "id bigint, view tinyint, position int, key bigint, slots array<tinyint>, fillers array<bigint>"


class SlotType(IntEnum):
    """The type of placeholder that replaces a token."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class _MaskingMode(IntEnum):
    """Which tokens are masked as slots. Leaving names unmasked lets an item match a copy with different casing."""

    VERBATIM = 0
    TEMPLATE = 1
    WITHOUT_NAMES = 2


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Settings for matching documents against benchmark items."""

    window_tokens: int = 8
    # A document contains an item if matches cover this many of the item's tokens, or this fraction of them.
    covered_tokens: int = 13
    covered_share: float = 0.7
    # Items with fewer tokens are treated as common phrases and never flag a document.
    shortest_item: int = 4
    number_words: str = NUMBER_WORDS
    unit_words: str = UNIT_WORDS


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    method: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and number of matched items (``n_items``).

    ``n_tokens`` counts those items' matched tokens, and ``reparameterised`` indicates whether any of them
    appears with different slot values. See `find_benchmark_matches` for the matching rules.
    """
    texts = select_deduplicated_texts(documents)
    candidates, matches = _find_candidates_and_matches(texts, benchmark, method)
    totals = matches.groupBy("judged_id").agg(
        F.count("*").alias("n_items"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("reparameterised").alias("changed"),
    )
    joined_df = texts.select("doc_id").join(
        broadcast_if_small(candidates.join(prepare_for_skew_join(totals), "judged_id")),
        "doc_id",
        "left",
    )
    return joined_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("n_tokens").alias("n_tokens"),
        F.coalesce("changed", F.lit(False)).alias("reparameterised"),
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    method: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with their matched token count and ``reparameterised`` flag.

    Matching ignores case, punctuation and whitespace. Numbers are digits or number words, units follow a
    number, and any capitalised word may be a name. A substitution is consistent if equal values in the item
    stay equal and distinct names stay distinct.

    Null and empty texts never match; long texts are never truncated. Items are deduplicated by text, keeping
    the smallest id. Null and duplicate document ids are handled by `deduplicate_by_id`, other columns are
    ignored, and the result is empty if either input is empty.
    """
    items = benchmark.groupBy(_item_key().alias("item")).agg(
        F.min("item_id").alias("item_id")
    )
    candidates, matches = _find_candidates_and_matches(
        select_deduplicated_texts(documents), benchmark, method
    )
    item_matches = prepare_for_skew_join(
        matches.join(broadcast_if_small(items), "item")
    )
    return candidates.join(item_matches, "judged_id").select(
        "doc_id", "item_id", "n_tokens", "reparameterised"
    )


def _item_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _find_candidates_and_matches(
    texts: DataFrame, benchmark: DataFrame, method: TemplateMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates from `_find_candidates` and the `_matches` of their representatives.

    Windows are much larger than their source text, so the representatives' windows are recomputed, not cached.
    """
    items = benchmark.select(
        _item_key().alias("id"), F.col("text").cast("string")
    ).distinct()
    item_windows, metrics = broadcast_if_small_with_metrics(
        _item_windows(items, method), widths=F.collect_set(F.size("slots"))
    )
    prefilter = texts.sparkSession.sparkContext.broadcast(
        _build_prefilter(item_windows)
    )
    extract_windows = partial(
        _document_windows, method=method, widths=metrics["widths"], screen=prefilter
    )
    texts = texts.withColumnRenamed("doc_id", "id")
    candidates, _ = materialize(
        _find_candidates(extract_windows(texts).join(item_windows, "key", "left_semi"))
    )
    representatives = join_lookup(
        texts,
        candidates.where("doc_id = judged_id").selectExpr("doc_id AS id"),
        "id",
        "left_semi",
    )
    return candidates, _matches(extract_windows(representatives), item_windows, method)


def _find_candidates(matched_windows: DataFrame) -> DataFrame:
    """Map each candidate ``doc_id`` to its representative ``judged_id``, the smallest id with the same 128-bit window digest."""
    hash_columns = {
        f"half{seed}": F.xxhash64(F.lit(seed), "view", "key", "fillers")
        for seed in range(2)
    }
    offset = F.col("position") - F.min("position").over(Window.partitionBy("id"))
    hashed_windows = matched_windows.withColumns(hash_columns).select(
        "id", *hash_columns, offset.alias("offset")
    )
    digests = hashed_windows.groupBy("id").agg(
        *[F.bit_xor(F.xxhash64(name, "offset")).alias(name) for name in hash_columns]
    )
    representatives = digests.groupBy(*hash_columns).agg(F.min("id").alias("judged_id"))
    return digests.join(
        prepare_for_skew_join(representatives), list(hash_columns)
    ).selectExpr("id AS doc_id", "judged_id")


def _matches(
    found: DataFrame, known: DataFrame, method: TemplateMatchConfig
) -> DataFrame:
    """Join document windows (``found``) with item windows (``known``) to find matching ``judged_id`` and ``item`` pairs."""
    hits = found.alias("doc").join(known.alias("item"), "key")
    hits = hits.selectExpr(
        "doc.id AS judged_id",
        "item.id AS item",
        "item_tokens",
        "struct(doc.view AS doc_view, item.view AS item_view, doc.position - item.position AS shift) AS alignment",
        "sequence(item.position, item.position + size(item.slots) - 1) AS covered",
        """filter(
            transform(item.slots, (slot, i) -> struct(slot, item.fillers[i] AS was, doc.fillers[i] AS now)),
            filled -> filled.slot > 0) AS filled""",
    )
    alignments = hits.groupBy("judged_id", "item", "item_tokens", "alignment").agg(
        _collect_array_union("covered"), _collect_array_union("filled")
    )
    has_changed_slots = F.exists(
        "filled", lambda substitution: substitution["was"] != substitution["now"]
    )
    matches = (
        alignments.where(_is_consistent_substitution(F.col("filled")))
        .groupBy("judged_id", "item", "item_tokens")
        .agg(
            F.size(_collect_array_union("covered")).alias("n_tokens"),
            F.max(has_changed_slots).alias("reparameterised"),
        )
    )
    min_covered_tokens = F.least(
        F.lit(method.covered_tokens), F.col("item_tokens") * method.covered_share
    )
    return matches.where(F.col("n_tokens") >= min_covered_tokens).drop("item_tokens")


def _collect_array_union(column_name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column_name))).alias(column_name)


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that distinct substitutions map each old value to one new value, and no two names to the same value."""
    old_values = F.array_distinct(substitutions["was"])
    value_pairs = F.array_distinct(
        F.transform(substitutions, lambda entry: entry.dropFields("slot"))
    )
    new_names = F.filter(
        substitutions, lambda entry: entry["slot"] == SlotType.NAME.value
    )["now"]
    return (F.size(old_values) == F.size(value_pairs)) & (
        F.size(F.array_distinct(new_names)) == F.size(new_names)
    )


def _build_prefilter(known: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of item window keys, used to drop most non-matching windows before the join."""
    bit_indices = known.select(F.pmod("key", F.lit(_PREFILTER_BITS)).alias("bit"))
    bitmap_words = (
        bit_indices.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _item_windows(items: DataFrame, method: TemplateMatchConfig) -> DataFrame:
    """Return all token windows of the items. An item shorter than the window size yields one narrower window."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            for template in _build_templates(batch, method, list(_MaskingMode)):
                lengths = np.diff(template.tokens.offsets)
                for width in range(
                    min(method.shortest_item, method.window_tokens),
                    method.window_tokens + 1,
                ):
                    keys = template.keys(width)
                    width_mask = np.repeat(
                        np.minimum(lengths, method.window_tokens) == width, lengths
                    )[: len(keys)]
                    columns, text_indices = template.windows(keys, width_mask, width)
                    yield [*columns, lengths[text_indices]]

    return map_batches(items, generate_windows, f"{_WINDOW_SCHEMA}, item_tokens int")


def _document_windows(
    texts: DataFrame,
    method: TemplateMatchConfig,
    widths: Sequence[int],
    screen: Broadcast,
) -> DataFrame:
    """Return the document token windows that pass the bitmap prefilter ``screen``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            for template in _build_templates(
                batch, method, [_MaskingMode.VERBATIM, _MaskingMode.TEMPLATE]
            ):
                for width in widths:
                    keys = template.keys(width)
                    bit_indices = keys & (_PREFILTER_BITS - 1)
                    yield template.windows(
                        keys,
                        (screen.value.take(bit_indices >> 6) >> (bit_indices & 63)) & 1,
                        width,
                    )[0]

    return map_batches(texts, generate_windows, _WINDOW_SCHEMA)


@dataclass(frozen=True)
class _TemplateBatch:
    """The word and number tokens of a batch of texts, with each token's slot type."""

    ids: np.ndarray
    view: _MaskingMode
    tokens: Tokens
    slots: np.ndarray

    def keys(self, width: int) -> np.ndarray:
        placeholders = mix64(np.arange(len(SlotType)))
        return hash_windows(
            np.where(self.slots, placeholders.take(self.slots), self.tokens.hashes),
            width,
        )

    def windows(
        self, keys: np.ndarray, wanted: np.ndarray, width: int
    ) -> tuple[Columns, np.ndarray]:
        """Return columns and text indices for the ``wanted`` windows that lie within one text and aren't nearly all slots."""
        offsets = self.tokens.offsets
        starts = np.flatnonzero(wanted)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        positions = starts[:, None] + np.arange(width)
        unmasked_counts = (self.slots[positions] == SlotType.NONE).sum(axis=1)
        is_valid = (starts + width <= offsets[text_indices + 1]) & (
            unmasked_counts > width / 4
        )
        starts, text_indices, positions = (
            starts[is_valid],
            text_indices[is_valid],
            positions[is_valid].ravel(),
        )
        list_offsets = np.arange(len(starts) + 1) * width
        slots, fillers = (
            pa.ListArray.from_arrays(list_offsets, values[positions])
            for values in (self.slots, self.fillers)
        )
        masking_modes = np.full(len(starts), self.view.value)
        return [
            self.ids[text_indices],
            masking_modes,
            starts - offsets[text_indices],
            keys[starts],
            slots,
            fillers,
        ], text_indices

    @property
    def fillers(self) -> np.ndarray:
        return self.tokens.hashes.view(np.int64)


def _build_templates(
    rows: pa.RecordBatch,
    method: TemplateMatchConfig,
    masking_modes: Sequence[_MaskingMode],
) -> list[_TemplateBatch]:
    tokens = tokenize(rows["text"])
    tokens = tokens.only(tokens.kinds != TokenKind.SYMBOL)
    is_number = (tokens.kinds == TokenKind.NUMBER) | _in_vocabulary(
        tokens.hashes, method.number_words
    )
    after_number = np.setdiff1d(np.flatnonzero(is_number) + 1, tokens.offsets)

    quantity_slots = is_number.astype(np.int8) * SlotType.NUMBER.value
    quantity_slots[
        after_number[_in_vocabulary(tokens.hashes[after_number], method.unit_words)]
    ] = SlotType.UNIT
    is_name = (tokens.kinds == TokenKind.CAPITALISED) & (
        quantity_slots == SlotType.NONE
    )
    slots_by_mode = {
        _MaskingMode.VERBATIM: np.zeros_like(quantity_slots),
        _MaskingMode.TEMPLATE: quantity_slots
        + is_name.astype(np.int8) * SlotType.NAME.value,
        _MaskingMode.WITHOUT_NAMES: quantity_slots,
    }
    return [
        _TemplateBatch(rows["id"].to_numpy(), mode, tokens, slots_by_mode[mode])
        for mode in masking_modes
    ]


def _in_vocabulary(hashes: np.ndarray, words: str) -> np.ndarray:
    """Return a mask of the hashes in the vocabulary. A lookup table on the low 16 bits rejects most others early."""
    word_hashes, low_bits_table = _build_vocabulary(words)
    is_match = low_bits_table.take(hashes.astype(np.uint16))
    is_match[is_match] = np.isin(hashes[is_match], word_hashes)
    return is_match


@cache
def _build_vocabulary(words: str) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = tokenize(pa.array([words])).hashes
    return word_hashes, np.isin(np.arange(1 << 16), word_hashes.astype(np.uint16))
