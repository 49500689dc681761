"""Exact substring deduplication: remove long repeated byte spans using run-length compressed indexes.

The corpus is too large to index in one task, so it is partitioned by content. Each byte window has an anchor
(a minimizer: the smallest hash of its fixed-length substrings), and identical windows have the same anchor.
Windows whose anchor occurs only once cannot be duplicates. The rest are extracted as passages and shuffled
by a key derived from the anchor. Each task then uses a `RunLengthIndex` to find first occurrences by exact
byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import MIB
from lakeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_to_segment_ids,
    run_lengths,
    run_starts,
    mix64,
)
from lakeferry.llm.batches import (
    Columns,
    concat_text_bytes,
    map_batches,
    map_texts,
    encode_texts,
    slice_text_batches,
    rebatch_by_key,
)
from lakeferry.llm.rows import select_deduplicated_texts
from lakeferry.llm.run_length_index import RunLengthIndex
from lakeferry.scaling import (
    broadcast_if_small,
    materialize,
    broadcast_if_small_with_metrics,
    get_shuffle_partitions,
)

# A segment is a run of consecutive windows with the same anchor; their start offsets lie in [``start``, ``end``).
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("common", "?"),
    ]
)
_PASSAGE_SCHEMA = "key bigint, doc_id bigint, start int, text binary"

# Maximum windows per segment; a passage contains fewer than twice this many.
_SEGMENT_WINDOWS = 1024
# Bytes of input text per packed batch of segments, and per bucket of segments matched by one task.
_PACK_BYTES = 16 * MIB
_BUCKET_BYTES = 16 * MIB
# Bytes of text per index, small enough to sort within the CPU cache.
_INDEX_BYTES = MIB // 2


@dataclass(frozen=True)
class SpanDedupConfig:
    """Minimum repeated span length and skew thresholds for frequent anchors."""

    window_bytes: int = 100
    # Anchors with more segments than this are marked ``common``, and their passages are indexed separately.
    common_stretches: int = 256
    # Keys whose distinct passages exceed this total size are split using longer anchors.
    key_bytes: int = 2 * MIB

    def anchor_lengths(self) -> list[int]:
        """Return increasing anchor lengths. The last is the full window, which only identical passages share."""
        return sorted(
            {
                max(1, self.window_bytes // 3),
                max(1, self.window_bytes * 7 // 8),
                self.window_bytes,
            }
        )


def remove_repeated_spans(
    documents: DataFrame, method: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each document.

    Texts are encoded as UTF-8. A byte is removed if it lies in a window that also occurs earlier, either in
    a document with a smaller id or at a lower offset in the same document. Windows never cross documents,
    may overlap and are compared on the original input. Spans are maximal half-open ranges [``start``,
    ``end``). They may split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are not truncated. Among identical texts, the one with the
    smallest id keeps its bytes. Null and duplicate ids are handled by `deduplicate_by_id`, other columns are
    ignored, and empty input returns an empty result.
    """
    texts = select_deduplicated_texts(documents)
    candidates, _ = materialize(_candidate_ranges(texts, method))
    passages = map_texts(
        texts.join(candidates, "doc_id"),
        partial(_extract_passages, method),
        _PASSAGE_SCHEMA,
        MIB,
    )
    first_occurrences = _first_occurrences(
        _deduplicate_passages(passages, method), method
    )

    # First occurrences are a subset of the candidate ranges, so boundaries with an odd count delimit the repeats.
    bounds = candidates.selectExpr(
        "doc_id", "explode(concat(starts, ends)) AS bound"
    ).union(first_occurrences)
    repeat_bounds = (
        bounds.repartition("doc_id")
        .groupBy("doc_id", "bound")
        .count()
        .where("count % 2 = 1")
    )
    repeat_bounds = repeat_bounds.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bound")).alias("edges")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_texts(
        texts.join(broadcast_if_small(repeat_bounds), "doc_id", "left"),
        partial(_remove_repeated_bytes, method),
        schema,
        MIB,
    )


def _candidate_ranges(texts: DataFrame, method: SpanDedupConfig) -> DataFrame:
    """Return each document's ranges of potentially repeated windows, with the index key for each range.

    The corpus yields one segment every few dozen bytes, so segments are packed into binary blobs for the shuffle.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession), total_bytes // _BUCKET_BYTES
    )
    packed = map_texts(
        texts,
        partial(_bucket_segments, method, buckets),
        "bucket bigint, pack binary",
        _PACK_BYTES,
    )

    def match_segments(bucket: pa.Table) -> pa.Table:
        return _find_shared_segments(
            np.frombuffer(b"".join(bucket["pack"].to_pylist()), _SEGMENT_DTYPE), method
        )

    shared_segments = packed.groupBy("bucket").applyInArrow(
        match_segments, "doc_id bigint, start int, end int, key bigint"
    )
    sorted_segments = shared_segments.repartition("doc_id").sortWithinPartitions(
        "doc_id", "start"
    )
    return map_batches(
        sorted_segments,
        _merge_ranges,
        "doc_id bigint, starts array<int>, ends array<int>, keys array<bigint>",
    )


def _extract_segments(
    texts: Sequence[bytes], window_bytes: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments of ``texts`` and the index of each segment's source text.

    A segment whose anchor recurs within it may contain an internal repeat, so it is marked as common.
    """
    data, offsets = concat_text_bytes(texts)
    hashes = _string_hashes(np.pad(data, (0, window_bytes - 1)), anchor_length)
    anchors = _sliding_minimum(hashes, window_bytes - anchor_length + 1)
    window_ends = np.maximum(offsets[1:] - window_bytes, offsets[:-1])

    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[window_ends] = True
    for start, end in zip(offsets.tolist(), window_ends.tolist()):
        is_start[start:end:_SEGMENT_WINDOWS] = True
    starts = np.flatnonzero(is_start)
    text_indices = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["anchor"] = mix64(anchors[starts]).view(np.int64)
    segments["start"] = starts - offsets[text_indices]
    segments["end"] = segments["start"] + run_lengths(starts, len(data))
    recurring_positions = np.flatnonzero(
        (hashes[window_bytes - anchor_length :] == anchors) & ~is_start
    )
    segments["common"][np.searchsorted(starts, recurring_positions) - 1] = True
    within_text = starts < window_ends[text_indices]
    return segments[within_text], text_indices[within_text]


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset by repeatedly combining hashes of half-length substrings."""
    hashed_length = min(8, 1 << (length.bit_length() - 1))
    hashes = (
        np.ndarray(
            len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=(1,)
        )
        * GOLDEN_RATIO_64
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN_RATIO_64
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _bucket_segments(
    method: SpanDedupConfig, buckets: int, rows: pa.RecordBatch
) -> Columns:
    """Hash-partition segments into buckets by anchor.

    If an anchor is already common in this batch, one segment carries that flag to the anchor's bucket and
    the rest are salted by document id. This prevents skew from passages shared by much of the corpus.
    """
    segment_arrays = []
    for batch in slice_text_batches([rows]):
        segments, text_indices = _extract_segments(
            encode_texts(batch["text"]), method.window_bytes, method.anchor_lengths()[0]
        )
        segments["doc_id"] = batch["doc_id"].to_numpy()[text_indices]
        segment_arrays.append(segments)
    segments, anchor_starts, _ = _group_by_anchor(
        np.concatenate(segment_arrays), method
    )
    is_salted = segments["common"].copy()
    is_salted[anchor_starts] = False
    bucket_ids = (
        mix64(segments["anchor"] + is_salted * (segments["doc_id"] + 1)) % buckets
    )
    order = np.argsort(bucket_ids)
    segments, bucket_starts = segments.take(order), run_starts(bucket_ids[order])
    packed = [
        segments[start:end].tobytes()
        for start, end in pairwise([*bucket_starts.tolist(), len(order)])
    ]
    return [bucket_ids[order[bucket_starts]].view(np.int64), packed]


def _group_by_anchor(
    segments: np.ndarray, method: SpanDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort segments by anchor, flag the common ones, and return them with each anchor's start index and count."""
    segments = segments.take(np.argsort(segments["anchor"]))
    anchor_starts = run_starts(segments["anchor"])
    counts = run_lengths(anchor_starts, len(segments))
    is_common = np.logical_or.reduceat(segments["common"], anchor_starts) | (
        counts > method.common_stretches
    )
    segments["common"] = np.repeat(is_common, counts)
    return segments, anchor_starts, counts


def _find_shared_segments(segments: np.ndarray, method: SpanDedupConfig) -> pa.Table:
    """Return segments whose anchor occurs more than once, with a partition key determined only by the anchor.

    The key is derived from the anchor's first location, so adjacent segments of a duplicated text share a key
    and are shuffled as one passage. Common anchors use the anchor itself as the key, which bounds the data
    assigned to any one location.
    """
    segments, anchor_starts, counts = _group_by_anchor(segments, method)
    doc_ids = segments["doc_id"]
    starts = segments["start"]
    first_doc = np.repeat(np.minimum.reduceat(doc_ids, anchor_starts), counts)
    first_start = np.minimum.reduceat(
        np.where(doc_ids == first_doc, starts, np.iinfo(np.int32).max), anchor_starts
    )
    location_keys = mix64(first_doc).view(np.int64) + np.repeat(
        first_start // _SEGMENT_WINDOWS, counts
    )
    keys = np.where(segments["common"], segments["anchor"], location_keys)
    is_shared = segments["common"] | np.repeat(counts > 1, counts)
    columns = {"doc_id": doc_ids, "start": starts, "end": segments["end"], "key": keys}
    return pa.table({name: values[is_shared] for name, values in columns.items()})


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge sorted, contiguous segments with the same key, and group each batch's ranges by document."""
    for batch in batches:
        doc_ids, starts, ends, keys = (column.to_numpy() for column in batch.columns)
        island_ids = np.cumsum(starts != np.roll(ends, 1))
        runs = run_starts(doc_ids, keys, island_ids)
        offset_in_run = starts - np.repeat(starts[runs], run_lengths(runs, len(starts)))
        first_rows = run_starts(
            doc_ids, keys, island_ids, offset_in_run // _SEGMENT_WINDOWS
        )
        last_rows = first_rows + run_lengths(first_rows, len(starts)) - 1
        doc_starts = run_starts(doc_ids[first_rows])
        offsets = np.append(doc_starts, len(first_rows))
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (starts[first_rows], ends[last_rows], keys[first_rows])
        ]
        yield [doc_ids[first_rows[doc_starts]], *list_columns]


def _extract_passages(method: SpanDedupConfig, rows: pa.RecordBatch) -> Columns:
    text_indices = rows["starts"].value_parent_indices().to_numpy()
    starts, ends, keys = (
        rows[name].flatten().to_numpy() for name in ("starts", "ends", "keys")
    )
    passages = _passage_bytes(
        encode_texts(rows["text"]), text_indices, starts, ends, method
    )
    return [keys, rows["doc_id"].take(text_indices), starts, passages]


def _split_passages(
    method: SpanDedupConfig, anchor_length: int, rows: pa.RecordBatch
) -> Columns:
    texts = encode_texts(rows["text"])
    segments, text_indices = _extract_segments(
        texts, method.window_bytes, anchor_length
    )
    passages = _passage_bytes(
        texts, text_indices, segments["start"], segments["end"], method
    )
    starts = rows["start"].to_numpy()[text_indices] + segments["start"]
    return [
        segments["anchor"].copy(),
        rows["doc_id"].take(text_indices),
        starts,
        passages,
    ]


def _passage_bytes(
    texts: Sequence[bytes],
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    method: SpanDedupConfig,
) -> list[bytes]:
    bounds = zip(
        text_indices.tolist(),
        starts.tolist(),
        (ends + method.window_bytes - 1).tolist(),
    )
    return [texts[text_index][start:end] for text_index, start, end in bounds]


def _deduplicate_passages(passages: DataFrame, method: SpanDedupConfig) -> DataFrame:
    """Keep the earliest copy of each passage and split keys that are too large for one task.

    Later copies cannot contain a first occurrence, so they are dropped before the shuffle where possible.
    """
    unskewed_dfs = []
    for anchor_length in [*method.anchor_lengths()[1:], None]:
        earliest = passages.groupBy("key", "text").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        passages, _ = materialize(earliest.select("key", "place.*", "text"))
        if anchor_length is None:
            break
        key_sizes = passages.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"))
        skewed_keys, metrics = broadcast_if_small_with_metrics(
            key_sizes.where(F.col("bytes") > method.key_bytes).select("key")
        )
        if not metrics["rows"]:
            break
        unskewed_dfs.append(passages.join(skewed_keys, "key", "left_anti"))
        split_batch = partial(_split_passages, method, anchor_length)
        passages = map_texts(
            passages.join(skewed_keys, "key", "left_semi"), split_batch, _PASSAGE_SCHEMA
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, passages)


def _first_occurrences(passages: DataFrame, method: SpanDedupConfig) -> DataFrame:
    """Return the start and end offsets of each document's ranges of first-occurrence windows, one ``bound`` per row."""

    def find_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in rebatch_by_key(batches, "key", _INDEX_BYTES):
            group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            index = RunLengthIndex(encode_texts(group["text"]))
            text_indices = offsets_to_segment_ids(index.offsets)
            is_window = (
                np.arange(len(text_indices))
                < index.offsets[1:][text_indices] - method.window_bytes
            )
            bounds = np.flatnonzero(
                np.diff(is_window & ~index.repeats(method.window_bytes), prepend=False)
            )
            offset_shifts = (group["start"].to_numpy() - index.offsets[:-1])[
                text_indices[bounds]
            ]
            yield [
                group["doc_id"].to_numpy()[text_indices[bounds]],
                offset_shifts + bounds,
            ]

    return map_batches(
        passages.repartition("key").sortWithinPartitions("key"),
        find_bounds,
        "doc_id bigint, bound int",
    )


def _remove_repeated_bytes(method: SpanDedupConfig, rows: pa.RecordBatch) -> Columns:
    """Remove the bytes covered by repeated windows."""
    texts = encode_texts(rows["text"])
    all_spans = []
    cleaned_texts = []
    for text, repeat_bounds in zip(texts, rows["edges"].to_pylist()):
        span_bounds = []
        for start, end in zip((repeat_bounds or [])[::2], (repeat_bounds or [])[1::2]):
            if span_bounds and start <= span_bounds[-1]:
                span_bounds[-1] = end + method.window_bytes - 1
            else:
                span_bounds += [start, end + method.window_bytes - 1]
        all_spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
        cleaned_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *span_bounds[1::2]], [*span_bounds[::2], len(text)]
                )
            )
        )
    return [rows["doc_id"], list(map(len, texts)), all_spans, cleaned_texts]
