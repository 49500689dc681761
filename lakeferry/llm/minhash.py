"""Near-duplicate document detection using bottom-k MinHash sketches and exact Jaccard verification.

A document's sketch is the k smallest hashes of its word shingles under a single hash function. An
inverted index maps each sketch value to a posting list, and only documents that share a posting list are
candidates. Candidates are grouped into bounded-size blocks, filtered by a union-sketch similarity estimate
and verified on their full shingle sets. Tasks emit only edges that merge two components, which avoids
generating every pair in a duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div
from lakeferry.llm.arrays import hash_runs, hash_windows, run_starts, sorted_distinct
from lakeferry.llm.batches import (
    Columns,
    concat_text_bytes,
    map_batches,
    map_texts,
    encode_texts,
    slice_text_batches,
    transposed,
)
from lakeferry.llm.rows import select_deduplicated_texts
from lakeferry.operators.components import connected_components
from lakeferry.scaling import broadcast_if_small, materialize, prepare_for_skew_join

_SKETCH_SENTINEL = np.iinfo(np.int64).max
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    # False negative probability for a pair exactly at the similarity threshold; it drops sharply above that.
    miss_chance: float = 1e-6
    # Approximate number of documents and shingles that a task holds in memory at once.
    block_documents: int = 512
    block_shingles: int = 1 << 20

    def least_agreement(self) -> int:
        """Return the minimum matches required in a full union sketch, given the allowed ``miss_chance``."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        return max(1, sum(tail <= self.miss_chance for tail in accumulate(pmf)))


def find_near_duplicate_groups(
    documents: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles, or by its whole word sequence if that is shorter than one shingle. Two documents are
    connected if their Jaccard similarity is at least ``min_percent``. The component id is the smallest id
    in the connected component, and only that document is kept.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input
    returns an empty result.
    """
    texts = select_deduplicated_texts(documents)
    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    sketches, _ = materialize(
        map_texts(texts, partial(_compute_sketches, method), schema)
    )
    duplicates = broadcast_if_small(_find_duplicate_shingle_sets(sketches))
    candidates = _find_candidates(
        sketches.join(duplicates, "doc_id", "left_anti"), method
    )
    components = _components(_assign_blocks(candidates, method), texts, method)
    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("original", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles."""
    data, offsets = concat_text_bytes([text.lower() for text in encode_texts(texts)])
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts = run_starts(is_whitespace)
    is_word = ~is_whitespace[starts]
    word_hashes = hash_runs(data, starts)[is_word]
    shingles = hash_windows(word_hashes, width)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else hash_windows(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(np.searchsorted(starts[is_word], offsets).tolist())
    ]


def _compute_sketches(method: MinHashConfig, rows: pa.RecordBatch) -> Columns:
    hash_sets = shingle_sets(rows["text"], method.shingle_words)
    sketches = [hashes[: method.sketch_size] for hashes in hash_sets]
    return [
        rows["doc_id"],
        list(map(len, hash_sets)),
        list(map(xxhash.xxh3_128_digest, hash_sets)),
        sketches,
    ]


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest id with the same shingle set. Only originals are searched."""
    digests = sketches.where("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = digests.join(
        prepare_for_skew_join(groups.where("copies > 1")), "digest"
    )
    return duplicates.where("doc_id <> original").select("doc_id", "original")


def _find_candidates(sketches: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return candidate documents with the posting ``lists`` to search and an ``anchor`` to use as a blocking key.

    This is prefix filtering: a match must share at least n of a document's sketch values, so any n - 1 can
    be skipped. Skipping the most frequent values keeps boilerplate from generating candidates.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("head")
    )
    shared = postings.join(
        prepare_for_skew_join(list_stats.where("length > 1")), "value"
    ).groupBy("doc_id", "n_shingles")
    rarest_first = shared.agg(
        F.sort_array(F.collect_list(F.struct("length", "value", "head"))).alias(
            "shared"
        )
    )

    min_overlap = F.least(
        ceil_div(F.col("n_shingles") * method.min_percent, 100),
        F.lit(method.least_agreement()),
    )
    prefix = F.slice("shared", 1, F.size("shared") - min_overlap.cast("int") + 1)
    return rarest_first.where(F.size("shared") >= min_overlap).select(
        "doc_id",
        "n_shingles",
        prefix["value"].alias("lists"),
        F.array_min(prefix["head"]).alias("anchor"),
    )


def _assign_blocks(candidates: DataFrame, method: MinHashConfig) -> DataFrame:
    """Assign documents with the same anchor to the same ``block``.

    Large groups are salted across several blocks. Each of their documents also probes one of those blocks,
    its ``bridge``, which reconnects the blocks at linear cost.
    """
    candidates, _ = materialize(candidates)
    load = F.greatest(
        F.col("n_shingles") / method.block_shingles, F.lit(1 / method.block_documents)
    )
    block_counts = (
        candidates.groupBy("anchor")
        .agg(F.ceil(F.sum(load)).alias("parts"))
        .where("parts > 1")
    )

    def hash_to_block(salt: int) -> Column:
        return F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col("parts"))
        )

    with_counts = candidates.join(broadcast_if_small(block_counts), "anchor", "left")
    return with_counts.select(
        "doc_id",
        "lists",
        hash_to_block(0).alias("block"),
        hash_to_block(1).alias("bridge"),
    )


def _components(
    assignments: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Compute connected components within blocks, then merge them across blocks that share a posting list."""
    block_docs, _ = materialize(
        texts.join(broadcast_if_small(assignments.drop("lists")), "doc_id")
    )
    singletons = block_docs.withColumn("component", F.col("doc_id"))
    bridge_probes = singletons.where("bridge <> block").withColumn(
        "block", F.col("bridge")
    )
    components = connected_components(
        _find_verified_edges(singletons, bridge_probes, method, among_residents=True)
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return joined.withColumn("component", F.coalesce("component", "doc_id"))

    pending_probes, metrics = materialize(
        _find_pending_probes(with_component(assignments))
    )
    if not metrics["rows"]:
        return components
    build_docs = with_component(block_docs).join(pending_probes, "block", "left_semi")
    probe_docs = block_docs.select("doc_id", "text").join(pending_probes, "doc_id")
    cross_block_edges = _find_verified_edges(
        build_docs, probe_docs, method, among_residents=False
    )
    return connected_components(cross_block_edges.union(components))


def _find_pending_probes(assignments: DataFrame) -> DataFrame:
    """Return the (document, ``block``) pairs that still need to be compared.

    Any missing edge has an endpoint outside the largest component of its posting list, so only those
    documents need to probe other blocks.
    """
    postings = assignments.select(
        "doc_id", "component", "block", F.explode("lists").alias("value")
    )
    component_stats = postings.groupBy("value", "component").agg(
        F.count("*").alias("members"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    list_stats = component_stats.groupBy("value").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    postings = postings.join(
        broadcast_if_small(list_stats.where("unsettled").drop("unsettled")), "value"
    )
    target_blocks = prepare_for_skew_join(
        postings.selectExpr("value", "block AS host").distinct()
    )
    probes = (
        postings.where("component <> largest")
        .join(target_blocks, "value")
        .where("host <> block")
    )
    return probes.selectExpr("doc_id", "component", "host AS block").distinct()


def _find_verified_edges(
    build_docs: DataFrame,
    probe_docs: DataFrame,
    method: MinHashConfig,
    among_residents: bool,
) -> DataFrame:
    """Return edges between the components of each block's build and probe documents, verified on full shingle sets.

    Build documents are held in memory. If ``among_residents`` is true, they are also compared with each other.
    """
    columns = ["block", "component", "text"]
    rows = build_docs.select(*columns, F.lit(False).alias("visiting")).union(
        probe_docs.select(*columns, F.lit(True))
    )

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            fields = [
                batch[name].to_pylist() for name in ("block", "visiting", "component")
            ]
            yield from zip(*fields, shingle_sets(batch["text"], method.shingle_words))

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, members in groupby(iter_documents(batches), itemgetter(0)):
            block = _Block(method, min_matches)
            for _, is_probe, component, shingles in members:
                merged = (
                    block.join(component, shingles)
                    if is_probe or among_residents
                    else [component]
                )
                yield from ((other, merged[0]) for other in merged[1:])
                if not is_probe:
                    block.add(merged[0], shingles)

    min_matches = method.least_agreement()
    sorted_rows = rows.repartition("block").sortWithinPartitions(
        "block", "visiting", "component"
    )
    return map_batches(
        sorted_rows,
        lambda batches: map(transposed, batched(iter_edges(batches), _EDGES_PER_BATCH)),
        "left bigint, right bigint",
    )


class _Block:
    """In-memory build side of a block, against which streamed probe documents are compared."""

    def __init__(self, method: MinHashConfig, min_matches: int):
        self._method = method
        self._least_agreement = min_matches
        self._sets: list[np.ndarray] = []
        self._sizes = np.empty(0, np.int64)
        self._components = np.empty(0, np.int64)
        self._sketches = np.empty((0, method.sketch_size), np.int64)

    def add(self, component: int, shingles: np.ndarray) -> None:
        sketch = np.full(self._method.sketch_size, _SKETCH_SENTINEL)
        sketch[: len(shingles)] = shingles[: len(sketch)]
        self._sets.append(shingles)
        self._sizes = np.append(self._sizes, len(shingles))
        self._components = np.append(self._components, component)
        self._sketches = np.vstack([self._sketches, sketch])

    def join(self, component: int, shingles: np.ndarray) -> list[int]:
        """Merge a document's component with every component it matches and return their sorted ids.

        One edge per component is enough, so the most likely candidates are verified first.
        """
        merged, batch_size = {component}, 2
        candidates = self._candidates(
            np.flatnonzero(self._components != component), shingles
        )
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            merged.update(
                self._components[batch[self._similar(batch, shingles)]].tolist()
            )
            candidates = candidates[
                ~np.isin(self._components[candidates], list(merged))
            ]
            batch_size *= 8
        self._components[np.isin(self._components, list(merged))] = min(merged)
        return sorted(merged)

    def _candidates(self, indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return the document indices that pass the union-sketch filter, best match first.

        The k smallest values across two sketches are a random sample of the union of both sets. The
        fraction present in both sketches estimates the Jaccard similarity.
        """
        size = self._method.sketch_size
        sketch = shingles[:size]
        other_sketches = self._sketches[indices]
        positions = np.searchsorted(sketch, other_sketches)
        in_both = sketch.take(positions, mode="clip") == other_sketches
        rank_in_union = (
            np.arange(size) + positions - (np.cumsum(in_both, axis=1) - in_both)
        )
        match_counts = (in_both & (rank_in_union < size)).sum(axis=1)
        min_overlap = -(
            -np.maximum(self._sizes[indices], len(shingles))
            * self._method.min_percent
            // 100
        )
        passed = np.flatnonzero(
            match_counts >= np.minimum(min_overlap, self._least_agreement)
        )
        return indices[passed[np.argsort(-match_counts[passed])]]

    def _similar(self, indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[indices]
        hashes = np.concatenate([self._sets[index] for index in indices])
        in_both = (
            shingles.take(np.searchsorted(shingles, hashes), mode="clip") == hashes
        )
        overlap = np.add.reduceat(in_both, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * overlap >= self._method.min_percent * (
            sizes + len(shingles) - overlap
        )
