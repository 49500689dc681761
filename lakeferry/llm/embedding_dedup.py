"""Near-duplicate embedding detection using a subspace pigeonhole join with no false negatives.

Unit vectors with a cosine similarity of at least c have a squared distance of at most 2 - 2c. After rotating
them and splitting their dimensions into blocks, at least one block has a squared distance within its share
of that threshold. Each block is therefore range-joined independently on a grid with bounded cell sizes, and
candidates are verified against the original vectors. A pair is counted only in the first matching block.

The range joins shuffle compact codes. Full vectors are shuffled only to cells where they have a candidate,
and candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, groupby, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div, finite_or_null
from lakeferry.llm.arrays import run_lengths, run_starts, mix64
from lakeferry.llm.batches import Columns, map_batches
from lakeferry.llm.rows import deduplicate_by_id
from lakeferry.llm.vector_codes import BlockCode, within_squared_distance
from lakeferry.operators.components import connected_components, label_local_components
from lakeferry.scaling import (
    join_lookup,
    broadcast_if_small,
    materialize,
    prepare_for_skew_join,
)

# Coordinates are rounded to multiples of this step so products and sums are exact and consistent across tasks.
_QUANTIZATION_STEP = 2.0**-24
_PROBE_BATCH_SIZE = 128
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, block int, visiting boolean, node bigint"


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for embedding deduplication."""

    min_cosine: float = 0.98
    block_dimensions: int = 8
    # Target number of vectors per grid cell. A task holds up to twice as many in memory.
    cell_vectors: int = 2048
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, method: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Rows are linked if they share a ``label`` and their ``embedding`` values have the same length and a
    double-precision cosine similarity of at least ``min_cosine``. Each connected component is identified
    by its smallest id, and only that row is marked as kept.

    Rows with a null label, or a vector that is null, empty, zero or contains a null or non-finite value, have
    no links. Exact duplicates, detected by a 128-bit hash, are linked and searched only once. Null and duplicate
    ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input gives an empty result.
    """
    rows = deduplicate_by_id(
        embeddings_df.select(F.col("vec_id").cast("bigint"), "label", "embedding"),
        "vec_id",
    )
    valid_df = rows.where(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: finite_or_null(value).isNotNull())
        & F.exists("embedding", lambda value: value != 0)
    )
    exact_duplicates_df = broadcast_if_small(_find_exact_duplicates(valid_df))

    def with_node(df: DataFrame) -> DataFrame:
        defaults = {
            "node": F.coalesce("node", "vec_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
        return df.join(exact_duplicates_df, "vec_id", "left").withColumns(defaults)

    points_df, _ = materialize(
        with_node(valid_df).where("node = vec_id").drop("vec_id")
    )
    assignments_df = map_batches(
        _partition_by_tile(_assign_tiles(points_df, method)),
        partial(_filter_candidate_assignments, method),
        _TILE_ASSIGNMENT_SCHEMA,
    )
    tiles_df = _partition_by_tile(
        join_lookup(points_df.drop("label"), assignments_df, "node")
    )
    edges_df, _ = materialize(
        map_batches(
            tiles_df,
            partial(_join_tiles, method),
            "left bigint, right bigint, links bigint",
        )
    )
    degrees_df = edges_df.groupBy(F.col("left").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = degrees_df.join(connected_components(edges_df), "node", "left")
    return (
        with_node(rows.select("vec_id"))
        .join(prepare_for_skew_join(components_df), "node", "left")
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _find_exact_duplicates(valid_df: DataFrame) -> DataFrame:
    """Map each ``vec_id`` with a duplicated label and vector to its group's smallest id (``node``) and size (``copies``)."""
    hash_columns = [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    ]
    hashes_df = valid_df.select("vec_id", *hash_columns)
    groups_df = hashes_df.groupBy("high", "low").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    return hashes_df.join(
        prepare_for_skew_join(groups_df.where("copies > 1")), ["high", "low"]
    ).drop("high", "low")


def _partition_by_tile(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.repartition("tile").sortWithinPartitions("tile", "visiting")


def _assign_tiles(points_df: DataFrame, method: EmbeddingDedupConfig) -> DataFrame:
    """Emit each point's ``code`` for every ``tile`` where it is on the build side or probe side (``visiting``).

    A tile is a cell of a block's grid, or a sub-partition of an oversized cell. For any two potentially
    close points in different tiles, exactly one probes the other's tile.
    """
    points_df = points_df.withColumn("dimensions", F.size("embedding"))
    points_with_stats_df = points_df.join(
        broadcast_if_small(_summarize_vector_spaces(points_df)), ["label", "dimensions"]
    ).drop("label")
    schema = "cell bigint, block int, outside boolean, node bigint, dimensions int, code binary"
    # Cell assignment is deterministic, and computing it twice is cheaper than persisting it.
    cells_df = map_batches(
        points_with_stats_df.sortWithinPartitions("space"),
        partial(_assign_grid_cells, method),
        schema,
    )

    cell_sizes_df = cells_df.where("NOT outside").groupBy("cell").count()
    tile_counts_df = cell_sizes_df.select(
        "cell", ceil_div(F.col("count"), 2 * method.cell_vectors).alias("parts")
    )
    return (
        cells_df.join(broadcast_if_small(tile_counts_df), "cell")
        .withColumn("home", F.expr("if(outside, parts, pmod(xxhash64(node), parts))"))
        .withColumn("part", F.expr("explode(sequence(0L, least(home, parts - 1)))"))
        .selectExpr(
            "xxhash64(cell, part) AS tile",
            "block",
            "part <> home AS visiting",
            "node",
            "dimensions",
            "code",
        )
    )


def _summarize_vector_spaces(points_df: DataFrame) -> DataFrame:
    """Compute an id (``space``), count (``points``) and mean unit vector (``centre``) per label and vector length."""
    scaled_df = points_df.withColumn(
        "scale", F.expr("double(array_max(transform(embedding, x -> abs(x))))")
    )
    scaled_df = scaled_df.withColumn(
        "norm",
        F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + pow(x / scale, 2)))"),
    )
    coordinates_df = scaled_df.select(
        "label", "dimensions", "node", "scale", "norm", F.posexplode("embedding")
    )
    means_df = coordinates_df.groupBy("label", "dimensions", "pos").agg(
        F.min("node").alias("space"),
        F.count("*").alias("points"),
        F.expr("avg(col / scale / norm) AS mean"),
    )
    return means_df.groupBy("label", "dimensions", "space", "points").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre")
    )


def _assign_grid_cells(
    method: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each block, assign every point to its own ``cell`` and to any lower-numbered cells within range."""
    for rows in _split_batches_by_key(batches, "space"):
        rotated = _rotate(_unit_vectors(rows), method.seed)
        dimensions = rotated.shape[1]
        centroid = _rotate(rows["centre"][0].values.to_numpy(), method.seed)
        centred = rotated - centroid
        stddev = math.sqrt(max(1 - math.fsum(centroid**2), 0) / dimensions)
        grid_depth = max(
            0, round(math.log2(rows["points"][0].as_py() / method.cell_vectors))
        )
        for block_idx, (block, max_sq_distance) in enumerate(
            _split_dimensions(dimensions, method)
        ):
            point_idx, cells, is_outside = _cells_in_range(
                centred[:, block], stddev, grid_depth, max_sq_distance
            )
            grid_offset = mix64(mix64(rows["space"].to_numpy()[:1]) + block_idx).view(
                np.int64
            )
            nodes = rows["node"].take(point_idx)
            codes = BlockCode(dimensions, block).encode(centred).take(point_idx)
            yield [
                grid_offset + cells,
                np.full(len(cells), block_idx),
                is_outside,
                nodes,
                np.full(len(cells), dimensions),
                codes,
            ]


def _cells_in_range(
    points: np.ndarray, stddev: float, grid_depth: int, max_sq_distance: float
) -> tuple[np.ndarray, ...]:
    """Pair each point with its own cell and lower-numbered cells in range, flagging the cells it lies outside.

    Axes are binned at normal quantiles because rotated coordinates are approximately normally distributed.
    """
    num_points, num_axes = points.shape
    point_idx = np.arange(num_points)
    cells = np.zeros(num_points, np.int64)
    own_cells = np.zeros(num_points, np.int64)
    remaining_sq_distance = np.full(num_points, max_sq_distance)
    for axis in range(min(num_axes, grid_depth)):
        num_bins = 1 << (grid_depth + num_axes - 1 - axis) // num_axes
        splits = max(stddev, math.sqrt(max_sq_distance)) * np.array(
            [NormalDist().inv_cdf(i / num_bins) for i in range(1, num_bins)]
        )
        bin_edges = np.r_[-np.inf, splits, np.inf]
        values = points[point_idx, axis]
        radius = np.sqrt(remaining_sq_distance)
        first_bin = splits.searchsorted(values - radius)
        num_bins_in_range = (
            splits.searchsorted(values + radius, side="right") - first_bin + 1
        )
        source_idx = np.repeat(np.arange(len(point_idx)), num_bins_in_range)
        bin_idx = (
            np.arange(len(source_idx))
            + (first_bin + num_bins_in_range - np.cumsum(num_bins_in_range))[source_idx]
        )
        bin_distances = np.maximum(
            np.maximum(
                bin_edges[bin_idx] - values[source_idx],
                values[source_idx] - bin_edges[bin_idx + 1],
            ),
            0,
        )
        point_idx = point_idx[source_idx]
        cells = cells[source_idx] * num_bins + bin_idx
        remaining_sq_distance = np.maximum(
            remaining_sq_distance[source_idx] - bin_distances**2, 0
        )
        own_cells = own_cells * num_bins + splits.searchsorted(points[:, axis])
    keep_mask = cells <= own_cells[point_idx]
    return (
        point_idx[keep_mask],
        cells[keep_mask],
        (cells < own_cells[point_idx])[keep_mask],
    )


def _split_build_and_probe_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Yield each tile's buffered build rows and streamed probe batches, skipping tiles with no build rows."""
    for _, tile_batches in groupby(
        _split_batches_by_key(batches, "tile", "visiting"), lambda rows: rows["tile"][0]
    ):
        sides = groupby(tile_batches, lambda rows: rows["visiting"][0].as_py())
        is_probe_only, build_batches = next(sides)
        if not is_probe_only:
            yield pa.concat_batches(list(build_batches)), (
                rows for _, probe_batches in sides for rows in probe_batches
            )


def _filter_candidate_assignments(
    method: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Range-join the codes in each tile and keep the build and probe rows that have a candidate match."""
    for build_rows, probe_batches in _split_build_and_probe_rows(batches):
        dimensions = build_rows["dimensions"][0].as_py()
        blocks = _split_dimensions(dimensions, method)
        block, max_sq_distance = blocks[build_rows["block"][0].as_py()]
        codec = BlockCode(dimensions, block)
        thresholds = (max_sq_distance, sum(threshold for _, threshold in blocks))
        decoded_build = codec.decode(build_rows["code"])
        has_candidate = np.zeros(build_rows.num_rows, bool)
        for offset, probe_rows in _slice_probe_batches(build_rows):
            probe_idx, build_idx = codec.possible_pairs(
                codec.decode(probe_rows["code"]), decoded_build, *thresholds
            )
            has_candidate[build_idx[build_idx != offset + probe_idx]] = True
        for _, probe_rows in chain.from_iterable(
            map(_slice_probe_batches, probe_batches)
        ):
            probe_idx, build_idx = codec.possible_pairs(
                codec.decode(probe_rows["code"]), decoded_build, *thresholds
            )
            has_candidate[build_idx] = True
            yield probe_rows.drop_columns(["dimensions", "code"]).take(
                probe_idx[run_starts(probe_idx)]
            ).columns
        yield build_rows.drop_columns(["dimensions", "code"]).filter(
            has_candidate
        ).columns


def _join_tiles(
    method: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run the similarity join in each tile, yielding (node, connected node, partial link count) rows."""
    for build_rows, probe_batches in _split_build_and_probe_rows(batches):
        tile = _Tile(build_rows, method)
        yield from tile.link(build_rows, among_residents=True)
        for rows in probe_batches:
            yield from tile.link(rows, among_residents=False)
        yield tile.resident_links()


def _slice_probe_batches(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Return (row offset, slice) pairs, with slices small enough to compare against a whole tile."""
    return (
        (offset, rows.slice(offset, _PROBE_BATCH_SIZE))
        for offset in range(0, rows.num_rows, _PROBE_BATCH_SIZE)
    )


class _Tile:
    """A tile's build-side (resident) points, with their accumulated link counts and component roots."""

    def __init__(self, rows: pa.RecordBatch, method: EmbeddingDedupConfig):
        self._method = method
        self._nodes = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._units = _unit_vectors(rows)
        self._rotated = _rotate(self._units, method.seed)
        *self._earlier_blocks, self._block = _split_dimensions(
            self._units.shape[1], method
        )[: rows["block"][0].as_py() + 1]
        self._links = np.zeros(rows.num_rows, np.int64)
        self._roots = np.arange(rows.num_rows)

    def link(self, rows: pa.RecordBatch, among_residents: bool) -> Iterator[Columns]:
        for offset, probe_rows in _slice_probe_batches(rows):
            probe_idx, build_idx = self._verified_pairs(
                probe_rows, offset + probe_rows.num_rows if among_residents else None
            )
            if among_residents:
                probe_idx, build_idx = (
                    probe_idx[build_idx < offset + probe_idx],
                    build_idx[build_idx < offset + probe_idx],
                )
            starts = run_starts(probe_idx)
            np.add.at(
                self._links, build_idx, probe_rows["copies"].to_numpy()[probe_idx]
            )
            edges = self._roots[
                np.stack(
                    [
                        build_idx,
                        np.repeat(
                            build_idx[starts], run_lengths(starts, len(probe_idx))
                        ),
                    ]
                )
            ]
            self._roots = label_local_components(
                len(self._roots), edges[:, edges[0] != edges[1]]
            )[self._roots]
            root_nodes = self._nodes[self._roots[build_idx[starts]]]
            yield [
                probe_rows["node"].take(probe_idx[starts]),
                root_nodes,
                np.add.reduceat(self._copies[build_idx], starts),
            ]

    def resident_links(self) -> Columns:
        linked_idx = np.flatnonzero(self._links)
        return [
            self._nodes[linked_idx],
            self._nodes[self._roots[linked_idx]],
            self._links[linked_idx],
        ]

    def _verified_pairs(
        self, probe_rows: pa.RecordBatch, build_limit: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching pairs that are in range in this tile's block but no earlier one, ordered by probe index."""
        unit_vectors = _unit_vectors(probe_rows)
        rotated = _rotate(unit_vectors, self._method.seed)
        is_candidate = _in_range(rotated, self._rotated[:build_limit], *self._block)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_match = is_candidate[np.ix_(rows, columns)] & (
            unit_vectors[rows] @ self._units[columns].T >= self._method.min_cosine
        )
        for block in self._earlier_blocks:
            is_match &= ~_in_range(rotated[rows], self._rotated[columns], *block)
        probe_idx, build_idx = np.nonzero(is_match)
        return rows[probe_idx], columns[build_idx]


def _in_range(
    left: np.ndarray, right: np.ndarray, block: slice, max_sq_distance: float
) -> np.ndarray:
    return within_squared_distance(left[:, block], right[:, block], max_sq_distance)


def _split_dimensions(
    dimensions: int, method: EmbeddingDedupConfig
) -> list[tuple[slice, float]]:
    """Return each block's coordinate slice and squared-distance threshold, allowing for quantization error."""
    max_distance = (
        math.sqrt(2 - 2 * method.min_cosine) + 4 * dimensions * _QUANTIZATION_STEP
    )
    bounds = pairwise([*range(0, dimensions, method.block_dimensions), dimensions])
    return [
        (
            slice(start, end),
            math.ceil(max_distance**2 * (end - start) / dimensions / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP,
        )
        for start, end in bounds
    ]


def _unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = (
        rows["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    return _quantize(_quantize(vectors) @ _rotation_matrix(vectors.shape[-1], seed))


@cache
def _rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    return _quantize(
        np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        ).Q
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of any key column changes."""
    for batch in batches:
        starts = run_starts(
            *[batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, batch.num_rows])
        )
