"""Cross-document line deduplication using an index that supports document upserts and deletes.

An exact count table tracks each line's document frequency. Sharded cuckoo filters store the currently
frequent lines, so nearly all other lines skip the table lookup. Deleting documents decrements the counts and
removes lines that are no longer frequent from the filters, so cleaning the source texts again restores them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.arithmetic import MIB
from lakeferry.llm.batches import Columns, map_texts, encode_texts
from lakeferry.llm.cuckoo import CuckooFilter, ShardedFilters
from lakeferry.llm.rows import select_deduplicated_texts
from lakeferry.scaling import empty_frame, broadcast_if_small, materialize

# A line key is identified by the high and low halves of its 128-bit hash.
_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, documents bigint, keeper bigint",
    "filters": "shard bigint, buckets binary",
}
_MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Frequent-line thresholds and cuckoo filter settings."""

    min_characters: int = 20
    min_documents: int = 3
    # Each shard is updated by a single task; use enough shards to limit each to a few million frequent lines.
    shards: int = 1024
    # Maximum total size of broadcast filters. Lines in the remaining shards go directly to the exact count table.
    broadcast_bytes: int = 64 * MIB


def drop_frequent_lines(
    documents_df: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Index the documents and remove their frequent lines in one call; see `LineIndex.clean`."""
    return (
        LineIndex.empty(documents_df.sparkSession, rules)
        .insert(documents_df)
        .clean(documents_df)
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable line frequency index; every update returns a new instance.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and lower-casing
    A-Z. ``references`` maps keys of at least ``min_characters`` to the documents containing them, ``counts``
    stores each key's document count and largest document id, and ``filters`` tracks the frequent keys.
    """

    rules: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rules: LineDedupConfig = LineDedupConfig()
    ) -> LineIndex:
        return cls(
            rules,
            *[
                empty_frame(spark, StructType.fromDDL(schema))
                for schema in _TABLE_SCHEMAS.values()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index written by `save`."""
        rules = LineDedupConfig(
            **spark.read.parquet(f"{folder}/rules").first().asDict()
        )
        return cls(
            rules, *[spark.read.parquet(f"{folder}/{name}") for name in _TABLE_SCHEMAS]
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The rules are written last so a partially written index can't be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        config_columns = [
            F.lit(value).alias(name) for name, value in asdict(self.rules).items()
        ]
        self.counts.sparkSession.range(1).select(config_columns).write.parquet(
            f"{folder}/rules"
        )

    def insert(self, documents_df: DataFrame) -> LineIndex:
        """Return a new index with these documents upserted by ``doc_id``."""
        texts_df = select_deduplicated_texts(documents_df)
        return self._replace(
            texts_df,
            map_texts(
                texts_df,
                partial(_references, self.rules),
                _TABLE_SCHEMAS["references"],
                MIB,
            ),
        )

    def delete(self, documents_df: DataFrame) -> LineIndex:
        """Return a new index as if these ``doc_id`` values had never been inserted. Unknown and null ids are ignored."""
        return self._replace(documents_df, self.references.limit(0))

    def clean(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, the zero-based ``dropped`` line indices and the cleaned ``text`` per document.

        Lines whose key occurs in at least ``min_documents`` indexed documents are removed everywhere except the
        one of those with the largest id. Null or empty text counts as one empty line, and long texts are not
        truncated. Null and duplicate ids are handled by `deduplicate_by_id`, here and in `insert`. Other columns
        are ignored, and empty input gives an empty result.
        """
        texts_df = select_deduplicated_texts(documents_df)
        rules = self.rules
        broadcast_filters = texts_df.sparkSession.sparkContext.broadcast(
            self._loaded_filters()
        )

        def probe_filters(rows: pa.RecordBatch) -> Columns:
            row_idx, line_idx, high, low = _line_keys(rules, rows)
            is_candidate = broadcast_filters.value.may_hold(low % rules.shards, high)
            return [
                high[is_candidate],
                low[is_candidate],
                rows["doc_id"].take(row_idx[is_candidate]),
                line_idx[is_candidate],
            ]

        candidates_df = map_texts(
            texts_df,
            probe_filters,
            "high bigint, low bigint, doc_id bigint, line int",
            MIB,
        )
        duplicates_df = candidates_df.join(
            self._frequent(self.counts), _KEY_COLUMNS
        ).where("doc_id <> keeper")
        dropped_df = duplicates_df.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("line")).alias("dropped")
        )
        schema = "doc_id bigint, n_lines bigint, dropped array<int>, text binary"
        cleaned_df = map_texts(
            texts_df.join(broadcast_if_small(dropped_df), "doc_id", "left"),
            _drop_lines,
            schema,
            MIB,
        )
        return cleaned_df.withColumn("text", F.col("text").cast("string"))

    def _replace(
        self, documents_df: DataFrame, new_references_df: DataFrame
    ) -> LineIndex:
        """Return a new index with all references for the given documents replaced by ``new_references_df``."""
        doc_ids_df = documents_df.select("doc_id")
        removed_df = self.references.join(doc_ids_df, "doc_id", "left_semi")
        retained_df = self.references.join(doc_ids_df, "doc_id", "left_anti")
        references_df, _ = materialize(
            new_references_df.withColumn("added", F.lit(True)).unionByName(
                retained_df, True
            )
        )
        # For keys with a removed reference, recompute `keeper` (the largest doc_id) from the remaining documents.
        keeper_candidates_df = retained_df.join(
            removed_df.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
        )
        count_inputs = [
            self.counts.selectExpr(*_KEY_COLUMNS, "documents AS before", "keeper"),
            references_df.where("added").selectExpr(
                *_KEY_COLUMNS, "1 AS change", "doc_id AS heir"
            ),
            removed_df.selectExpr(*_KEY_COLUMNS, "-1 AS change"),
            keeper_candidates_df.selectExpr(*_KEY_COLUMNS, "doc_id AS heir"),
        ]
        merged_counts_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_inputs
        ).groupBy(_KEY_COLUMNS)
        merged_counts_df, _ = materialize(
            merged_counts_df.agg(
                F.expr("zeroifnull(sum(before)) AS before"),
                F.expr(
                    "zeroifnull(sum(before)) + zeroifnull(sum(change)) AS documents"
                ),
                F.expr(
                    "greatest(max(heir), if(min(change) < 0, NULL, max(keeper))) AS keeper"
                ),
            )
        )
        counts_df = merged_counts_df.where("documents > 0").drop("before")
        return LineIndex(
            self.rules,
            references_df.drop("added"),
            counts_df,
            self._updated_filters(merged_counts_df),
        )

    def _updated_filters(self, merged_counts_df: DataFrame) -> DataFrame:
        """Insert or delete keys whose count crossed the threshold, and rebuild any filters that overflow."""
        was_frequent, is_frequent = (
            F.col(name) >= self.rules.min_documents for name in ("before", "documents")
        )
        changes_df = merged_counts_df.where(was_frequent != is_frequent).select(
            self._shard(), "high", is_frequent.alias("enters")
        )
        cogrouped = self.filters.groupBy("shard").cogroup(changes_df.groupBy("shard"))
        filters_df, metrics = materialize(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]),
            full=F.count_if(F.isnull("buckets")),
        )
        if not metrics["full"]:
            return filters_df
        keys_df = self._frequent(merged_counts_df).select(self._shard(), "high")
        keys_df = keys_df.join(
            filters_df.where("buckets IS NULL"), "shard", "left_semi"
        )
        rebuilt_df = keys_df.groupBy("shard").applyInArrow(
            _build_filter, _TABLE_SCHEMAS["filters"]
        )
        return materialize(filters_df.where("buckets IS NOT NULL").union(rebuilt_df))[0]

    def _loaded_filters(self) -> ShardedFilters:
        """Collect the filters for as many shards as fit the broadcast limit. There is at most one row per shard."""
        shard_sizes = (
            self.filters.select("shard", F.length("buckets")).toArrow().sort_by("shard")
        )
        broadcast_shards = shard_sizes[0].to_numpy()[
            np.cumsum(shard_sizes[1].to_numpy()) <= self.rules.broadcast_bytes
        ]
        filters_df = self.filters.select(
            "shard",
            F.when(
                F.col("shard") <= int(broadcast_shards.max(initial=-1)),
                F.col("buckets"),
            ),
        )
        return ShardedFilters(self.rules.shards, dict(filters_df.collect()))

    def _frequent(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.where(F.col("documents") >= self.rules.min_documents)

    def _shard(self) -> Column:
        return F.pmod("low", F.lit(self.rules.shards)).alias("shard")


def _hash_long_lines(
    rules: LineDedupConfig, text: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield the index and hash of each line whose key has at least ``min_characters`` characters."""
    skip_decode_bytes = _MAX_UTF8_CHAR_BYTES * rules.min_characters
    for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if (
            len(key) >= skip_decode_bytes
            or len(key.decode(errors="replace")) >= rules.min_characters
        ):
            yield line_idx, xxhash.xxh3_128_digest(key)


def _line_keys(rules: LineDedupConfig, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, line index and high and low hash halves of each line that meets the minimum length."""
    hashes_by_row = [
        dict(_hash_long_lines(rules, text)) for text in encode_texts(rows["text"])
    ]
    high, low = (
        np.frombuffer(
            b"".join(
                digest
                for line_hashes in hashes_by_row
                for digest in line_hashes.values()
            ),
            "<i8",
        )
        .reshape(-1, 2)
        .T
    )
    row_idx = np.repeat(np.arange(len(hashes_by_row)), list(map(len, hashes_by_row)))
    return (
        row_idx,
        np.array(
            [line_idx for line_hashes in hashes_by_row for line_idx in line_hashes],
            np.int32,
        ),
        high,
        low,
    )


def _references(rules: LineDedupConfig, rows: pa.RecordBatch) -> Columns:
    row_idx, _, high, low = _line_keys(rules, rows)
    references = pa.table(
        {"high": high, "low": low, "doc_id": rows["doc_id"].take(row_idx)}
    )
    distinct = references.group_by(
        references.column_names, use_threads=False
    ).aggregate([])
    return [column.combine_chunks() for column in distinct.columns]


def _update_filter(current: pa.Table, changes: pa.Table) -> pa.Table:
    if not current.num_rows:
        return _build_filter(changes)
    hashes = changes["high"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo_filter = CuckooFilter(current["buckets"][0].as_py())
    cuckoo_filter.delete(hashes[~is_insert])
    buckets = (
        cuckoo_filter.to_bytes() if cuckoo_filter.insert(hashes[is_insert]) else None
    )
    return pa.table(
        {"shard": current["shard"], "buckets": pa.array([buckets], pa.binary())}
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "buckets": [CuckooFilter.holding(keys["high"].to_numpy()).to_bytes()],
        }
    )


def _drop_lines(rows: pa.RecordBatch) -> Columns:
    texts = encode_texts(rows["text"])
    line_counts = [text.count(b"\n") + 1 for text in texts]
    for row_idx, dropped in enumerate(rows["dropped"].to_pylist()):
        if lines_to_drop := set(dropped or ()):
            texts[row_idx] = b"\n".join(
                line
                for i, line in enumerate(texts[row_idx].split(b"\n"))
                if i not in lines_to_drop
            )
    return [rows["doc_id"], line_counts, rows["dropped"].fill_null([]), texts]
