"""Plans how to copy each manifest entry, using only the object store listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.manifest import ENTRY_KEY, SIDES
from lakeferry.scaling import explode_count

# Multipart upload limits of the target store: minimum part size (except the last part) and maximum part count.
MIN_PART_SIZE = 5242880
MAX_PARTS = 10000

# Copy statuses.
SIZE_MATCHED = "COPY_SUCCESS_SIZE_MATCHED"
SIZE_MISMATCHED = "COPY_SUCCESS_SIZE_MISMATCHED"
FAILED = "COPY_FAILED"
SUCCESSFUL = (SIZE_MATCHED, SIZE_MISMATCHED)

HAS_BOTH_PATHS = "source_path IS NOT NULL AND target_path IS NOT NULL"


def with_listed_size(
    manifest: DataFrame,
    listing: DataFrame,
    side: str = "source",
    output_col: str = "size",
) -> DataFrame:
    """Add the listed size of the source or target object, or null if its path is not in the listing."""
    return manifest.join(
        listing.selectExpr(f"path AS {side}_path", f"size AS {output_col}"),
        f"{side}_path",
        "left",
    )


def choose_strategy(sized_df: DataFrame) -> DataFrame:
    """Add ``strategy``, plus ``parts`` and ``workers`` for entries that can be copied."""
    strategy = f"""
        CASE WHEN NOT ({HAS_BOTH_PATHS}) THEN 'BAD_URI'
             WHEN size IS NULL THEN 'SOURCE_MISSING'
             WHEN size < {MIN_PART_SIZE} OR size <= chunk_size THEN 'WHOLE'
             WHEN chunk_size <= 0 THEN 'BAD_CHUNK'
             ELSE 'MULTIPART' END"""
    parts = "CASE strategy WHEN 'WHOLE' THEN 1 WHEN 'MULTIPART' THEN (size - 1) div chunk_size + 1 END"
    workers = "if(parts IS NULL, NULL, least(greatest(max_workers, 1), parts))"
    return sized_df.selectExpr(
        "*", f"{strategy} AS strategy", f"{parts} AS parts", f"{workers} AS workers"
    )


def plan_copies(manifest: DataFrame, source_listing: DataFrame) -> DataFrame:
    """Add each entry's listed ``size`` and copy strategy. AQE handles join skew on the source path."""
    return choose_strategy(with_listed_size(manifest, source_listing))


def split_into_parts(plan: DataFrame) -> DataFrame:
    """Explode each copyable entry into one row per part, with its inclusive byte range."""
    entries = plan.selectExpr(
        *ENTRY_KEY,
        "size",
        "if(parts = 1, size, chunk_size) AS stride",
        "parts AS total_parts",
    )
    return explode_count(entries, "total_parts", "part_num").selectExpr(
        *ENTRY_KEY,
        "part_num",
        "total_parts",
        "(part_num - 1) * stride AS start_byte",
        "if(part_num = total_parts, size, part_num * stride) - 1 AS end_byte",
    )


def stat_objects(
    manifest: DataFrame, source_listing: DataFrame, target_listing: DataFrame
) -> DataFrame:
    """Return the size and ETag of every distinct source and target path in the manifest."""
    side_structs = ", ".join(
        f"struct('{side}' AS side, {side}_path AS path)" for side in SIDES
    )
    paths = manifest.selectExpr(f"inline(array({side_structs}))").where(
        "path IS NOT NULL"
    )
    path_counts = paths.groupBy("side", "path").agg(F.count("*").alias("entry_count"))
    source, target = (
        listing.selectExpr(f"'{side}' AS side", "path", "size", "etag")
        for side, listing in zip(SIDES, (source_listing, target_listing))
    )
    return path_counts.join(source.union(target), ["side", "path"], "left").selectExpr(
        "side", "path", "entry_count", "size IS NOT NULL AS found", "size", "etag"
    )


def reconcile_sizes(
    manifest: DataFrame, source_listing: DataFrame, target_listing: DataFrame
) -> DataFrame:
    """Compare the listed sizes of each entry's source and target."""
    sized_df = with_listed_size(
        manifest.where(HAS_BOTH_PATHS), source_listing, "source", "source_size"
    )
    sized_df = with_listed_size(sized_df, target_listing, "target", "target_size")
    status = (
        F.when(F.isnull("source_size"), "SOURCE_MISSING")
        .when(F.isnull("target_size"), "TARGET_MISSING")
        .when(F.col("source_size") == F.col("target_size"), SIZE_MATCHED)
        .otherwise(SIZE_MISMATCHED)
    )
    return sized_df.select(
        *ENTRY_KEY, "source_size", "target_size", status.alias("status")
    )
