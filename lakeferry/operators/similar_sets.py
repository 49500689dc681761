"""Set similarity join on a Jaccard threshold, without an all-pairs comparison.

The output has enough links to preserve the similarity graph's connected components, but may omit similar pairs.
Each input row is a set, with a ``node`` ID and its sorted, distinct tokens in ``names``.
"""

from __future__ import annotations

import json
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import ceil_div
from lakeferry.scaling import materialize, get_shuffle_partitions, prepare_for_skew_join

MAX_SUBSETS = 1_500
SETS_PER_TILE_SIDE = 1_000

_MAX_MASK_BITS = 62


def find_similarity_links(sets: DataFrame, min_percent: int, largest: int) -> DataFrame:
    """Return (``left``, ``right``) links between similar sets of at most ``largest`` tokens."""
    masks = _removal_masks(min_percent)
    max_narrow_size = len(masks) - 1
    sized_sets = sets.withColumn("size", F.size("names"))
    links = _link_by_subset(
        sized_sets.where(F.col("size") <= max_narrow_size),
        min_percent,
        masks[: largest + 1],
    )
    if largest > max_narrow_size:
        candidate_sets = sized_sets.where(
            F.col("size") * 100 >= (max_narrow_size + 1) * min_percent
        )
        links = links.union(
            _link_wide_sets(candidate_sets, min_percent, max_narrow_size)
        )
    return links.toDF("left", "right").distinct()


def _meets_jaccard_threshold(
    overlap: Column, size: str, other_size: str, min_percent: int
) -> Column:
    return overlap * 100 >= (F.col(size) + F.col(other_size) - overlap) * min_percent


def _removal_masks(min_percent: int) -> list[list[int]]:
    """Enumerate bitmasks of the tokens a similar set may lack, per set size, until a size exceeds `MAX_SUBSETS` masks."""
    masks = []
    for size in range(_MAX_MASK_BITS):
        removal_counts = range(size * (100 - min_percent) // 100 + 1)
        if sum(comb(size, count) for count in removal_counts) > MAX_SUBSETS:
            break
        bits = [1 << position for position in range(size)]
        masks.append(
            [
                sum(removed_bits)
                for count in removal_counts
                for removed_bits in combinations(bits, count)
            ]
        )
    return masks


def _link_by_subset(
    sets: DataFrame, min_percent: int, masks: list[list[int]]
) -> DataFrame:
    """Link sets by joining on each subset they could share with a similar set, avoiding pairwise comparison.

    If two sets meet the threshold through a subset, both are also similar to the smallest set that emits it.
    """
    mask = F.explode(
        F.from_json(F.lit(json.dumps(masks)), "array<array<bigint>>")[F.col("size")]
    )
    subsets = (
        sets.repartition(get_shuffle_partitions(sets.sparkSession), "node")
        .withColumn("mask", mask)
        .selectExpr(
            "node",
            "size",
            "size - bit_count(mask) AS shared",
            "unhex(sha2(to_json(filter(names, (name, index) -> bit_get(mask, index) = 0)), 256)) AS subset",
        )
    )
    smallest_sets = subsets.groupBy("subset").agg(
        F.min(F.struct("size", "node")).alias("smallest")
    )
    candidates = subsets.join(prepare_for_skew_join(smallest_sets), "subset")
    return candidates.where(
        _meets_jaccard_threshold(F.col("shared"), "size", "smallest.size", min_percent)
    ).select("node", "smallest.node")


def _link_wide_sets(
    sets: DataFrame, min_percent: int, max_narrow_size: int
) -> DataFrame:
    """Link sets that have too many subsets to enumerate.

    Similar sets share one of their rarest tokens (prefix filtering), so only those sets are candidates. Sets
    that share a token are first compared with a single pivot. Two sets linked to the pivot are already
    connected and are never compared, so a cluster of near-duplicates takes linear time.
    """

    def is_similar_to(other: str) -> Column:
        return _meets_jaccard_threshold(
            F.size(F.array_intersect("names", f"{other}.names")),
            "size",
            f"{other}.size",
            min_percent,
        )

    candidates = _explode_prefix_tokens(sets, min_percent)
    pivots = candidates.groupBy("name").agg(
        F.min(F.struct("size", "node", "names")).alias("pivot"),
        ceil_div(F.count("*"), SETS_PER_TILE_SIDE).alias("side"),
    )
    candidates = candidates.join(prepare_for_skew_join(pivots), "name")
    candidates, _ = materialize(
        candidates.withColumn(
            "pivot", F.when(is_similar_to("pivot"), F.col("pivot.node"))
        )
    )

    # Split each token's remaining comparisons into a square grid of tiles to distribute them across tasks.
    # Sets linked to the pivot are compared only with unlinked sets.
    tile_keys = ["name", "x", "y", "for_linked"]
    is_linked = F.col("pivot").isNotNull()
    bucket = F.pmod(F.xxhash64("node"), F.col("side"))
    all_buckets = F.expr("explode(sequence(0, side - 1))")
    wide_sets = candidates.where(F.col("size") > max_narrow_size).withColumns(
        {"x": bucket, "for_linked": is_linked}
    )
    other_sets = (
        candidates.select(
            "name",
            "pivot",
            F.struct("*").alias("other"),
            all_buckets.alias("x"),
            bucket.alias("y"),
        )
        .withColumn(
            "for_linked",
            F.explode(
                F.when(is_linked, F.lit([False])).otherwise(F.lit([False, True]))
            ),
        )
        .drop("pivot")
    )
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    pairs = (
        wide_sets.withColumn("y", all_buckets)
        .repartition(num_partitions, *tile_keys)
        .join(other_sets.repartition(num_partitions, *tile_keys), tile_keys)
    )
    # Positional filter: at the first shared token, the overlap can't exceed either set's remaining token count.
    # Bitmap filter: each differing signature bit implies a token that is in only one of the sets.
    hamming_distance = F.bit_count(
        F.col("signature").bitwiseXOR(F.col("other.signature"))
    )
    max_overlap = F.least(
        "names_left",
        "other.names_left",
        (F.col("size") + F.col("other.size") - hamming_distance) / 2,
    )
    may_be_similar = _meets_jaccard_threshold(
        max_overlap, "size", "other.size", min_percent
    )
    verified_links = pairs.where(may_be_similar & is_similar_to("other")).select(
        "node", "other.node"
    )
    return candidates.where(is_linked).select("node", "pivot").union(verified_links)


def _explode_prefix_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Emit one row per prefix token: a set's rarest tokens, at least one of which any similar set must contain."""
    tokens = sets.select("node", "size", F.explode("names").alias("name"))
    tokens_with_counts = tokens.join(
        prepare_for_skew_join(tokens.groupBy("name").count()), "name"
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "name")))[
        "name"
    ]
    prefix_length = (
        F.col("size") - ceil_div(F.col("size") * min_percent, 100) + 1
    ).cast("int")
    return (
        tokens_with_counts.groupBy("node", "size")
        .agg(
            tokens_by_frequency.alias("names"),
            F.expr("bit_xor(shiftleft(1L, hash(name) & 63))").alias("signature"),
        )
        .select(
            "*", F.posexplode(F.slice("names", 1, prefix_length)).alias("index", "name")
        )
        .selectExpr(
            "node", "size", "names", "signature", "name", "size - index AS names_left"
        )
    )
