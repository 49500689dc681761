"""Entity resolution: finds customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.components import components_within_blocks
from lakeferry.scaling import broadcast_if_small, materialize, prepare_for_skew_join

STRETCH_LETTERS = 128

_NAME_KEY = ["dob", "first_name", "last_name"]
_PATTERN_KEY = ["dob", "side", "same_name", "width", "start", "surroundings"]


def cluster_customers(master: DataFrame) -> DataFrame:
    """Return each id with its ``master_id`` (the smallest id in its cluster) and ``cluster_size``.

    Two customers are linked if they have the same birth date, one name is equal and the other is within
    edit distance 1, ignoring case and surrounding spaces. Clusters are the connected components of these links.
    """
    normalized_df = master.select(
        "id", "dob", *[F.lower(F.trim(name)).alias(name) for name in _NAME_KEY[1:]]
    )
    name_variants, _ = materialize(
        normalized_df.where("dob IS NOT NULL AND first_name <> '' AND last_name <> ''")
        .groupBy(*_NAME_KEY)
        .agg(F.min("id").alias("node"), F.count("*").alias("ids"))
    )
    components = components_within_blocks(_link_within_one_edit(name_variants))
    master_id = F.coalesce("component", "node").alias("master_id")
    labelled_df, _ = materialize(
        name_variants.join(components, "node", "left").select(
            *_NAME_KEY, "ids", master_id
        )
    )
    cluster_sizes = (
        labelled_df.groupBy("master_id")
        .agg(F.sum("ids").alias("cluster_size"))
        .where("cluster_size > 1")
    )
    cluster_lookup = broadcast_if_small(
        labelled_df.drop("ids").join(prepare_for_skew_join(cluster_sizes), "master_id")
    )
    return normalized_df.join(cluster_lookup, _NAME_KEY, "left").selectExpr(
        "id",
        "coalesce(master_id, id) AS master_id",
        "coalesce(cluster_size, 1L) AS cluster_size",
    )


def _link_within_one_edit(name_variants: DataFrame) -> DataFrame:
    """Return edges that connect all name variants within edit distance 1, without pairwise comparison.

    A name yields one pattern for each way to replace a character with a wildcard or to insert a wildcard.
    Names are one edit apart if and only if they share a pattern, so all names with the same pattern match,
    and an edge from each to the smallest node is enough. They differ only at the wildcard, so the number
    of names per pattern is bounded by the alphabet size.

    Patterns are generated per name segment, and only where another name has the same prefix and suffix,
    so most names yield none and even a very long one yields few.
    """
    segments = _split_name_segments(name_variants)
    # Names that both have a wildcard inserted share a pattern only if they are equal.
    contexts = segments.groupBy(*_PATTERN_KEY).agg(
        F.expr("count(*) > 1 AND min(inserted) = 0").alias("shared")
    )
    patterns = (
        segments.join(
            prepare_for_skew_join(contexts.where("shared")), _PATTERN_KEY, "left_semi"
        )
        .selectExpr("*", "explode(sequence(0, length(stretch) + inserted - 1)) AS gap")
        .selectExpr(
            "*",
            "concat(left(stretch, gap), substr(stretch, gap + 2 - inserted)) AS letters",
        )
    )
    # Leading with the hash lets the window's sort compare one number instead of many columns.
    pattern_cols = [*_PATTERN_KEY, "gap", "letters"]
    pattern_window = Window.partitionBy(F.xxhash64(*pattern_cols), *pattern_cols)
    return patterns.select(
        F.col("dob").alias("block"),
        F.col("node").alias("left"),
        F.min("node").over(pattern_window).alias("right"),
    )


def _split_name_segments(name_variants: DataFrame) -> DataFrame:
    """Split both names into segments for wildcard placement, each with a hash of its prefix and suffix.

    ``inserted`` is 1 for an inserted wildcard, which makes the pattern's ``width`` the name's length plus one.
    """
    exploded_names = name_variants.selectExpr(
        "node",
        "dob",
        """inline(array(struct(1 AS side, first_name AS same_name, last_name AS name),
                        struct(2 AS side, last_name AS same_name, first_name AS name)))""",
        "explode(array(0, 1)) AS inserted",
    )
    context_sql = f"concat(left(name, start), substr(name, start + {STRETCH_LETTERS} - inserted + 1))"
    return (
        exploded_names.selectExpr("*", "length(name) + inserted AS width")
        .selectExpr("*", f"explode(sequence(0, width - 1, {STRETCH_LETTERS})) AS start")
        .selectExpr(
            "*",
            f"substr(name, start + 1, {STRETCH_LETTERS} - inserted) AS stretch",
            f"if(width <= {STRETCH_LETTERS}, '', sha2({context_sql}, 256)) AS surroundings",
        )
        .drop("name")
    )
