"""Cluster file layouts by column similarity to find folders that belong to the same logical table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.csv_text import first_line, parse_header_names
from lakeferry.operators.components import connected_components
from lakeferry.operators.schemas import file_layout
from lakeferry.operators.similar_sets import find_similarity_links
from lakeferry.scaling import evaluate_once, materialize, prepare_for_skew_join


def group_layouts(files: DataFrame, min_percent: int = 70) -> DataFrame:
    """Return one row per table and file layout, with the first member and size of its group.

    Two layouts are linked if the Jaccard similarity of their column names is at least ``min_percent``
    percent. Groups are the connected components of the resulting graph.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    header_lines = evaluate_once(
        files.select("table_name", "content"), line=F.expr(first_line("content"))
    )
    headers = header_lines.selectExpr(
        "table_name", f"coalesce({parse_header_names('line')}, array()) AS header"
    )
    layouts, _ = materialize(
        headers.groupBy("table_name", file_layout().alias("layout")).agg(
            F.count("*").alias("file_count"),
            F.min(F.sort_array(F.array_distinct("header"))).alias("names"),
        )
    )
    column_sets, metrics = materialize(
        layouts.groupBy("names")
        .agg(
            F.min(F.struct("table_name", "layout")).alias("first"),
            F.count("*").alias("layouts"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        largest=F.max(F.size("names")),
    )
    edges = find_similarity_links(
        column_sets.select("node", "names"), min_percent, metrics["largest"] or 0
    )
    components = connected_components(edges)
    members = column_sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("layouts").alias("group_size")
    )
    group_lookup = members.select("names", "component").join(
        prepare_for_skew_join(groups), "component"
    )
    return layouts.join(group_lookup, "names").selectExpr(
        "table_name",
        "layout",
        "file_count",
        "first.table_name AS group_table",
        "first.layout AS group_layout",
        "group_size",
    )
