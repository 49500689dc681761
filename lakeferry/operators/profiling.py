"""Column statistics for lake files and for typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import sum_or_zero
from lakeferry.functions.sql_text import identifier
from lakeferry.operators.records import map_columns_sql, split_line_blocks

# A sketch retains 2^14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14


def profile_columns(files: DataFrame) -> DataFrame:
    """Compute exact column statistics for every table in the data files, treating values as strings."""
    column_structs = map_columns_sql("struct(name AS name, values AS values)")
    # Append a null sentinel column to each block to count the table's records in the same pass.
    columns = split_line_blocks(files).selectExpr(
        "table_name",
        "size(lines) AS records",
        f"inline(array_append({column_structs}, NULL))",
    )
    exploded = columns.selectExpr(
        "table_name", "name AS column_name", "records", "explode_outer(values) AS value"
    )
    value_counts = exploded.groupBy("table_name", "column_name", "value").agg(
        F.count("value").alias("repeats"),
        F.sum(F.when(F.isnull("column_name"), F.col("records"))).alias("records"),
    )
    column_stats = value_counts.groupBy("table_name", "column_name").agg(
        sum_or_zero("records").alias("records"),
        F.sum("repeats").alias("value_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )
    return (
        column_stats.withColumn(
            "record_count", F.sum("records").over(Window.partitionBy("table_name"))
        )
        .where("column_name IS NOT NULL")
        .selectExpr(
            "table_name",
            "column_name",
            "record_count",
            "record_count - value_count AS null_count",
            "distinct_count",
            "min_value",
            "max_value",
            "max_length",
        )
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one pass.

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of values and
    not on row order, duplicates or partitioning.
    """
    column_stats = []
    for name in df.columns:
        value = F.col(identifier(name))
        sketch = F.theta_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.theta_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
