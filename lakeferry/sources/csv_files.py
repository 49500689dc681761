"""Read and write CSV files with a header, round-tripping values losslessly.

The dialect is RFC 4180 with LF line endings. Null is an empty field and an empty string is ``""``, so no
null marker is needed and literal strings such as ``NULL`` are preserved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from lakeferry.functions.lake_paths import stored_partition
from lakeferry.functions.sql_text import identifier

# Multiline CSV files aren't splittable across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_WRITTEN_AS_TEXT = (*_NESTED_TYPES, BinaryType, NullType)

# In a single-column table, a null would produce a blank line, which readers skip. It is written as "" instead,
# which the crawler also treats as null. In string columns "" already means the empty string, so null is written
# as \N, and values that look like this marker are escaped with an extra backslash.
_SINGLE_COLUMN_NULL_MARKER = "\\N"


def csv_schema(schema: StructType) -> StructType:
    """Return the schema for reading written files back: nested values become JSON strings and binary becomes hex."""
    return StructType(
        [
            StructField(field.name, StringType() if _is_text(field) else field.dataType)
            for field in schema
        ]
    )


def write_csv(df: DataFrame, path: str, partition_keys: Sequence[str] = ()) -> int:
    """Append a DataFrame to ``path`` as CSV, optionally with Hive-style partitioning, and return the row count.

    Existing files are preserved.
    """
    csv_df = df.select(*map(_as_csv_value, df.schema))
    if single_field := _get_single_data_column(df.schema, partition_keys):
        escaped = F.regexp_replace(
            F.col(identifier(single_field.name)).cast("string"), r"\A\\+N\z", r"\\$0"
        )
        csv_df = csv_df.withColumn(
            single_field.name,
            F.coalesce(
                escaped,
                F.lit(_SINGLE_COLUMN_NULL_MARKER if _is_text(single_field) else ""),
            ),
        )
    if partition_keys:
        partition_cols = {key: F.col(identifier(key)) for key in partition_keys}
        csv_df = csv_df.withColumns(
            {key: stored_partition(column) for key, column in partition_cols.items()}
        )
        # Unlike `repartition`, rebalancing coalesces small partitions and splits skewed ones.
        csv_df = csv_df.hint("rebalance", *partition_cols.values())
    observation = Observation()
    writer = (
        csv_df.observe(observation, F.count("*").alias("rows"))
        .write.mode("append")
        .options(**_WRITE_OPTIONS)
    )
    writer.partitionBy(*partition_keys).csv(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    partition_keys: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read CSV files written by `write_csv`, given the original DataFrame's schema."""
    schema = csv_schema(schema)
    # Spark reads "" as null by default, so set nullValue to a random sentinel that won't appear in the data.
    reader = spark.read.options(
        **_DIALECT,
        multiLine="true",
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **options,
    )
    single_field = _get_single_data_column(schema, partition_keys)
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if field is single_field else field
            for field in schema
        ]
    )
    df = reader.schema(read_schema).csv(paths)
    if single_field:
        text = F.nullif(
            F.col(identifier(single_field.name)), F.lit(_SINGLE_COLUMN_NULL_MARKER)
        )
        text = text if _is_text(single_field) else F.nullif(text, F.lit(""))
        df = df.withColumn(
            single_field.name,
            F.regexp_replace(text, r"\A\\(\\+N)\z", "$1").cast(single_field.dataType),
        )
    return df.select(*map(identifier, schema.names))


def _as_csv_value(field: StructField) -> Column:
    column = F.col(identifier(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(column).alias(field.name)
    if isinstance(field.dataType, BinaryType):
        return F.hex(column).alias(field.name)
    # Casting omits all-zero fractional seconds, which would prevent the crawler from inferring a timestamp.
    if isinstance(field.dataType, (NullType, TimestampNTZType)):
        return column.cast("string")
    return column


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, (StringType, *_WRITTEN_AS_TEXT))


def _get_single_data_column(
    schema: StructType, partition_keys: Sequence[str]
) -> StructField | None:
    data_fields = [field for field in schema if field.name not in partition_keys]
    return data_fields[0] if len(data_fields) == 1 else None
