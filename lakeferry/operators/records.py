"""Parse CSV records, resolving columns against each file's own header.

Input files are rows with ``path`` and ``content``; other columns are passed through. A large file
may span several rows, each starting with the header and giving its record offset in ``records_before``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import csv_text
from lakeferry.functions.lake_paths import LakeLayout, partition_value
from lakeferry.functions.sql_text import identifier, let, literal
from lakeferry.functions.value_types import typed
from lakeferry.scaling import evaluate_once, repartition_if_needed

LINES_PER_BLOCK = 2_000


def select_data_files(
    files: DataFrame, layout: LakeLayout, table_name: str | None = None
) -> DataFrame:
    """Select data files, optionally for a single table, and add ``table_name`` and ``partition_spec``."""
    if "size" not in files.columns:
        files = files.withColumn("size", F.octet_length("content").cast("bigint"))
    data_files = files.where(layout.holds_data()).withColumns(
        {"table_name": layout.table_name(), "partition_spec": layout.partition_spec()}
    )
    return (
        data_files
        if table_name is None
        else data_files.where(F.col("table_name") == table_name)
    )


def split_line_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks of ``lines`` with their ``header`` names, so large files can span multiple tasks.

    Every file has a block with ``records_before`` 0, even if it has no records.
    """
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", F.lit(0).cast("bigint"))
    with_lines = evaluate_once(
        files, lines=F.expr(csv_text.split_lines("content"))
    ).drop("content")
    with_header = with_lines.withColumn(
        "header",
        F.expr(f"coalesce({csv_text.parse_header_names('get(lines, 0)')}, array())"),
    )
    blocks = f"""
        transform(sequence(0, greatest(size(lines) - 2, 0), {LINES_PER_BLOCK}), skipped -> struct(
            records_before + skipped AS records_before, slice(lines, skipped + 2, {LINES_PER_BLOCK}) AS lines))"""
    passthrough_cols = [
        identifier(name)
        for name in with_header.columns
        if name not in ("lines", "records_before")
    ]
    return repartition_if_needed(
        with_header.selectExpr(*passthrough_cols, f"inline({blocks})"),
        "path",
        "records_before",
    )


def map_columns_sql(result_sql: str) -> str:
    """Build SQL for an array of ``result_sql`` per block column, with its ``name`` and non-null ``values`` in scope.

    For duplicate column names, only the first occurrence is used.
    """
    rows = f"transform(lines, line -> {csv_text.split_fields('line')})"
    values = "array_remove(transform(rows, fields -> coalesce(get(fields, position), '')), '')"
    column_sql = f"if(position = {csv_text.find_column_index('header', 'name')}, {let('values', values, result_sql)}, NULL)"
    return f"array_compact({let('rows', rows, f'transform(header, (name, position) -> {column_sql})')})"


def read_records(
    files: DataFrame, column_names: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per record, with ``record_no``, the raw ``line``, its ``fields`` and the ``text`` struct.

    ``text`` holds the requested columns, null where a value is empty or missing. With ``keep_empty_files``,
    a file without records yields one row with a null ``record_no``.
    """
    positions = F.array(
        *[
            F.expr(csv_text.find_column_index("header", literal(name)))
            for name in column_names
        ]
    )
    blocks = split_line_blocks(files).withColumn("positions", positions)
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    lines = blocks.select("*", explode("lines").alias("index", "line")).drop("lines")
    text_cols = [
        F.expr(csv_text.get_field("fields", f"positions[{index}]")).alias(name)
        for index, name in enumerate(column_names)
    ]
    return (
        evaluate_once(lines, fields=F.expr(csv_text.split_fields("line")))
        .withColumns(
            {
                "record_no": F.expr("records_before + index + 1"),
                "text": F.struct(*text_cols),
            }
        )
        .drop("records_before", "index", "positions")
    )


def read_typed(
    files: DataFrame,
    column_types: Mapping[str, str],
    partition_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files with schema drift into one table with the given types. Values that cannot be cast become null.

    ``partition_keys`` maps additional column names to the partition keys that supply their string values.
    """
    typed_cols = [
        F.expr(typed(f"text.{identifier(name)}", dtype)).alias(name)
        for name, dtype in column_types.items()
    ]
    partition_cols = {
        name: F.expr(partition_value("partition_spec", key))
        for name, key in (partition_keys or {}).items()
    }
    return read_records(files.withColumns(partition_cols), list(column_types)).select(
        *typed_cols, *map(identifier, partition_cols)
    )
