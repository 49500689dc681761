"""Format detection and parsing of delimited, JSON Lines and Parquet files, from the chunks of `feed_files`.

Text is ``jsonl`` if over half of its lines are JSON objects. It is ``csv`` if, for some delimiter, quotes
enclose only whole fields, the first row has at least two fields, and over half of the rows have that same
field count. If several delimiters qualify, the one that yields the most fields is used. The first row is a
header unless one of its fields is blank, a number, a boolean or a date. All other text is ``text`` or ``empty``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.csv_text import QUOTED, split_fields, split_lines
from lakeferry.functions.sql_text import let, literal
from lakeferry.functions.value_types import ALL_TYPES_MASK, TYPE_BITS, value_type_mask
from lakeferry.operators.file_formats import DELIMITERS
from lakeferry.scaling import evaluate_once, broadcast_if_small

TABLE_FORMATS = ("csv", "jsonl", "parquet")

_LINES = r"regexp_extract_all(text, r'(?:[^\r\n]+|\r(?!\n))++', 0)"
# Parse a line as a JSON object, or return null. On its own, Spark's parser would ignore trailing content.
_JSON_OBJECT = r"""
    if(line RLIKE r'\A\s*\{' AND json_array_length(concat('[', line, ']')) = 1, try_parse_json(line), NULL)"""


@dataclass(frozen=True)
class FeedFiles:
    """Files with their detected formats, and the records parsed from the tabular ones.

    ``files`` has ``path``, ``format``, ``delimiter``, ``has_header``, ``body_sha256`` and the ``columns``
    that the file declares. ``records`` has ``path``, ``record_no``, ``has_header``, ``malformed`` and ``cells``.
    Columns and cells have a ``name``, a ``value`` and ``fits``, a bitmask of compatible types.
    """

    files: DataFrame
    records: DataFrame


def parse_chunks(chunks: DataFrame) -> FeedFiles:
    """Detect each file's format from all of its chunks, then parse each chunk in that format."""
    chunk_formats = broadcast_if_small(_resolve_chunk_formats(chunks))
    files = chunk_formats.where("piece_no = 0").select(
        "path", "format", "delimiter", "has_header", "body_sha256", "columns"
    )
    joined_df = chunks.select("path", "piece_no", "text").join(
        chunk_formats, ["path", "piece_no"]
    )
    lines = joined_df.where(F.col("format").isin(*TABLE_FORMATS)).selectExpr(
        *chunk_formats.drop("body_sha256").columns,
        f"posexplode(coalesce({_delimiter_case_sql(split_lines, 'text')}, {_LINES})) AS (index, line)",
    )
    numbered_df = lines.selectExpr(
        "*", "rows_before + index + if(has_header, 0, 1) AS record_no"
    ).where("record_no > 0")
    fields = f"if(format = 'parquet', from_json(line, 'array<string>'), {_delimiter_case_sql(split_fields, 'line')})"
    entries = f"if(format = 'jsonl', map_entries(CAST({_JSON_OBJECT} AS map<string, variant>)), NULL)"
    parsed_df = evaluate_once(
        numbered_df, fields=F.expr(fields), entries=F.expr(entries)
    )
    records = evaluate_once(parsed_df, cells=F.expr(_cells_sql())).selectExpr(
        "*",
        "coalesce(array_size(fields) <> size(columns), entries IS NULL) AS malformed",
    )
    return FeedFiles(
        files, records.select("path", "record_no", "has_header", "malformed", "cells")
    )


def _resolve_chunk_formats(chunks: DataFrame) -> DataFrame:
    """Return each chunk's format, parsing options and row offset within its file."""
    counts = f"struct(size(lines) AS lines, size(filter(lines, line -> {_JSON_OBJECT} IS NOT NULL)) AS objects)"
    probes = {
        f"trial_{index}": F.expr(_delimiter_probe_sql(delimiter))
        for index, delimiter in enumerate(DELIMITERS)
    }
    chunk_stats = evaluate_once(
        chunks, plain=F.expr(let("lines", _LINES, counts)), **probes
    ).drop("text")

    file_window = "OVER (PARTITION BY path)"
    delimiter_candidates = [
        f"""if(bool_and({probe}.quoted_well) {file_window} AND 2 * sum({probe}.agreeing) {file_window} > sum({probe}.rows) {file_window},
               struct(max(size({probe}.first)) {file_window} AS width, {-index} AS preference,
                      {literal(delimiter)} AS delimiter, max({probe}.first) {file_window} AS first, {probe}.rows), NULL)"""
        for index, (probe, delimiter) in enumerate(zip(probes, DELIMITERS))
    ]
    file_stats = chunk_stats.selectExpr(
        "path",
        "piece_no",
        "plain.lines",
        *[
            f"max({name}) {file_window} AS {name}"
            for name in ("kind", "declared", "body_sha256")
        ],
        f"sum(plain.lines) {file_window} AS all_lines",
        f"sum(plain.objects) {file_window} AS all_objects",
        f"greatest({', '.join(delimiter_candidates)}) AS split",
    )
    classified_df = file_stats.selectExpr(
        "*",
        """CASE WHEN kind <> 'text' THEN kind WHEN all_lines = 0 THEN 'empty'
                WHEN 2 * all_objects > all_lines THEN 'jsonl'
                WHEN split IS NULL THEN 'text' ELSE 'csv' END AS format""",
        "if(format = 'csv', split, NULL) AS csv",
        f"forall(csv.first, word -> trim(word) <> '' AND ({value_type_mask('word')}) = 0) AS has_header",
    )
    columns = f"""coalesce(
        transform(csv.first, (word, i) -> {_cell_sql("if(has_header, word, concat('col', i))", "NULL", ALL_TYPES_MASK)}),
        transform(declared, field -> {_cell_sql("field.name", "NULL", "field.fits")}))"""
    row_count = F.expr("if(format = 'csv', zeroifnull(csv.rows), lines)")
    row_offset = (
        F.sum(row_count).over(Window.partitionBy("path").orderBy("piece_no"))
        - row_count
    )
    return classified_df.withColumns(
        {"columns": F.expr(columns), "rows_before": row_offset}
    ).select(
        "path",
        "piece_no",
        "format",
        "csv.delimiter",
        "has_header",
        "body_sha256",
        "columns",
        "rows_before",
    )


def _delimiter_probe_sql(delimiter: str) -> str:
    """Return SQL for a chunk's parse statistics with a delimiter; null if it doesn't split the file's first line."""
    valid_quoting_pattern = (
        rf'\A(?:(?:{QUOTED}|[^"{delimiter}\n]*+)(?:[{delimiter}]|\r?\n|\z))*+\z'
    )
    lines = f"if(text RLIKE {literal(valid_quoting_pattern)}, {split_lines('text', delimiter)}, NULL)"
    matching_row_count = f"array_size(filter(lines, line -> size({split_fields('line', delimiter)}) = size(first)))"
    counts = f"lines IS NOT NULL AS quoted_well, array_size(lines) AS rows, {matching_row_count} AS agreeing"
    result = let("lines", lines, f"struct(first AS first, {counts})")
    return let(
        "first",
        split_fields("first_line", delimiter),
        f"if(size(first) > 1, {result}, NULL)",
    )


def _delimiter_case_sql(split_fn: Callable[[str, str], str], text: str) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(delimiter)} THEN {split_fn(text, delimiter)}"
        for delimiter in DELIMITERS
    )
    return f"CASE delimiter {when_clauses} END"


def _cells_sql() -> str:
    """Return SQL for a record's cells. Empty strings become null only in delimited text."""
    field = "get(fields, i)"
    csv_value = f"if({field} <> '', {field}, NULL)"
    csv_type_mask = f"if({field} <> '', {value_type_mask(field)}, {ALL_TYPES_MASK})"
    json_value = "string(entry.value)"
    json_type_mask = f"""
        CASE substring_index(schema_of_variant(entry.value), '(', 1)
            WHEN 'VOID' THEN {ALL_TYPES_MASK}
            WHEN 'STRING' THEN ({value_type_mask(json_value)}) & {TYPE_BITS["date"] + TYPE_BITS["timestamp"]}
            WHEN 'DECIMAL' THEN {TYPE_BITS["double"]}
            WHEN 'DOUBLE' THEN {TYPE_BITS["double"]}
            ELSE {value_type_mask(json_value)} END"""
    return f"""
        CASE format
            WHEN 'csv' THEN transform(columns, (c, i) -> {_cell_sql("c.name", csv_value, csv_type_mask)})
            WHEN 'parquet' THEN transform(columns, (c, i) -> {_cell_sql("c.name", field, "c.fits")})
            ELSE coalesce(transform(entries, entry -> {_cell_sql("entry.key", json_value, json_type_mask)}), array()) END"""


def _cell_sql(name: str, value: str, type_mask: str | int) -> str:
    return f"struct(lower(trim({name})) AS name, string({value}) AS value, {type_mask} AS fits)"


def cell_by_name_sql(name: str) -> str:
    """Return SQL for the first of a record's ``cells`` whose name equals the given SQL expression."""
    return f"get(cells, int(array_position(cells.name, {name})) - 1)"
