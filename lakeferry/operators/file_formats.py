"""Detect file formats from content, since file names and content types are often wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import csv_text
from lakeferry.functions.sql_text import let, literal
from lakeferry.functions.value_types import value_type_mask
from lakeferry.scaling import evaluate_once, repartition_if_needed

# Magic bytes at the start of each binary format.
SIGNATURES = {
    "parquet": b"PAR1",
    "orc": b"ORC",
    "avro": b"Obj\x01",
    "gzip": b"\x1f\x8b\x08",
    "bzip2": b"BZh",
    "zstd": b"\x28\xb5\x2f\xfd",
    "zip": b"PK\x03\x04",
}
DELIMITERS = (",", "\t", ";", "|")

# Minimum fraction of lines that must match a format; real files contain occasional malformed lines.
MIN_DELIMITER_CONSISTENCY = 0.9

_CONTROL_CHARACTER = r"[\x00-\x08\x0E-\x19\x1C-\x1F]"
_COLUMN_NAME = r"\A *[a-z_][a-z0-9_]* *\z"


def detect_binary_format(text: Column) -> Column:
    """Return the `SIGNATURES` format of a file decoded as UTF-8 with replacement, or null for plain text.

    A header such as ``ORCID`` also starts with a signature, so the file must contain NUL and undecodable bytes too.
    """
    matches = [
        F.when(text.startswith(magic.decode(errors="replace")), name)
        for name, magic in SIGNATURES.items()
    ]
    is_binary = text.contains("\0") & text.contains("\N{REPLACEMENT CHARACTER}")
    return F.when(F.coalesce(*matches).isNotNull() & is_binary, F.coalesce(*matches))


def classify_files(objects: DataFrame) -> DataFrame:
    """Detect each object's ``format`` from its full ``content``, and infer read options for delimited text.

    Formats are ``unreadable`` (null content), ``empty``, those in `SIGNATURES`, ``binary``, ``json``,
    ``json_lines``, ``xml``, ``csv`` and ``text``. ``delimiter``, ``has_header`` and ``column_count``
    are set for ``csv``, and ``record_count`` for formats with one record per line. A final line without
    a line break may be truncated, so it does not count as malformed.
    """
    files = evaluate_once(
        repartition_if_needed(objects.select("path", "content"), "path"),
        text=_decode_text(),
    )
    files = evaluate_once(
        files,
        known=F.when(F.isnull("text"), _binary_format()).otherwise(
            _structured_format()
        ),
    )
    widest_candidate = F.array_max(F.array(*map(_probe_delimiter, DELIMITERS)))
    files = evaluate_once(files, table=F.when(F.isnull("known"), widest_candidate))
    record_count = r"""
        CASE WHEN table IS NOT NULL THEN size(table.rows) - int(has_header)
             WHEN known IS NULL OR known = 'json_lines' THEN regexp_count(text, r'[^\r\n]+') END"""
    return evaluate_once(files, has_header=_has_header("table.rows")).selectExpr(
        "path",
        "coalesce(known, if(table IS NULL, 'text', 'csv')) AS format",
        "table.delimiter",
        "has_header",
        "table.column_count",
        f"bigint({record_count}) AS record_count",
    )


def _decode_text() -> Column:
    """Decode the content as UTF-8; return null if it has control characters or over 10% invalid characters."""
    decoded = f"trim(LEADING '{csv_text.BYTE_ORDER_MARK}' FROM make_valid_utf8(string(content)))"
    is_readable = r"regexp_count(text, r'\x{FFFD}(?!\z)') * 10 <= length(text)"
    validated_text = let("text", decoded, f"if({is_readable}, text, NULL)")
    return F.expr(
        f"if(string(content) RLIKE {literal(_CONTROL_CHARACTER)}, NULL, {validated_text})"
    )


def _binary_format() -> Column:
    file_format = F.when(F.isnull("content"), "unreadable")
    for name, signature in SIGNATURES.items():
        file_format = file_format.when(F.startswith("content", F.lit(signature)), name)
    return file_format.otherwise("binary")


def _structured_format() -> Column:
    """Classify the text as empty, XML, JSON or JSON Lines; return null otherwise."""
    complete_lines = r"regexp_extract_all(text, r'(?md)^[^\r\n]++(?=\r?\n)', 0)"
    parsed_count = "size(filter(lines, line -> try_parse_json(line) IS NOT NULL))"
    is_json_lines = let(
        "lines",
        complete_lines,
        f"size(lines) > 0 AND {parsed_count} >= {MIN_DELIMITER_CONSISTENCY} * size(lines)",
    )
    return F.expr(rf"""
        CASE WHEN text = '' THEN 'empty'
             WHEN text RLIKE r'\A\s*+<[?!A-Za-z]' AND text RLIKE r'(?:</[^<>]++|/)>\s*+\z' THEN 'xml'
             WHEN NOT text RLIKE r'\A\s*+[\[{{]' THEN NULL
             WHEN json_array_length(concat('[', text, ']')) = 1 THEN 'json'
             WHEN {is_json_lines} THEN 'json_lines' END""")


def _probe_delimiter(delimiter: str) -> Column:
    """Parse the text with this delimiter; return null unless the column count is consistent and at least two."""
    rows = f"transform({csv_text.split_lines('text', delimiter)}, line -> {csv_text.split_fields('line', delimiter)})"
    num_cols = "size(get(rows, 0))"
    num_truncated = rf"int(NOT endswith(text, '\n') AND size(try_element_at(rows, -1)) < {num_cols})"
    is_consistent = f"size(filter(rows, row -> size(row) = {num_cols})) >= {MIN_DELIMITER_CONSISTENCY} * (size(rows) - {num_truncated})"
    # A single line with a space after the delimiter is more likely a sentence.
    is_sentence = f"size(rows) = 1 AND contains(text, {literal(delimiter + ' ')})"
    parsed = f"struct({num_cols} AS column_count, {literal(delimiter)} AS delimiter, rows AS rows)"
    candidate = f"if({num_cols} > 1 AND {is_consistent} AND NOT ({is_sentence}), {parsed}, NULL)"
    return F.expr(
        f"if(contains(text, {literal(delimiter)}), {let('rows', rows, candidate)}, NULL)"
    )


def _has_header(rows: str) -> Column:
    """Infer whether the first row is a header: distinct, non-empty text that differs from some column's data.

    A column differs if its values are all numbers, dates or booleans, or if only the first row looks like column names.
    """
    first_row = f"get({rows}, 0)"
    data_rows = f"slice({rows}, 2, size({rows}))"
    matches_name = f"RLIKE {literal(_COLUMN_NAME)}"
    is_data_value = f"({value_type_mask('value')}) > 0 OR (NOT value {matches_name} AND forall({first_row}, name -> name {matches_name}))"
    values = f"filter(transform({data_rows}, row -> get(row, position)), value -> value <> '')"
    differs_from_header = let(
        "column",
        values,
        f"(size(column) > 0 OR size({rows}) = 1) AND forall(column, value -> {is_data_value})",
    )
    return F.expr(
        f"""
        CASE WHEN {rows} IS NOT NULL THEN
            size(array_distinct({first_row})) = size({first_row})
            AND forall({first_row}, word -> word <> '' AND ({value_type_mask("word")}) = 0)
            AND array_contains(transform({first_row}, (word, position) -> {differs_from_header}), true) END"""
    )
