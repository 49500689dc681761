"""SQL expressions for parsing CSV text.

Spark's CSV reader maps all files in a scan to one header by position and exposes neither record numbers
nor field counts. Handling schema drift requires both, along with per-file headers. The expressions are
SQL strings so that catalog views and DataFrames parse files identically.
"""

from __future__ import annotations

import re

from lakeferry.functions.sql_text import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers prevent regex stack overflows on long input.
QUOTED = r'"(?:[^"]+|"")*+"'


def split_lines(content: str, delimiter: str = ",") -> str:
    """Split CSV text into non-empty lines, preserving line breaks inside quoted fields.

    A quote opens a quoted field only at the start of a field. A CR without an LF is treated as data.
    """
    return _find_lines("regexp_extract_all", content, delimiter)


def first_line(content: str) -> str:
    """Return the first line that `split_lines` would produce, or null, without parsing the rest."""
    return f"nullif({_find_lines('regexp_extract', content, ',')}, '')"


def _find_lines(sql_function: str, content: str, delimiter: str) -> str:
    line_pattern = rf'(?:[^"\r\n]+|(?<![^{delimiter}\n]){QUOTED}|"|\r(?!\n))++'
    without_bom = f"if(startswith({content}, '{BYTE_ORDER_MARK}'), substr({content}, 2), {content})"
    return f"{sql_function}({without_bom}, {literal(line_pattern)}, 0)"


def split_fields(line: str, delimiter: str = ",") -> str:
    """Split a line into fields and unquote them."""
    field_pattern = rf"((?:{QUOTED})?+[^{delimiter}]*){re.escape(delimiter)}"
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields = f"regexp_extract_all(concat({line}, {literal(delimiter)}), {literal(field_pattern)}, 1)"
    simple_split = f"split({line}, {literal(re.escape(delimiter))}, -1)"
    return f"""if(contains({line}, '"'), transform({fields}, field -> {unquoted}), {simple_split})"""


def parse_header_names(line: str) -> str:
    """Parse a header line into trimmed, lowercase column names."""
    return f"transform({split_fields(line)}, name -> lower(trim(name)))"


def find_column_index(header: str, name: str) -> str:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if absent."""
    return f"int(array_position({header}, {name})) - 1"


def get_field(fields: str, index: str) -> str:
    """Return the field at ``index``, or null if it is empty or missing."""
    return f"if(get({fields}, {index}) = '', NULL, get({fields}, {index}))"
