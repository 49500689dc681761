"""SQL expressions for inferring data types from string values.

Compatible types are encoded as a bitmask. A column's mask is the bitwise AND of its values' masks, so it
can be merged across blocks, files and crawls in any order. The inferred type is the narrowest in the mask.
"""

from __future__ import annotations

from lakeferry.functions.sql_text import literal

# Ordered from narrowest to widest. `string` needs no bit because it accepts every value.
TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "boolean": 8,
    "date": 16,
    "timestamp": 32,
}
# Identifies a column with no values, since no value is compatible with all types.
ALL_TYPES_MASK = sum(TYPE_BITS.values())

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def spark_type(data_type: str) -> str:
    """Return the Spark type name, using ``timestamp_ntz`` because timestamps in files have no time zone."""
    return "timestamp_ntz" if data_type == "timestamp" else data_type


def typed(value: str, data_type: str) -> str:
    """Cast a value to ``data_type``, or to null if invalid. Stricter than a plain cast, which trims and coerces."""
    if data_type == "string":
        return value
    return f"if({_matches_type_pattern(value, data_type)}, try_cast({value} AS {spark_type(data_type)}), NULL)"


def value_type_mask(value: str) -> str:
    """Return the bitmask of types compatible with a non-null value."""
    return f"""
        CASE WHEN {_matches_type_pattern(value, "int")} THEN
                  CASE WHEN try_cast({value} AS bigint) IS NULL THEN {_types_to_mask("double")}
                       WHEN shiftright(bigint({value}), 31) IN (0, -1) THEN {_types_to_mask("int", "bigint", "double")}
                       ELSE {_types_to_mask("bigint", "double")} END
             WHEN {_matches_type_pattern(value, "double")} THEN {_types_to_mask("double")}
             WHEN {typed(value, "date")} IS NOT NULL THEN {_types_to_mask("date", "timestamp")}
             WHEN {typed(value, "timestamp")} IS NOT NULL THEN {_types_to_mask("timestamp")}
             WHEN {_matches_type_pattern(value, "boolean")} THEN {_types_to_mask("boolean")}
             ELSE 0 END"""


def common_type_mask(values: str) -> str:
    """Return the bitmask of types compatible with every element in an array of non-null values.

    As a fast path, short integers (typical of keys and counts) are detected with one regex match on the whole
    array. Otherwise each distinct value is checked once, short-circuiting when only ``string`` remains.
    """
    short_ints_pattern = literal(r"\A-?[0-9]{1,9}(?:,-?[0-9]{1,9})*+\z")
    merge_masks = f"(fits, value) -> if(fits = 0, 0, fits & {value_type_mask('value')})"
    return f"""
        CASE WHEN aggregate(slice({values}, 1, 1), {ALL_TYPES_MASK}, {merge_masks}) = 0 THEN 0
             WHEN array_join({values}, ',') RLIKE {short_ints_pattern} AND NOT contains(array_join({values}, ''), ',')
             THEN {_types_to_mask("int", "bigint", "double")}
             ELSE aggregate(array_distinct({values}), {ALL_TYPES_MASK}, {merge_masks}) END"""


def narrowest_type(type_mask: str) -> str:
    """Return the name of the narrowest type in a bitmask, or ``string`` for a column with no values."""
    when_clauses = " ".join(
        f"WHEN {type_mask} & {bit} > 0 THEN '{name}'" for name, bit in TYPE_BITS.items()
    )
    return f"CASE WHEN {type_mask} = {ALL_TYPES_MASK} THEN 'string' {when_clauses} ELSE 'string' END"


def _matches_type_pattern(value: str, data_type: str) -> str:
    pattern = rf"\A{_TYPE_PATTERNS[data_type]}\z"
    return f"{value} RLIKE {literal(pattern)}"


def _types_to_mask(*type_names: str) -> int:
    return sum(TYPE_BITS[name] for name in type_names)
