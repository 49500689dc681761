"""Validation and option resolution for copy request JSON payloads. All functions take column names.

Payloads are parsed as variants because ``from_json`` cannot distinguish ``"1"`` from ``1``, or a JSON
null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.sql_text import literal

# Payload fields and their JSON types. URIs are required; options can also be set in `defaults`.
URI_FIELDS = {"source_uri": "string", "target_uri": "string"}
OPTION_FIELDS = {
    "checksum": "string",
    "chunk_size": "integer",
    "max_workers": "integer",
    "kms_key_arn": "string",
}

# Default option values, and the exact strings that enable checksums.
DEFAULT_CHUNK_SIZE = 67108864
DEFAULT_MAX_WORKERS = 2
CHECKSUM_TRUE_VALUES = ("True", "true", "Yes", "yes", "Y", "y", "1")

# Server-side encryption modes, and the required prefix of a KMS key ARN.
KMS_ENCRYPTION = "aws:kms"
DEFAULT_ENCRYPTION = "AES256"
KMS_KEY_ARN_PREFIX = "arn:aws"

_ENTRY_FIELDS = {**URI_FIELDS, **OPTION_FIELDS}


def parse_document(payload: str) -> Column:
    """Parse a payload into the variant array ``[payload, hash of payload]``.

    Spark's parser ignores anything after the first JSON value. The hash is a sentinel for detecting this:
    it is the second element only if the payload contains exactly one value.
    """
    return F.expr(
        f"try_parse_json(concat('[', {payload}, ',', xxhash64({payload}), ']'))"
    )


def extract_request_body(document: str) -> Column:
    """Extract ``objects`` and ``defaults`` with variant leaf fields. Values that don't match the schema become null."""
    schema = f"struct<objects: array<{_variant_struct(_ENTRY_FIELDS)}>, defaults: {_variant_struct(OPTION_FIELDS)}>"
    return F.try_variant_get(document, "$[0]", schema)


def find_payload_violations(payload: str, document: str, body: str) -> Column:
    """Return a sorted array of ``path:rule`` violations, which is empty for a valid payload."""
    entry_path = "concat('$.objects[', position, ']')"
    return F.expr(f"""
        CASE WHEN NOT try_variant_get({document}, '$[1]', 'bigint') <=> xxhash64({payload}) THEN array('$:json')
             WHEN {body} IS NULL THEN array('$:type')
             ELSE sort_array(array_compact(concat(
                 CASE WHEN size({body}.objects) > 0 THEN flatten(transform({body}.objects, (entry, position) ->
                          if(entry IS NULL, array(concat({entry_path}, ':type')),
                             {_field_violations("entry", entry_path, _ENTRY_FIELDS)})))
                      WHEN {body}.objects IS NOT NULL THEN array('$.objects:min_items')
                      WHEN variant_get({document}, '$[0].objects') IS NULL THEN array('$.objects:required')
                      ELSE array('$.objects:type') END,
                 CASE WHEN {body}.defaults IS NOT NULL
                      THEN {_field_violations(f"{body}.defaults", "'$.defaults'", OPTION_FIELDS)}
                      WHEN variant_get({document}, '$[0].defaults') IS NULL THEN array()
                      ELSE array('$.defaults:type') END)))
        END""")


def resolved_options(entry: str, defaults: str) -> dict[str, Column]:
    """Resolve an entry's options to typed columns, applying defaults. Integers are clamped to the bigint range."""
    options = {
        name: f"coalesce({entry}.{name}, {defaults}.{name})" for name in OPTION_FIELDS
    }

    def to_bigint(value: str, default: int) -> str:
        clamped = f"if(try_cast({value} AS double) > 0, {2**63 - 1}L, {-(2**63)}L)"
        return f"coalesce(try_cast({value} AS bigint), if({value} IS NULL, {default}L, {clamped}))"

    return {
        "chunk_size": F.expr(to_bigint(options["chunk_size"], DEFAULT_CHUNK_SIZE)),
        "max_workers": F.expr(to_bigint(options["max_workers"], DEFAULT_MAX_WORKERS)),
        "checksum": F.expr(
            f"coalesce(string({options['checksum']}), '') IN ({', '.join(map(literal, CHECKSUM_TRUE_VALUES))})"
        ),
        "kms_key_arn": F.expr(f"string({options['kms_key_arn']})"),
    }


def encryption_mode(key_arn: str) -> Column:
    """Return KMS encryption if the key has the required ARN prefix, otherwise the store's default mode."""
    return F.expr(
        f"if(startswith({key_arn}, '{KMS_KEY_ARN_PREFIX}'), '{KMS_ENCRYPTION}', '{DEFAULT_ENCRYPTION}')"
    )


def _variant_struct(fields: dict[str, str]) -> str:
    return "struct<" + ", ".join(f"{name}: variant" for name in fields) + ">"


def _field_violations(parent: str, path: str, fields: dict[str, str]) -> str:
    checks = []
    for name, json_type in fields.items():
        value = f"{parent}.{name}"
        missing_violation = (
            f"concat({path}, '.{name}:required')" if name in URI_FIELDS else "NULL"
        )
        checks.append(
            f"CASE WHEN {value} IS NULL THEN {missing_violation} "
            f"WHEN NOT ({_has_type(value, json_type)}) THEN concat({path}, '.{name}:type') END"
        )
    return f"array({', '.join(checks)})"


def _has_type(value: str, json_type: str) -> str:
    schema = f"schema_of_variant({value})"
    if json_type == "string":
        return f"{schema} = 'STRING'"
    number = f"try_cast({value} AS double)"
    return f"{schema} = 'BIGINT' OR {schema} LIKE 'DECIMAL(%,0)' OR ({schema} = 'DOUBLE' AND rint({number}) = {number})"
