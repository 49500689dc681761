"""Date templating and bucket/key parsing for object URIs. Functions take column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.sql_text import literal

# Maps each template format code to its date part and number of digits.
DATE_CODES = {
    "Y": ("year", 4),
    "y": ("year", 2),
    "m": ("month", 2),
    "d": ("day", 2),
    "H": ("hour", 2),
    "M": ("minute", 2),
    "S": ("second", 2),
    "j": ("dayofyear", 3),
}

# Possessive quantifiers prevent regex stack overflows on long URIs.
_FORMAT = r"(?:[^{}%]|%[" + "".join(DATE_CODES) + r"%])++"
_LITERAL_TEXT = r"[^{}]++|\{\{|\}\}"
_NUMBERED_FIELDS = rf"(?:{_LITERAL_TEXT}|\{{0:{_FORMAT}\}})*+"
_SINGLE_UNNUMBERED_FIELD = (
    rf"(?:{_LITERAL_TEXT})*+\{{:{_FORMAT}\}}(?:{_LITERAL_TEXT})*+"
)
_TEMPLATE = rf"\A(?:{_NUMBERED_FIELDS}|{_SINGLE_UNNUMBERED_FIELD})\z"
_TOKEN = _LITERAL_TEXT + r"|\{0?:[^{}]++\}"

# Group 1 captures the bucket and group 2 captures the key.
_BUCKET_AND_KEY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?/*([^?#]*)"


def render_template(template: str, timestamp: str) -> Column:
    """Render ``{0:%Y/%m}``-style fields from a ``timestamp_ntz``. Return null if the template is malformed.

    An unnumbered ``{:F}`` is allowed only if it is the sole field. ``{{`` and ``}}`` render as literal braces.
    """
    # Format specs cannot contain braces, so "{" is a safe placeholder for "%%" while substituting codes.
    field = "replace(regexp_extract(token, '(?s):(.*).', 1), '%%', '{')"
    for code, (date_part, digits) in DATE_CODES.items():
        field = f"replace({field}, '%{code}', substr(string({date_part}({timestamp}) + 10000), -{digits}))"
    tokens = f"regexp_extract_all({template}, {literal(_TOKEN)}, 0)"
    rendered_token = f"""
        CASE WHEN token IN ('{{{{', '}}}}') THEN substr(token, 2)
             WHEN startswith(token, '{{') THEN replace({field}, '{{', '%')
             ELSE token END"""
    return F.expr(f"""
        CASE WHEN NOT contains({template}, '{{') AND NOT contains({template}, '}}') THEN {template}
             WHEN {template} RLIKE {literal(_TEMPLATE)}
             THEN array_join(transform({tokens}, token -> {rendered_token}), '') END""")


def escape_template(uri: Column) -> Column:
    """Escape braces so that the URI is unchanged when rendered as a template."""
    return F.regexp_replace(uri, r"[{}]", "$0$0")


def uri_bucket(uri: str) -> Column:
    """Extract the bucket between the leading ``//`` and the next slash, or an empty string if absent."""
    return F.regexp_extract(uri, _BUCKET_AND_KEY, 1)


def uri_key(uri: str) -> Column:
    """Extract the object key, excluding leading slashes, query and fragment. The key is not URL-decoded."""
    return F.regexp_extract(uri, _BUCKET_AND_KEY, 2)


def object_path(bucket: str, key: str) -> Column:
    """Return ``bucket/key``, or null if either is empty."""
    return F.expr(f"concat(nullif({bucket}, ''), '/', nullif({key}, ''))")


def uri_path(uri: str) -> Column:
    """Convert a URI to its `object_path`."""
    return object_path(
        *[
            f"regexp_extract({uri}, {literal(_BUCKET_AND_KEY)}, {group})"
            for group in (1, 2)
        ]
    )
