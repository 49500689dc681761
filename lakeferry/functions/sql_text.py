"""Helpers for quoting SQL identifiers and literals."""

from __future__ import annotations


def identifier(*parts: str) -> str:
    """Quote an optionally qualified identifier whose parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Quote a string literal, also escaping ``${...}`` to prevent Spark's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
