"""Helpers for building SQL literals and local variable bindings."""

import json


def quoted(text: str) -> str:
    """Format ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format ``value`` as a double literal; Spark would parse a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def typed_literal(value: object, dtype: str) -> str:
    """Encode nested lists and dicts as a constant of type ``dtype`` that Spark evaluates once."""
    return f"from_json({quoted(json.dumps(value))}, '{dtype}')"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
