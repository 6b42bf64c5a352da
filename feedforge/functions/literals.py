"""Escape arbitrary strings as SQL literals."""

import re
from collections.abc import Iterable


def text_literal(text: str) -> str:
    """Quote `text`, escaping quotes, backslashes and '$' (Spark's variable substitution prefix)."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def string_array_literal(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"
