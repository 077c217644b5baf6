"""Regex-based field extraction from plain JSON objects, much cheaper than parsing a variant.

An object is *plain* if its keys and the requested strings contain no escapes, its numbers are short
and have no exponent, and its values are nested at most one level deep. Every plain object is strict
JSON. All other input, valid or not, is handled by `strict_json`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character classes are fastest with single characters (no ranges) and greedy repetition.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED_CHARS = rf'[^{_CONTROL_CHARS}"\\]*'
_WHITESPACE = r"[ \t\r\n]*"

# Patterns for the supported field types. Strings capture the opening quote to keep them non-empty.
STRING = f'("{_UNESCAPED_CHARS})"'
STRING_OR_NULL = f'("{_UNESCAPED_CHARS}(?=")|(?=null))(?:"|null)'
INTEGER = "(-?+(?:[1-9][0-9]{0,17}+|0))"

_SCALAR = (
    rf'(?:"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
    r"|-?+(?:[1-9][0-9]{0,17}+|0)(?:\.[0-9]{1,18}+)?+|true|false|null)"
)


def extract_plain_fields(text: Column | str, field_kinds: Mapping[str, str]) -> Column:
    """Extract an array with an entry per key in `field_kinds`, for `is_plain` and `get_field_value`.

    For duplicate keys, the last value wins.
    """
    colon = f"{_WHITESPACE}:{_WHITESPACE}"
    key = f'"{_UNESCAPED_CHARS}"{colon}'
    value = "|".join(
        [
            _SCALAR,
            _build_container_pattern("[]", _SCALAR),
            _build_container_pattern("{}", key + _SCALAR),
        ]
    )
    field_patterns = (
        f'"{re.escape(name)}"{colon}{kind}' for name, kind in field_kinds.items()
    )
    field_names = "|".join(map(re.escape, field_kinds))
    member = "|".join([*field_patterns, f'(?!"(?:{field_names})"){key}(?:{value})'])
    # An extra last entry is empty if the object matches the full text, or else its first character.
    pattern = rf"(?s)\A(?:{_WHITESPACE}{_build_container_pattern('{}', member)}{_WHITESPACE}\z|(.).*+)"
    group_refs = [f"${i + 1}" for i in range(len(field_kinds) + 1)]
    return F.split(
        F.regexp_replace(text, pattern, "\n".join(group_refs)), "\n", len(group_refs)
    )


def is_plain(fields: Column | str) -> Column:
    """Return whether `extract_plain_fields` matched a plain object with the expected field types."""
    return (F.array_size(fields) > 1) & F.element_at(fields, -1).eqNullSafe("")


def get_field_value(entry: Column, kind: str) -> Column:
    """Parse an entry from `extract_plain_fields`, returning null for a null or missing field."""
    value = entry.try_cast("long") if kind == INTEGER else F.substr(entry, F.lit(2))
    return F.when(entry != "", value)


def _build_container_pattern(brackets: str, item_pattern: str) -> str:
    opening, closing = map(re.escape, brackets)
    separator = f"(?:,{_WHITESPACE}(?!{closing})|(?={closing}))"
    return f"{opening}{_WHITESPACE}(?:(?:{item_pattern}){_WHITESPACE}{separator})*+{closing}"
