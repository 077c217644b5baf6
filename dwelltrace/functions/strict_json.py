"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import at, bind, prefix_scan
from dwelltrace.functions.barrier import with_column_barrier

_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_UNIT = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""

# Spark's parser rejects over 1,000 nesting levels or digits, and keys over 50,000 characters. Shorter
# input cannot exceed a limit. Values truncated to the lengths below keep their type and still parse.
_MIN_BYTES_TO_EXCEED_LIMIT = 1_000
_MAX_DIGITS = 100
_MAX_KEY_UNITS = 20_000

# The capture groups hold the text to retain. Other strings are matched only to skip over them.
_ANY_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_DIGITS_OR_STRING = rf"(?s)(\d{{1,{_MAX_DIGITS}}}+)\d*+|({_ANY_STRING})"
_KEY_PREFIX = (
    rf'"{_STRING_UNIT}{{{_MAX_KEY_UNITS}}}+(?:\\u[dD][c-fC-F][0-9a-fA-F]{{2}})?+'
)
_LONG_KEY_OR_STRING = (
    rf'(?s)({_KEY_PREFIX}){_STRING_UNIT}*+("{_WHITESPACE}:)|({_ANY_STRING})'
)
_ENTRY_SCHEMA = "struct<depth: int, place: int, text: string>"


def with_json_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse `text` into the variant column `name`, which is null unless `text` is a JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which the text cannot contain. The sentinel is
    parsed as the second element only if exactly one value precedes it.

    Long input that the parser rejects is retried in a form that fits the parser's limits. If that
    succeeds, top-level fields keep their types, but nested containers are empty and extremely long
    numbers and keys are truncated; see `resolve_truncated_keys`.

    For duplicate keys, the last value wins. Spark exposes this only as a session config that is
    read at execution time, so this function enables it and does not restore it.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(name, "$[1]", "long") == sentinel
    is_object = F.col(text).rlike(rf"^{_WHITESPACE}\{{")
    may_exceed_limit = F.col(name).isNull() & (
        F.octet_length(text) > _MIN_BYTES_TO_EXCEED_LIMIT
    )
    wrapped = F.when(is_single_value, F.col(name)).when(
        may_exceed_limit, _parse_flattened(F.col(text))
    )
    value = F.when(is_object, F.try_variant_get(wrapped, "$[0]", "variant"))
    return with_column_barrier(with_column_barrier(rows, name, parsed), name, value)


def resolve_truncated_keys(key: Column, text: Column) -> Column:
    """Return the full keys in `text` for a key that `with_json_object` truncated, or `[key]`."""
    matches = F.regexp_extract_all(text, F.lit(_LONG_KEY_OR_STRING), 0)
    long_keys = F.transform(
        F.filter(matches, lambda match: match.endswith(":")),
        lambda match: F.try_parse_json(match).cast("string"),
    )
    matching_keys = F.array_distinct(
        F.filter(long_keys, lambda full_key: full_key.startswith(key))
    )
    may_be_truncated = F.length(key) >= _MAX_KEY_UNITS // 2
    return F.coalesce(
        F.when(may_be_truncated, F.nullif(matching_keys, F.array())), F.array(key)
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type. 64-bit integers are 'integer'; other numbers are 'number'."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number"))


def with_nesting_depths(
    text: Column, func: Callable[[Column, Column], Column], quotes: str = '"'
) -> Column:
    """Split `text` at unquoted brackets and return `func(tokens, depths)`.

    `depths` holds the nesting depth after each token. Each bracket is a separate token, and an
    unterminated quote forms one token with all the text after it.
    """
    string_pattern = "|".join(
        rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in quotes
    )
    tokens = F.regexp_extract_all(
        text,
        F.lit(rf"(?s)[\[\]{{}}]|(?:[^\[\]{{}}{quotes}]++|{string_pattern})++|.+"),
        0,
    )

    def compute_depths(token_array: Column) -> Column:
        deltas = F.transform(
            token_array,
            lambda t: _is_opening_bracket(t).cast("int")
            - _is_closing_bracket(t).cast("int"),
        )
        return prefix_scan(deltas, operator.add)

    return bind(
        tokens,
        lambda token_array: bind(
            compute_depths(token_array), lambda depths: func(token_array, depths)
        ),
    )


def _parse_flattened(text: Column) -> Column:
    """Parse the object and its nested containers as one flat array, each with its children emptied.

    Sorting tokens by depth makes each container's direct content contiguous. The parser can then
    validate all of the input in an array that is only three levels deep.
    """
    text = F.regexp_replace(text, _DIGITS_OR_STRING, "$1$2")
    text = F.regexp_replace(text, _LONG_KEY_OR_STRING, "$1$2$3")

    def build_flat_array(tokens: Column, depths: Column) -> Column:
        def build_entries(token: Column, index: Column) -> Column:
            prev_depth = at(depths, index - 1)
            parent_text = (
                F.when(token == "[", "[]").when(token == "{", "{}").otherwise(token)
            )
            child_text = F.when(_is_opening_bracket(token), F.concat(F.lit(","), token))
            return F.array(
                F.struct(prev_depth, index, F.when(prev_depth > 0, parent_text)).cast(
                    _ENTRY_SCHEMA
                ),
                F.struct(prev_depth + 1, index, child_text).cast(_ENTRY_SCHEMA),
            )

        joined = F.array_join(
            F.sort_array(F.flatten(F.transform(tokens, build_entries)))["text"], ""
        )
        is_single_value = F.array_position(depths, 0) == F.size(depths)
        return F.when(
            is_single_value,
            F.concat(F.lit("["), F.substr(joined, F.lit(2)), F.lit("]")),
        )

    return F.try_parse_json(
        with_nesting_depths(F.trim(text, F.lit(" \t\r\n")), build_flat_array)
    )


def _is_opening_bracket(token: Column) -> Column:
    return token.isin("[", "{")


def _is_closing_bracket(token: Column) -> Column:
    return token.isin("]", "}")
