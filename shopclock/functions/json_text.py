"""Strict JSON Lines parsing, built on ``from_json``."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    exists,
    from_json,
    isnull,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    when,
)

from shopclock.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# The sentinels are random so that input lines cannot spoof them.
_END_KEY, _NUMBER_START, _NUMBER_END = (f"~{secrets.token_hex(10)}" for _ in range(3))

# JSON token patterns. Each capture group is the part of the token that is kept in a type skeleton.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_KEY = rf'"(?<!: ?")({_STRING_BODY})"(?=\s*+:)'
_STRING = f'"{_STRING_BODY}"'
_DECIMAL = r"-?+\d++([.eE])[-+\deE]*+"
_INTEGER = r"-?+(\d)\d*+"

# Prefix patterns that identify the JSON type of a type skeleton value parsed as a string.
_TYPE_MARKER_PATTERNS = {
    "string": "^$",
    "integer": r"^\d",
    "decimal": "^[.eE]",
    "boolean": "^[tf]",
    "array": r"^\[",
    "object": r"^\{",
}


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


def parse_object(line: Column, struct_type: str) -> Column:
    """Parse the line into a struct, or return null unless it is a single valid object matching the schema.

    ``from_json`` ignores trailing content after the first value. The line is therefore wrapped in an
    envelope whose sentinel key is reached only if the line contains exactly one value.
    """
    envelope = concat(lit('{"envelope":{"line":'), line, lit(f',"{_END_KEY}":null}}}}'))

    def unwrap(parsed: Column) -> Column:
        content = parsed["envelope"]
        is_valid = isnull(parsed["damaged"]) & (
            map_keys(content) == lit(["line", _END_KEY])
        )
        return when(is_valid, content["line"])

    schema = f"envelope map<string, {struct_type}>, damaged string"
    return evaluate_once(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def may_have_reformatted_numbers(values: Column) -> Column:
    """Check whether an array of values parsed as strings may contain a number that lost its original formatting.

    ``from_json`` reads ``1.50`` as ``1.5``, ``1e3`` as ``1000.0`` and ``-0`` as ``0``, inside arrays and objects too.
    """
    return exists(
        values,
        lambda value: left(value, lit(12)).rlike(
            r'^(?:\[|\{"|-?\d++\.\d|0\z|"-?Infinity")'
        ),
    )


def wrap_numbers(json: Column) -> Column:
    """Wrap each number in valid JSON in a string to preserve its formatting. Undo with :func:`unwrap_numbers`."""
    next_number_pattern = rf'\G((?:{_STRING}|[^"\d-])*+)([-\d][-+.\deE]*+)'
    return regexp_replace(
        json, next_number_pattern, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )


def unwrap_numbers(text: Column) -> Column:
    """Restore the original number literals in a value parsed as a string from :func:`wrap_numbers` output."""
    return regexp_replace(text, f'"?{_NUMBER_START}|{_NUMBER_END}"?', "")


def to_type_skeleton(json: Column) -> Column:
    """Replace each string or number value in valid JSON with a *type marker*, preserving the keys.

    ``1`` and ``"1"`` are indistinguishable when parsed as strings, but their markers differ.
    """
    return regexp_replace(json, f"{_KEY}|{_STRING}|{_DECIMAL}|{_INTEGER}", '"$1$2$3"')


def has_type(marker: Column, *json_types: str) -> Column:
    """Check whether a :func:`to_type_skeleton` value, parsed as a string, represents one of ``json_types``."""
    return marker.rlike(
        "|".join(_TYPE_MARKER_PATTERNS[json_type] for json_type in json_types)
    )


def type_name(marker: Column) -> Column:
    """Return the JSON type name of a :func:`to_type_skeleton` value parsed as a string."""
    return coalesce(
        *(when(has_type(marker, name), name) for name in _TYPE_MARKER_PATTERNS),
        lit("null"),
    )


def last_entries(parsed_map: Column) -> Column:
    """Return the entries of a map from ``from_json``, keeping the last value for each duplicate key."""
    return deduplicate_keys_keep_last(map_entries(parsed_map), map_keys(parsed_map))


def deduplicate_keys_keep_last(entries: Column, keys: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence. ``keys`` lists their keys in order."""

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)
