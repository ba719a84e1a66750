"""Parse JSON lines into typed records, with a rejection reason for each invalid line."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_values,
    struct,
    transform_values,
    when,
)

from shopclock.functions import json_text
from shopclock.functions.evaluation import evaluate_once, prevent_inlining


@dataclass(frozen=True)
class RecordFormat:
    """A record's schema and validation rules. Keys are case-sensitive, and a duplicate key takes its last value.

    Attributes:
        fields: Spark type by key. A ``string`` field accepts any value, as raw JSON if necessary.
            In other fields a type mismatch yields null. Struct fields and map values are strings.
        strict: Keys where a type mismatch rejects the line, in validation order.
        required: Keys where a missing or null value rejects the line.
    """

    fields: Mapping[str, str]
    strict: tuple[str, ...] = ()
    required: tuple[str, ...] = ()


def parse_lines(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame.

    Adds ``record`` and, for lines that are not accepted, the ``reason`` (``blank``,
    ``not_json_object``, ``wrong_type`` or ``missing_key``) and the offending ``field``. Only those
    lines retain their raw text, so the result is cheap to cache.

    Nearly all lines match the schema and are parsed once. The rest are reparsed to distinguish
    malformed JSON from type mismatches, recover valid values, and preserve the original formatting of
    numbers in string fields.
    """
    line = col("line")
    parse_result = coalesce(
        _parse_well_typed(line, record_format), _parse_leniently(line, record_format)
    )
    record = col("_reading.record")
    mistyped_key = col("_reading.mistyped")
    missing_key = _first_matching_key(
        {
            key: record.isNotNull() & record[key].isNull()
            for key in record_format.required
        }
    )
    reason = (
        when(
            record.isNull(),
            when(json_text.is_blank(line), "blank").otherwise("not_json_object"),
        )
        .when(mistyped_key.isNotNull(), "wrong_type")
        .when(missing_key.isNotNull(), "missing_key")
    )
    return (
        lines.withColumn("_reading", prevent_inlining(parse_result))
        .withColumns(
            {
                "record": record,
                "reason": reason,
                "field": coalesce(mistyped_key, missing_key),
            }
        )
        .withColumn("line", when(isnotnull("reason"), line))
        .drop("_reading")
    )


def get_accepted_records(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the accepted records as ``passthrough_cols`` followed by one column per field."""
    return parsed.filter("reason IS NULL").select(*passthrough_cols, "record.*")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines and their reasons, excluding blank lines."""
    return parsed.filter("reason <> 'blank'").drop("record")


def _parse_well_typed(line: Column, record_format: RecordFormat) -> Column:
    def accept_if_lossless(record: Column) -> Column:
        strings = concat(
            *(
                _extract_string_values(record[key], data_type)
                for key, data_type in record_format.fields.items()
            )
        )
        needs_reparse = coalesce(
            json_text.may_have_reformatted_numbers(strings), lit(False)
        )
        return when(
            record.isNotNull() & ~needs_reparse, _build_parse_result(record, {})
        )

    return evaluate_once(
        json_text.parse_object(line, _build_struct_ddl(record_format.fields)),
        accept_if_lossless,
    )


def _parse_leniently(line: Column, record_format: RecordFormat) -> Column:
    string_schema = _build_struct_ddl(dict.fromkeys(record_format.fields, "string"))

    def cast_fields(parsed_encodings: Column) -> Column:
        raw_values = parsed_encodings[0]
        type_markers = parsed_encodings[1]
        values = {
            key: _parse_if_type_matches(raw_values[key], type_markers[key], data_type)
            for key, data_type in record_format.fields.items()
        }
        is_mistyped = {
            key: isnotnull(raw_values[key]) & isnull(values[key])
            for key in record_format.strict
        }
        return _build_parse_result(
            struct(*(value.alias(key) for key, value in values.items())), is_mistyped
        )

    encodings = json_text.wrap_numbers(line), json_text.to_type_skeleton(line)
    is_valid = json_text.parse_object(line, string_schema).isNotNull()
    return when(
        is_valid,
        evaluate_once(
            array(*(from_json(encoded, string_schema) for encoded in encodings)),
            cast_fields,
        ),
    )


def _build_parse_result(record: Column, is_mistyped: Mapping[str, Column]) -> Column:
    return struct(
        record.alias("record"), _first_matching_key(is_mistyped).alias("mistyped")
    )


def _first_matching_key(conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(condition, key) for key, condition in conditions.items()),
        lit(None).cast("string"),
    )


def _build_struct_ddl(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{key}: {data_type}" for key, data_type in fields.items())
        + ">"
    )


def _get_field_names(struct_type: str) -> list[str]:
    return re.findall(r"(\w+):", struct_type)


def _extract_string_values(value: Column, data_type: str) -> Column:
    """Return an array of a field's string values, including those nested in a struct or map."""
    if data_type.startswith("map<"):
        return coalesce(map_values(value), array())
    return (
        array(value)
        if data_type == "string"
        else array(*(value[name] for name in _get_field_names(data_type)))
    )


def _parse_if_type_matches(
    wrapped: Column, type_marker: Column, data_type: str
) -> Column:
    text = json_text.unwrap_numbers(wrapped)
    if data_type == "string":
        return text
    if data_type == "bigint":
        return when(
            json_text.has_type(type_marker, "integer"), text.try_cast(data_type)
        )
    if data_type == "double":
        return when(
            json_text.has_type(type_marker, "integer", "decimal"),
            text.try_cast(data_type),
        )
    if not data_type.startswith(("struct<", "map<")):
        raise ValueError(f"unsupported field type: {data_type}")

    def unwrap_members(members: Column) -> Column:
        if data_type.startswith("map<"):
            return transform_values(
                members, lambda _, member: json_text.unwrap_numbers(member)
            )
        return struct(
            *(
                json_text.unwrap_numbers(members[name]).alias(name)
                for name in _get_field_names(data_type)
            )
        )

    return when(
        json_text.has_type(type_marker, "object"),
        evaluate_once(from_json(wrapped, data_type), unwrap_members),
    )
