"""Reference implementation for testing the Spark readers: parse the export line by line with Python's JSON parser."""

import json
import re
from datetime import datetime, timezone

from shopclock.domain import WEEKDAYS
from tests.tables import read_rows


class RawDecimal(float):
    """A float that preserves its original JSON literal."""

    def __init__(self, literal: str) -> None:
        self.spelling = literal


def json_text(value) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(member)}" for key, member in value.items()
            )
            + "}"
        )
    return value.spelling if isinstance(value, RawDecimal) else json.dumps(value)


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


TYPE_CHECKS = {
    "business": {"is_open": is_long, "hours": lambda value: isinstance(value, dict)},
    "review": {"cool": is_long},
}


def read_source_lines(data_dir: str, source: str) -> list[tuple[int, str]]:
    return sorted(
        (row["line_id"], row["line"]) for row in read_rows(data_dir, f"{source}_lines")
    )


def parse_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_float=RawDecimal, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_rejection_reason(source: str, line: str) -> tuple[str, str | None] | None:
    record = parse_object(line)
    if record is None:
        return ("not_json_object" if line.strip(" \t") else "blank"), None
    for key, has_valid_type in TYPE_CHECKS[source].items():
        if record.get(key) is not None and not has_valid_type(record[key]):
            return "wrong_type", key
    return None


def read_accepted_records(data_dir: str, source: str) -> dict[int, dict]:
    return {
        line_id: parse_object(line)
        for line_id, line in read_source_lines(data_dir, source)
        if not get_rejection_reason(source, line)
    }


def get_strings(record: dict, *keys: str) -> list[str | None]:
    values = (record.get(key) for key in keys)
    return [v if v is None or isinstance(v, str) else json_text(v) for v in values]


def get_longs(record: dict, *keys: str) -> list[int | None]:
    return [record[key] if is_long(record.get(key)) else None for key in keys]


def get_doubles(record: dict, *keys: str) -> list[float | None]:
    return [
        float(record[key]) if type(record.get(key)) in (int, RawDecimal) else None
        for key in keys
    ]


def is_open(record: dict) -> bool | None:
    return None if record.get("is_open") is None else record["is_open"] != 0


def parse_hours(record: dict) -> dict | None:
    if record.get("hours") is None:
        return None
    return dict(
        zip(WEEKDAYS, get_strings(record["hours"], *map(str.capitalize, WEEKDAYS)))
    )


def parse_date(record: dict) -> datetime | None:
    (text,) = get_strings(record, "date")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)), tzinfo=timezone.utc)
    except ValueError:
        return None


def parse_attribute_entries(value) -> list[tuple]:
    """Parse an attribute into (item, value) pairs by tokenizing its text and validating the token sequence."""
    if not isinstance(value, str):
        return [] if value is None else [(None, None)]
    tokens = re.findall(r"(u?'[^'\\]*'|[A-Za-z0-9]+)|([^ ])", value)
    token_pattern = "".join(symbol or "s" for _, symbol in tokens)
    scalars = [scalar for scalar, _ in tokens if scalar]
    if token_pattern not in ("s", "{" + ",".join(["s:s"] * (len(scalars) // 2)) + "}"):
        return [(None, None)]
    unquoted = [scalar.split("'")[1] if "'" in scalar else scalar for scalar in scalars]
    last_value_index = (
        {None: 0}
        if token_pattern == "s"
        else {unquoted[i - 1]: i for i in range(1, len(unquoted), 2)}
    )
    return [
        (item, unquoted[i])
        for item, i in last_value_index.items()
        if scalars[i] != "None"
    ]
