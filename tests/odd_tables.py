"""Small test tables of edge-case values. All data, including the corrupted lines, is synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from shopclock.domain import WEEKDAYS
from tests.tables import (
    timestamp_at_day,
    business,
    make_line_rows,
    review,
    write_tables,
)

SCHEDULES = [
    *(
        "9:0-17:0",
        "09:00-17:00",
        "8:30-21:0",
        "21:0-23:0",
        "21:1-23:0",
        "9:0-0:0",
        "18:0-2:0",
        "18:0-1:0",
    ),
    *(
        "0:0-0:0",
        "7:0-7:0",
        "0:30-1:30",
        "23:59-0:1",
        "0:0-23:59",
        "1:0-1:1",
        "22:0-2:0",
        "9:0::-22:0:--",
    ),
    *(
        "7:75-8:10",
        "8:15-20:75",
        "20:75-25:30",
        "25:30-2:0",
        "99:99-99:99",
        "9:0-24:0",
        "0:99-1:10",
    ),
    *(
        "",
        "-",
        "--",
        "9:0",
        "9:0-",
        "-22:0",
        "9:0--22:0",
        "9:0-22:0-23:0",
        "9-17",
        "x:y-22:0",
        "closed",
    ),
    *(
        " 9:0-22:0",
        "9:0-22:0 ",
        "9:0-22:0\n",
        "9:0:0-22:0",
        "009:0-22:0",
        "٩:٠-22:0",
        "9:0–22:0",
        ":9:0-22:0",
    ),
    *[None] * 12,
]
STATES = ["QA", "QA", "qa", "", None]
CITIES = [
    *(
        "Émvale",
        "E\u0301mvale",
        " émvale ",
        "ÉMVALE",
        "Port  Low",
        "port low",
        'Say "When", West',
        "",
        " ",
        None,
    ),
    *(
        "null",
        "city",
        "#1",
        "back\\slash",
        "two\nlines",
        "old\r\nbreak",
        "lone\rreturn",
        '"',
        '""',
        "\ttab",
        "🌙",
    ),
]
POSTAL_CODES = ["00123", "123", "", None]
NAMES = ["Chain", "Chain", "Chain", "chain", "Chain ", "Pair", "", None]
CATEGORIES = [
    "Bars",
    "Bars, Food",
    "Food,Food , ,bars",
    " ,",
    "",
    "\tBars, Live Music",
    None,
]
VOTES = [0, 0, 0, 1, 1, 1, 2, 3, -1, None]
STARS = [1.0, 2.5, 4.0, 5.0, 0.0, 6.0, math.nan, None]
DEGREES = [
    0.0,
    0.001,
    0.002,
    0.005,
    45.0,
    90.0,
    -90.0,
    180.0,
    -180.0,
    481.5,
    math.nan,
    None,
]
DATES = [
    None,
    datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    datetime(2021, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    datetime(2022, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 4, 7, 21, 0, 30, tzinfo=timezone.utc),
]

# The first ID sorts first in UTF-8 byte order; the second would sort first in UTF-16.
TIED_IDS = ["\uff21", "🌙", "🌙🌙", "🌙 "]
TIED_BUSINESSES = [
    business(business_id, city=None, postal_code="") for business_id in TIED_IDS
]
TIED_REVIEWS = [
    review(f"tie {business_id}", business_id, cool=2) for business_id in TIED_IDS
]

EDGE_CASE_LINES = [
    *(
        "",
        " \t ",
        "\u00a0",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"cool":1}]',
        "not json",
        "{",
        "}",
        "{}",
        " {} ",
    ),
    *(
        '{"cool":1',
        '{"cool":1,}',
        '{"cool":1} x',
        '{"cool":1}{"cool":2}',
        '{"cool":1},{"cool":2}',
        '{"cool":1}}',
    ),
    *(
        '{"cool":1},"x":{}',
        '{"cool":1}}}',
        "{'cool':1}",
        "{cool:1}",
        '{"x":NaN}',
        '{"x":01}',
        '{"x":"\\q"}',
    ),
    *(
        '{"x":"raw\ttab"}',
        '{"x":[1,}',
        '{"x":1 /* note */}',
        '{"hours":{"Monday":"9:0-17:0"}',
        '{"x":tru}',
    ),
    *(
        '{"hours":{"Monday":"9:0"x}}',
        '{"hours":{"Monday":"9:0","Monday":"8:0-9:0"},"is_open":1}',
        '{"cool":1}\r',
    ),
    *(
        '{"co\\u006Fl":3}',
        '{"cool"\t:\r 4}',
        '{"cool":0,"cool":5}',
        '{"cool":0,"x":{"cool":6}}',
        '{"cool":-0}',
    ),
]
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-7",
        "1.50",
        "2e0",
        '"2"',
        '""',
        '"yes"',
        '"NaN"',
        "[]",
        "[1,2]",
        "{}",
        '{"a":{"b":1}}',
    ),
    *(
        "9223372036854775808",
        '"{\\"Monday\\":\\"9:0-22:0\\"}"',
        '{"Monday":5,"sunday":"x","Friday":null}',
    ),
    *(
        '"caf\\u00e9 \\ud83c\\udf19 a\\/b\\n"',
        '"2021-02-30 10:00:00"',
        '"2021-03-04"',
        '"2021-03-04 24:00:00"',
    ),
]
EDGE_CASE_KEYS = [
    '"Cool"',
    '"IS_OPEN"',
    '"busine\\u0073s_id"',
    '"a\\":b"',
    '""',
    '"damaged"',
    '"line"',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all six tables with skewed data: about a third of the rows in each share a single hot key."""
    rng = Random(seed)
    business_ids = [f"{rng.choice('0aZ_é')}{i}" for i in range(240)]
    reviews = _shuffle_with_duplicates(
        rng, [_random_review(rng, i, business_ids) for i in range(1200)]
    )
    review_ids = [row["review_id"] for row in reviews] + ["unknown"] * 100
    return write_tables(
        data_dir,
        files=3,
        businesses=[_random_business(rng, business_id) for business_id in business_ids]
        + TIED_BUSINESSES,
        reviews=reviews + TIED_REVIEWS,
        business_updates=_shuffle_with_duplicates(
            rng, [_random_update(rng, i, business_ids) for i in range(500)]
        ),
        vote_updates=_shuffle_with_duplicates(
            rng, [_random_recount(rng, i, review_ids) for i in range(500)]
        ),
        business_lines=_lines(
            rng, [_random_business_record(rng, business_ids) for _ in range(400)]
        ),
        review_lines=_lines(
            rng, [_random_review_record(rng, business_ids) for _ in range(600)]
        ),
    )


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + [_skewed_choice(rng, rows) for _ in range(len(rows) // 5)]
    return rng.sample(rows, len(rows))


def _random_listing(rng: Random, business_id: str) -> dict:
    location = rng.choice(STATES), rng.choice(CITIES), rng.choice(POSTAL_CODES)
    weekly_hours = {day: rng.choice(SCHEDULES) for day in WEEKDAYS}
    return {
        "business_id": business_id,
        "name": rng.choice(NAMES),
        **dict(
            zip(
                ("state", "city", "postal_code"),
                rng.choice([("QA", "Émvale", "123"), location, location]),
            )
        ),
        "is_open": rng.choice([1] * 8 + [2, -1, 0, None]),
        "hours": rng.choice(
            [weekly_hours] * 5 + [{**weekly_hours, "sunday": None}] * 5 + [{}, None]
        ),
    }


def _random_business(rng: Random, business_id: str) -> dict:
    return {
        **_random_listing(rng, business_id),
        "categories": rng.choice(CATEGORIES),
        "latitude": rng.choice(DEGREES),
        "longitude": rng.choice(DEGREES),
        "stars": rng.choice(STARS),
        "review_count": rng.choice([0, 1, 40, -3, None]),
        "attributes": rng.choice([None, {}, {"alcohol": "u'dry'", "wifi": "None"}]),
    }


def _random_votes(rng: Random) -> dict:
    return {vote_type: rng.choice(VOTES) for vote_type in ("useful", "funny", "cool")}


def _random_review(rng: Random, index: int, business_ids: list[str]) -> dict:
    random_timestamp = timestamp_at_day(-1800) + timedelta(
        seconds=rng.randrange(1800 * 86_400)
    )
    return {
        "review_id": f"r{index}",
        "user_id": _skewed_choice(
            rng, [f"u{user}" for user in range(60)] + ["", None, business_ids[0]]
        ),
        "business_id": _skewed_choice(
            rng, business_ids + [None, "", "gone", business_ids[0] + " "] * 3
        ),
        "stars": rng.choice(STARS),
        **_random_votes(rng),
        "text": rng.choice([None, "", 'Fine, "really".\n🌙', "so " * 500]),
        "date": rng.choice([random_timestamp, random_timestamp, rng.choice(DATES)]),
        "received_at": timestamp_at_day(-rng.randrange(30)),
    }


def _random_update(rng: Random, update_id: int, business_ids: list[str]) -> dict:
    listing = _random_listing(
        rng, _skewed_choice(rng, business_ids[:100] + [f"new{i}" for i in range(30)])
    )
    if rng.random() < 0.6:
        listing.update(
            is_open=1, hours=rng.choice([{"monday": "9:0-22:0"}] * 6 + [{}, None])
        )
    timestamps = {
        "changed_at": timestamp_at_day(rng.randrange(120)),
        "received_at": timestamp_at_day(rng.randrange(180)),
    }
    return {
        **listing,
        **timestamps,
        "update_id": update_id,
        "is_deleted": rng.random() < 0.12,
    }


def _random_recount(rng: Random, update_id: int, review_ids: list[str]) -> dict:
    timestamps = {
        "counted_at": timestamp_at_day(rng.randrange(4)),
        "received_at": timestamp_at_day(rng.randrange(30)),
    }
    return {
        "update_id": update_id,
        "review_id": _skewed_choice(rng, review_ids),
        **timestamps,
        **_random_votes(rng),
    }


def _random_business_record(rng: Random, business_ids: list[str]) -> dict:
    record = _random_listing(rng, _skewed_choice(rng, business_ids))
    hours = record["hours"] and {
        day.capitalize(): text for day, text in record["hours"].items()
    }
    return {
        **record,
        "hours": hours,
        "latitude": 1.5,
        "stars": 4,
        "review_count": 3,
        "attributes": {"WiFi": "no"},
    }


def _random_review_record(rng: Random, business_ids: list[str]) -> dict:
    record = _random_review(rng, rng.randrange(400), business_ids)
    return {
        **record,
        "stars": 3.5,
        "received_at": None,
        "date": record["date"] and f"{record['date']:%F %T}",
    }


def _lines(rng: Random, records: list[dict]) -> list[dict]:
    """Serialize records as JSON lines, truncating some and adding unknown or duplicate keys with edge-case values."""
    lines = list(EDGE_CASE_LINES)
    for record in records:
        ensure_ascii = rng.random() < 0.5
        entries = [
            f'"{key}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
            for key, value in record.items()
        ]
        for _ in range(rng.choice([0, 0, 1, 3])):
            key = rng.choice([json.dumps(key) for key in record] * 2 + EDGE_CASE_KEYS)
            entries.append(f"{key}:{rng.choice(EDGE_CASE_VALUES)}")
        line = (
            "{"
            + ",".join(rng.sample(entries, len(entries) - (rng.random() < 0.2)))
            + "}"
        )
        lines.append(line[: rng.randrange(len(line))] if rng.random() < 0.1 else line)
    return make_line_rows(_shuffle_with_duplicates(rng, lines))
