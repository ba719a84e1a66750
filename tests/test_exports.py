"""Test the raw export jobs against a line-by-line reference implementation in pure Python."""

import json
import logging
from collections import Counter, defaultdict

import pytest

from shopclock.domain import AREA_KEYS
from shopclock.plans import export_checks, loading
from shopclock.sources.exports import (
    SOURCES,
    read_businesses,
    read_cool_reviews,
    unpack_export,
)
from shopclock.sources.json_lines import RecordFormat, parse_lines
from shopclock.streaming.reviews import stream_review_ingest
from tests import plain_json as plain
from tests.compare import assert_rows, collect_sorted_rows
from tests.tables import make_line_rows, write_tables

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    plain.RawDecimal: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def expected_rejected_lines(data_dir: str, source: str) -> list[tuple]:
    checked = (
        (line_id, plain.get_rejection_reason(source, line), line)
        for line_id, line in plain.read_source_lines(data_dir, source)
    )
    return [
        (source, line_id, *error, line)
        for line_id, error, line in checked
        if error and error[0] != "blank"
    ]


def read_latest_records(data_dir: str, source: str) -> tuple[list[dict], list[tuple]]:
    """Return the latest accepted record for each ID, and the IDs of the lines that a load rejects."""
    latest_by_id = {}
    rejected_ids = [(row[1],) for row in expected_rejected_lines(data_dir, source)]
    for line_id, record in plain.read_accepted_records(data_dir, source).items():
        (key,) = plain.get_strings(record, f"{source}_id")
        if key is None:
            rejected_ids.append((line_id,))
        else:
            latest_by_id[key] = record
    return list(latest_by_id.values()), rejected_ids


def test_read_businesses(spark, data_dir):
    expected = [
        (
            *plain.get_strings(r, "business_id"),
            plain.is_open(r),
            *plain.get_strings(r, *AREA_KEYS),
            *plain.parse_hours(r).values(),
        )
        for r in plain.read_accepted_records(data_dir, "business").values()
        if plain.parse_hours(r)
    ]
    assert_rows(loading.read_businesses_json(spark, data_dir), expected)


def test_read_reviews(spark, data_dir):
    records = plain.read_accepted_records(data_dir, "review").values()
    expected = [
        (*plain.get_strings(r, "review_id", "business_id"), r.get("cool"))
        for r in records
    ]
    assert_rows(loading.read_reviews_json(spark, data_dir), expected)


def test_prefilter_keeps_all_cool_reviews(spark, data_dir, tmp_path):
    records = [
        r
        for r in plain.read_accepted_records(data_dir, "review").values()
        if (r.get("cool") or 0) > 0
    ]
    expected = [
        (*plain.get_strings(r, "review_id", "business_id"), r["cool"]) for r in records
    ]
    assert_rows(
        read_cool_reviews(
            spark, unpack_export(spark, data_dir, "review", str(tmp_path))
        ),
        expected,
    )


def test_hours_schema_includes_weekdays_missing_from_input(spark, tmp_path):
    path = tmp_path / "business.json"
    path.write_text(
        '{"business_id":"a","hours":{"Monday":"9:0-0:0"}}\r\n{"business_id":"b","hours":null}\r\n'
    )
    assert_rows(
        read_businesses(spark, str(path)).select("hours.*"), [("9:0-0:0", *[None] * 6)]
    )


@pytest.mark.parametrize(
    "number",
    ["1.50", "1e3", "-0", "12345678901234567890.5", "12E45678", '[1.50,{"a\\"1":2e0}]'],
)
def test_numbers_in_string_fields_are_preserved_verbatim(spark, tmp_path, number):
    lines = [
        f'{{"business_id":{number},"hours":{{}}}}',
        f'{{"business_id":"a","hours":{{"Monday":{number}}}}}',
        f'{{"business_id":"b","attributes":{{"x":{number}}}}}',
    ]
    loading.load_business_table(
        spark,
        write_tables(tmp_path, business_lines=make_line_rows(lines)),
        str(tmp_path),
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/loaded_businesses.parquet")
    expected = [(number, None, None), ("a", number, None), ("b", None, number)]
    assert_rows(
        loaded_df.select("business_id", "hours.monday", "attributes.x"), expected
    )


@pytest.mark.parametrize("files", [1, 5])
def test_bom_and_json_injection_lines_are_rejected_at_any_position(
    spark, tmp_path, files
):
    # Synthetic input: lines prefixed with a byte-order mark, and one that tries to close the reader's JSON wrapper.
    lines = ['\ufeff{"review_id":"x","cool":1}'] * 12 + [
        '{"review_id":"x","cool":5},"end of line":null}}'
    ]
    data_dir = write_tables(tmp_path, files, review_lines=make_line_rows(lines))
    assert_rows(loading.read_reviews_json(spark, data_dir), [])
    assert export_checks.quarantine_bad_lines(spark, data_dir).count() == len(lines)


def test_attributes_are_parsed_or_quarantined(spark, tmp_path):
    valid_cases = {
        " u'dry' ": [(None, "dry")],
        "''": [(None, "")],
        "u": [(None, "u")],
        "'None'": [(None, "None")],
        "' a, b: {c}\n'": [(None, " a, b: {c}\n")],
        "None": [],
        " { } ": [],
        "{'a': True, u'b' : 'x,y:z' ,a:None, None:1, 'c':1, c:''}": [
            ("b", "x,y:z"),
            ("None", "1"),
            ("c", ""),
        ],
        "{" + ",".join(["a:1"] * 3000) + "}": [("a", "1")],
    }
    invalid_values = [
        "",
        "two words",
        "é",
        "True\n",
        "'it's'",
        "'a\\b'",
        "{a:1,}",
        "{a:{b:1}}",
        "{a}",
    ]
    invalid_values += [2, True, [], {"a": "b"}]
    attributes = {
        f"key {i}": value
        for i, value in enumerate([*valid_cases, *invalid_values, None])
    }
    lines = [
        '{"business_id":"a","attributes":{"superseded":"1"}}',
        json.dumps({"business_id": "a", "attributes": attributes}),
        '{"business_id":"a","is_open":"yes","attributes":{"rejected":"1"}}',
        '{"business_id":"b","attributes":{"gone":"1"},"attributes":{"x":1,"x":"2","y":"3","y":null}}',
        '{"business_id":"c","attributes":"{\\"x\\":\\"1\\"}"}',
    ]
    expected = [
        ("a", f"key {i}", *entry)
        for i, entries in enumerate(valid_cases.values())
        for entry in entries
    ]
    quarantined = [
        ("a", key, *plain.get_strings(attributes, key))
        for key in list(attributes)[len(valid_cases) : -1]
    ]
    expected += [("a", key, None, None) for _, key, _ in quarantined] + [
        ("b", "x", None, "2")
    ]
    data_dir = write_tables(tmp_path, business_lines=make_line_rows(lines))
    for _ in range(2):
        assert_rows(
            loading.load_business_attributes(spark, data_dir, data_dir), expected
        )
        assert_rows(
            spark.read.parquet(f"{data_dir}/unreadable_attributes.parquet"), quarantined
        )


def test_load_attributes(spark, data_dir):
    expected = [
        (*plain.get_strings(record, "business_id"), attribute, *entry)
        for record in read_latest_records(data_dir, "business")[0]
        if isinstance(record.get("attributes"), dict)
        for attribute, value in record["attributes"].items()
        for entry in plain.parse_attribute_entries(value)
    ]
    assert_rows(loading.load_business_attributes(spark, data_dir), expected)


def test_load_businesses(spark, data_dir, tmp_path):
    records, rejected_ids = read_latest_records(data_dir, "business")
    expected = [
        (
            *plain.get_strings(
                r, "business_id", "name", "address", "city", "state", "postal_code"
            ),
            *plain.get_doubles(r, "latitude", "longitude", "stars"),
            *plain.get_longs(r, "review_count"),
            plain.is_open(r),
            *plain.get_strings(r, "categories"),
            plain.parse_hours(r),
        )
        for r in records
    ]
    assert_rows(loading.load_business_table(spark, data_dir, str(tmp_path)), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected_business_lines.parquet").select(
            "line_id"
        ),
        rejected_ids,
    )


def test_load_businesses_preserves_attributes(spark, tmp_path):
    lines = [
        '{"business_id":"a","attributes":{"WiFi":"no","Seats":4,"WiFi":"free"}}',
        '{"business_id":"b"}',
    ]
    loading.load_business_table(
        spark,
        write_tables(tmp_path, business_lines=make_line_rows(lines)),
        str(tmp_path),
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/loaded_businesses.parquet").select(
        "business_id", "attributes"
    )
    assert dict(loaded_df.collect()) == {"a": {"WiFi": "free", "Seats": "4"}, "b": None}


def test_load_reviews_is_idempotent(spark, data_dir, tmp_path):
    records, rejected_ids = read_latest_records(data_dir, "review")
    expected = [
        (
            *plain.get_strings(r, "review_id", "user_id", "business_id"),
            *plain.get_doubles(r, "stars"),
            *plain.get_longs(r, "useful", "funny", "cool"),
            *plain.get_strings(r, "text"),
            plain.parse_date(r),
            plain.parse_date(r) and plain.parse_date(r).year,
        )
        for r in records
    ]
    for _ in range(2):
        assert_rows(loading.load_review_table(spark, data_dir, str(tmp_path)), expected)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/rejected_review_lines.parquet").select(
                "line_id"
            ),
            rejected_ids,
        )
    assert (tmp_path / "loaded_reviews.parquet" / "review_year=2022").is_dir()


def test_streaming_ingest_routes_lines_to_table_or_quarantine(
    spark, data_dir, tmp_path
):
    records = plain.read_accepted_records(data_dir, "review")
    expected = [
        (i, *plain.get_strings(r, "review_id", "business_id"), r.get("cool"))
        for i, r in records.items()
    ]
    assert_rows(stream_review_ingest(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/review_quarantine").select(
        "line_id", "reason", "field", "line"
    )
    assert_rows(
        quarantine_df, [row[1:] for row in expected_rejected_lines(data_dir, "review")]
    )


def test_quarantine(spark, data_dir, tmp_path, caplog):
    expected = [
        row for source in SOURCES for row in expected_rejected_lines(data_dir, source)
    ]
    with caplog.at_level(logging.INFO, "shopclock"):
        assert_rows(
            export_checks.quarantine_bad_lines(spark, data_dir, str(tmp_path)), expected
        )
    counts = Counter((source, reason) for source, _, reason, _, _ in expected)
    counts_df = spark.read.csv(f"{tmp_path}/quarantine-counts.csv", header=True)
    assert_rows(counts_df, [(*key, str(count)) for key, count in counts.items()])
    assert set(caplog.messages) == {
        f"rejected {n} {source} lines: {reason}"
        for (source, reason), n in counts.items()
    }


def test_duplicate_business_ids(spark, data_dir):
    lines_by_id = defaultdict(dict)
    for line_id, line in plain.read_source_lines(data_dir, "business"):
        business_id = (plain.parse_object(line) or {}).get("business_id")
        if isinstance(business_id, str):
            lines_by_id[business_id][line_id] = line
    expected = [
        (business_id, len(lines), len(set(lines.values())), min(lines), max(lines))
        for business_id, lines in lines_by_id.items()
        if len(lines) > 1
    ]
    assert_rows(export_checks.duplicate_business_ids(spark, data_dir), expected)


def test_json_field_type_counts(spark, data_dir):
    counts = Counter()
    for source in SOURCES:
        for _, line in plain.read_source_lines(data_dir, source):
            for key, value in (plain.parse_object(line) or {}).items():
                counts[source, None, key, JSON_TYPES[type(value)]] += 1
                if isinstance(value, dict):
                    counts.update(
                        (source, key, subkey, JSON_TYPES[type(value[subkey])])
                        for subkey in value
                    )
    assert_rows(
        export_checks.json_field_census(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_input_funnel(spark, data_dir):
    counts, candidate_ids = Counter(), set()
    for source in SOURCES:
        errors = filter(
            None,
            (
                plain.get_rejection_reason(source, line)
                for _, line in plain.read_source_lines(data_dir, source)
            ),
        )
        counts.update(
            (source, "blank" if reason == "blank" else "rejected")
            for reason, _ in errors
        )
    for record in plain.read_accepted_records(data_dir, "business").values():
        if not plain.parse_hours(record):
            counts["business", "no_hours"] += 1
        elif not plain.is_open(record):
            counts["business", "not_open"] += 1
        elif plain.parse_hours(record)["sunday"] is not None:
            counts["business", "has_sunday"] += 1
        else:
            counts["business", "candidate"] += 1
            candidate_ids.update(plain.get_strings(record, "business_id"))
    for record in plain.read_accepted_records(data_dir, "review").values():
        is_matched = plain.get_strings(record, "business_id")[0] in candidate_ids - {
            None
        }
        is_cool = (record.get("cool") or 0) > 0
        counts[
            "review",
            "not_cool" if not is_cool else "counted" if is_matched else "no_candidate",
        ] += 1
    assert_rows(
        export_checks.report_input_funnel(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_input_funnel_includes_zero_count_outcomes(spark, empty_dir):
    assert [
        row[-1]
        for row in collect_sorted_rows(
            export_checks.report_input_funnel(spark, empty_dir)
        )
    ] == [0] * 11


def test_unsupported_field_type_raises(spark):
    with pytest.raises(ValueError, match="unsupported field type"):
        parse_lines(spark.sql("SELECT '{}' AS line"), RecordFormat({"day": "date"}))
