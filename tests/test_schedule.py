"""Tests for parsing and evaluating business hours."""

from itertools import product

import pytest
from pyspark.sql.functions import array, col, explode, lit, sequence

from shopclock.domain import HOURS_TYPE
from shopclock.functions import schedule
from tests.compare import assert_rows


def make_text_input(spark, cases):
    return spark.createDataFrame([case[:1] for case in cases], "text string"), col(
        "text"
    )


def test_parses_times_and_reports_validation_errors(spark):
    cases = [
        ("9:0-0:0", "09:00", "00:00", None),
        ("10:00-21:00", "10:00", "21:00", None),
        ("9:0::-17:30:--", "09:00", "17:30", None),
        (None, None, None, None),
        ("", None, None, "empty"),
        ("-", None, None, "empty"),
        ("9:0", "09:00", None, "piece_count"),
        ("9:0-", "09:00", None, "piece_count"),
        ("9:0-12:0-20:0", "09:00", "12:00", "piece_count"),
        ("-10:0", None, "10:00", "bad_opening"),
        ("9-17", None, None, "bad_opening"),
        ("x:y-17:0", None, "17:00", "bad_opening"),
        ("9:0-17:0\n", "09:00", None, "bad_closing"),
        ("25:61-7:75", "25:61", "07:75", "out_of_range"),
    ]
    df, text = make_text_input(spark, cases)
    times = (
        schedule.padded(parse_time(text))
        for parse_time in (schedule.opening, schedule.closing)
    )
    assert_rows(df.select(text, *times, schedule.validation_error(text)), cases)


def test_is_open_at(spark):
    cases = [
        ("9:00-22:00", 2100, True),
        ("21:0-23:0", 2100, True),
        ("9:00-21:00", 2100, False),
        ("22:00-23:00", 2100, False),
        ("9:00-1:00", 2100, True),
        ("10:0-1:0", 2000, True),
        ("9:0-0:0", 2100, True),
        ("0:0-0:0", 2100, False),
        ("18:0-2:0", 100, False),
        ("9:0-20:75", 2100, False),
        ("9:0-22:0-", 2100, True),
        ("9:0-22:0-23:0", 2100, False),
        ("9:0-1:0", None, False),
        (None, 2100, False),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "text string, clock int")
    is_open = schedule.is_open_at(schedule.span_of(col("text")), col("clock"))
    assert_rows(df.select("*", is_open), cases)


def test_map_week_preserves_null_days(spark):
    hours_df = spark.createDataFrame(
        [(["a", "b", None, "a", "", None, "b"],)], f"hours {HOURS_TYPE}"
    )
    mapped_df = hours_df.select(schedule.map_week(lambda text: array(text)))
    assert_rows(mapped_df, [([["a"], ["b"], None, ["a"], [""], None, ["b"]],)])


def test_minute_range_extends_past_midnight(spark):
    cases = [
        ("8:30-17:0", 510, 1020),
        ("18:0-2:0", 1080, 1560),
        ("9:0-0:0", 540, 1440),
        ("0:0-0:0", 0, 0),
    ]
    df, text = make_text_input(spark, cases)
    assert_rows(df.select(text, *schedule.minute_range(schedule.span_of(text))), cases)


def test_same_day_range_matches_is_open_at_for_every_minute(spark):
    times = [
        "0:0",
        "0:1",
        "7:59",
        "7:60",
        "7:75",
        "8:0",
        "8:10",
        "23:59",
        "23:99",
        "24:0",
        "99:99",
    ]
    df, text = make_text_input(
        spark, [(f"{opening}-{closing}",) for opening, closing in product(times, times)]
    )
    span = schedule.span_of(text)
    minute = col("minute")
    start, stop = schedule.same_day_range(span)
    minutes_df = df.withColumn("minute", explode(sequence(lit(0), lit(1439))))
    in_range = (start <= minute) & (minute < stop)
    assert minutes_df.filter(
        in_range != schedule.is_open_at(span, schedule.minute_to_clock(minute))
    ).isEmpty()


@pytest.mark.parametrize(
    ("time", "clock"),
    [
        ("21:00", 2100),
        ("21:0", 2100),
        ("7:5:", 705),
        ("21", None),
        ("21:00:00", None),
        ("", None),
    ],
)
def test_parse_clock(time, clock):
    assert schedule.parse_clock(time) == clock
