"""Unit tests for the operators, using handwritten input rows."""

import math
from random import Random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from shopclock.domain import AREA_KEYS, CITY_KEYS
from shopclock.operators import joins
from shopclock.operators.listings import (
    filter_closed_on,
    filter_active_businesses,
    filter_open_listings,
)
from shopclock.operators.open_counts import (
    find_coverage_gaps,
    count_open_at,
    count_open_by_interval,
)
from shopclock.operators.percentiles import (
    OPENING,
    nearest_rank,
    time_percentiles,
    value_percentiles,
)
from shopclock.operators.ranking import rank_in_group, top_per_group
from shopclock.operators.votes import get_most_voted
from shopclock.plans.open_hours import business_open_flags
from tests.compare import assert_rows
from tests.tables import to_arrow_table, business, review, write_tables


def make_listings_df(spark, *rows):
    return spark.createDataFrame(to_arrow_table("businesses", list(rows)))


def ids(df) -> set[str]:
    return {row.business_id for row in df.select("business_id").collect()}


def test_listing_filters(spark):
    df = make_listings_df(
        spark,
        business("open"),
        business("closed", is_open=0),
        business("unknown", is_open=None),
        business("no hours", hours=None),
        business("empty week", hours={}),
        business("blank sunday", hours={"sunday": ""}),
    )
    assert ids(filter_active_businesses(df)) == {
        "open",
        "no hours",
        "empty week",
        "blank sunday",
    }
    assert ids(filter_open_listings(df)) == {"open", "empty week", "blank sunday"}
    assert ids(filter_closed_on(filter_open_listings(df), "sunday")) == {
        "open",
        "empty week",
    }
    with pytest.raises(ValueError, match="weekday"):
        filter_closed_on(df, "Sun")


def test_open_flags(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, businesses=[business("a", "9:0-1:0"), business("b", hours={})]
    )
    closed = [False] * 6
    assert_rows(
        business_open_flags(spark, data_dir, "21:0"),
        [("a", True, True, *closed), ("b", False, False, *closed)],
    )
    assert_rows(
        business_open_flags(spark, data_dir, "9pm"),
        [("a", True, False, *closed), ("b", False, False, *closed)],
    )


@pytest.mark.parametrize("late", ["9:00-22:00", "9:00-1:00"])
def test_count_open_at(spark, late):
    monday_hours = ["9:00-20:00", "9:00-21:00", late, "22:00-23:00"]
    df = make_listings_df(
        spark,
        *(business(hours, hours) for hours in monday_hours),
        business("early", city="D"),
    )
    assert_rows(
        count_open_at(df, CITY_KEYS),
        [("S", "C", 4, 1, *[0] * 6), ("S", "D", 1, *[0] * 7)],
    )


def test_count_open_by_interval(spark):
    df = make_listings_df(spark, business("a", "1:0-3:0"), business("b", "2:0-0:30"))
    intervals_df = count_open_by_interval(df, CITY_KEYS).select(
        "start", "stop", "monday", "tuesday"
    )
    assert_rows(
        intervals_df,
        [(0, 60, 0, 0), (60, 120, 1, 0), (120, 180, 2, 0), (180, 1440, 1, 0)],
    )


def test_find_coverage_gaps(spark):
    df = make_listings_df(
        spark,
        business("wraps", hours={"sunday": "23:0-1:0"}),
        business("adjoins", "1:0-2:0"),
        business("overnight", "10:0-0:30"),
        business("inside", "11:0-12:0"),
        business("never", "0:0-0:0", city="D"),
    )
    assert_rows(
        find_coverage_gaps(df, ["city"]),
        [("C", 120, 600), ("C", 1470, 10_020), ("D", 0, 10_080)],
    )


def test_time_percentiles(spark):
    schedules = [
        {"monday": f"{hour}:00-20:00", "tuesday": f"{hour + 1}:0-20:0"}
        for hour in (10, 8, 11, 9)
    ]
    df = make_listings_df(
        spark,
        *(business(str(schedule), hours=schedule) for schedule in schedules),
        business("alone", postal_code="Q"),
        business("timeless", postal_code=None, hours={}),
    )
    other_days = [None] * 5
    expected = [
        ("P", 0.5, "09:00", "10:00", *other_days),
        ("P", 0.95, "11:00", "12:00", *other_days),
        *(("Q", p, "09:00", None, *other_days) for p in (0.5, 0.95)),
        *((None, p, None, None, *other_days) for p in (0.5, 0.95)),
    ]
    assert_rows(time_percentiles(df, ["postal_code"], OPENING).drop("kind"), expected)


@pytest.mark.parametrize(
    ("values", "percentiles", "expected"),
    [
        (["08:00", "10:00", "09:00", "11:00"], [0.5, 0.95], ["09:00", "11:00"]),
        ([15, 20, 35, 40, 50, None], [0.05, 0.3, 0.4, 0.5, 1], [15, 20, 20, 35, 50]),
        ([15], [0.05, 0.5, 1], [15, 15, 15]),
    ],
)
def test_percentiles_support_any_sortable_type(spark, values, percentiles, expected):
    df = spark.createDataFrame([(value,) for value in values], ["value"])
    assert value_percentiles(df, [], "value", percentiles).first().ranked == expected


def test_both_percentile_implementations_use_nearest_rank_for_all_group_sizes(spark):
    percentiles = [0.01, 0.1, 0.3, 0.5, 0.55, 0.7, 0.95, 1]
    sizes = range(1, 202)
    df = spark.range(sizes.start, sizes.stop).withColumn(
        "value", explode(sequence(lit(1), "id"))
    )
    expected = [(size, [math.ceil(p * size) for p in percentiles]) for size in sizes]
    assert_rows(df.groupBy("id").agg(nearest_rank("value", percentiles)), expected)
    assert_rows(
        value_percentiles(df, ["id"], "value", percentiles).select("id", "ranked"),
        expected,
    )


def test_most_voted(spark):
    areas = {
        "1": ["1a", "1b", "1c"],
        "2": ["2a", "2b"],
        "tie": ["b", "B"],
        "unvoted": ["4a"],
    }
    df = make_listings_df(
        spark,
        *(
            business(name, postal_code=code)
            for code, names in areas.items()
            for name in names
        ),
    )
    votes = [
        ("1a", 1),
        ("1b", 1),
        ("1b", 1),
        ("1b", -1),
        ("2b", 1),
        ("b", 3),
        ("B", 3),
        ("4a", 0),
        ("4a", None),
    ]
    reviews_df = spark.createDataFrame(
        to_arrow_table("reviews", [review("same id", *vote) for vote in votes])
    )
    expected = [("1", "1b", 2), ("2", "2b", 1), ("tie", "B", 3)]
    assert_rows(get_most_voted(df, reviews_df, AREA_KEYS).drop(*CITY_KEYS), expected)


def test_rank_and_top_n_per_group(spark):
    scores = [("k", "a", 5), ("k", "c", 7), ("k", "b", 7), ("k", "d", 1)]
    scores_df = spark.createDataFrame(
        scores, "key string, business_id string, score bigint"
    )
    assert_rows(
        top_per_group(scores_df, ["key"], "score", 2),
        [("k", 1, "b", 7), ("k", 2, "c", 7)],
    )
    ranked_df = rank_in_group(scores_df, ["key"], "score").select(
        "business_id", "rank", "group_total"
    )
    assert_rows(ranked_df, [("b", 1, 20), ("c", 1, 20), ("a", 3, 20), ("d", 4, 20)])
    with pytest.raises(ValueError, match="rank_in_group"):
        top_per_group(scores_df, ["key"], "score", 1001)


@pytest.mark.parametrize("sliced_groups", [1, joins.MAX_SLICED_GROUPS])
def test_skewed_groups_are_salted_and_each_row_is_joined_once(
    spark, configure, monkeypatch, sliced_groups
):
    configure({joins.ROWS_PER_SALT_CONF: 50})
    monkeypatch.setattr(joins, "MAX_SLICED_GROUPS", sliced_groups)
    keys = Random(1).choices([None, "", "rare"], weights=[80, 19, 1], k=1000)
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    counts_df = df.groupBy("key").count()

    buckets_df = (
        joins.assign_slices(df, counts_df, ["key"], "count", "id")
        .groupBy("key", joins.SALT_COLUMN)
        .count()
    )
    assert buckets_df.filter("key IS NULL AND count > 100").isEmpty()
    assert buckets_df.filter("key = 'rare'").count() == 1
    expected = [(row_id, key, keys.count(key)) for row_id, key in enumerate(keys)]
    assert_rows(
        joins.join_group_summary(df, counts_df, ["key"], "count", "id"), expected
    )
