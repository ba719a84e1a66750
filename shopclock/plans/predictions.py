"""Classification jobs that predict missing or future values for listings and reviews.

Each job scores every row. Some labelled rows are held out of training, with ``split`` set to test, so
that accuracy can be evaluated from the job's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exists,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    year,
)

from shopclock.domain import LATE_TIME
from shopclock.functions import schedule, utc
from shopclock.functions.evaluation import prevent_inlining
from shopclock.functions.names import WORD_PATTERN, parse_categories
from shopclock.models.classifier import (
    classify,
    log_bucket,
    assign_split,
    categorical_feature,
)
from shopclock.operators.joins import join_group_summary
from shopclock.runtime import checkpoint
from shopclock.sources.tables import read_table

FIRST_TEST_YEAR = 2024

# Pseudo-counts of cool and non-cool reviews that smooth the target encoding for keys with few reviews.
_PRIOR_COOL, _PRIOR_PLAIN = 2, 6


def predict_late_opening(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Predict whether a business is open at ``time`` on any day, without using its hours as features.

    This provides an estimate for businesses without a parseable schedule, which the reports exclude.
    """
    label = when(
        exists(schedule.weekly_schedules(), schedule.is_whole),
        schedule.is_open_any_day(time),
    )
    return _classify_businesses(
        read_table(spark, data_dir, "businesses"),
        label,
        categorical_feature("is_open", "is_open"),
    )


def predict_closed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each listing is to be permanently closed, to find suspect or missing ``is_open`` flags."""
    open_days = when(
        isnotnull("hours"), size(array_compact(schedule.weekly_schedules()))
    )
    return _classify_businesses(
        read_table(spark, data_dir, "businesses"),
        col("is_open") == 0,
        categorical_feature("open_days", open_days),
        categorical_feature("open_late", schedule.is_open_any_day(LATE_TIME)),
    )


def predict_cool_reviews(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict which reviews get a cool vote from their words, length, stars, author and business.

    Author and business are target encoded using training reviews other than the review itself.
    Text is reduced to hashes of its distinct words on read, so the full text is never shuffled.
    """
    label = col("cool") > 0
    is_test_year = year(utc.date_of(col("date"))) >= first_test_year
    words = array_distinct(
        regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0)
    )
    reviews = checkpoint(
        read_table(spark, data_dir, "reviews")
        .withColumns(
            {
                "label": label,
                "split": assign_split(label, is_test_year),
                "length": octet_length("text"),
            }
        )
        .withColumn("words", transform(words, lambda word: F.hash(word)))
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            "length",
            "words",
            "label",
            "split",
        )
        .distinct()
    )
    examples = reviews
    for key in ("user_id", "business_id"):
        examples = _target_encode(examples, reviews, key)
    features = array(
        categorical_feature("stars", "stars"),
        categorical_feature("length", log_bucket(col("length"), 2)),
        categorical_feature("author", "user_id_record"),
        categorical_feature("business", "business_id_record"),
    )
    hashed_features = concat(
        transform(features, lambda feature: F.hash(feature)), "words"
    )
    return classify(
        checkpoint(examples).withColumn("traits", hashed_features), "review_id"
    )


def _classify_businesses(
    businesses: DataFrame, label: Column, *extra_features: Column
) -> DataFrame:
    attributes = businesses.schema["attributes"].dataType.names
    scalar_features = array(
        categorical_feature("stars", "stars"),
        categorical_feature("reviews", log_bucket(col("review_count"))),
        *(
            categorical_feature(name, _strip_quotes(f"attributes.{name}"))
            for name in attributes
        ),
        *extra_features,
    )
    categories, name = (coalesce(column, lit("")) for column in ("categories", "name"))
    features = concat(
        scalar_features, parse_categories(lower(categories)), F.split(name, " ")
    )
    split = assign_split(col("label"), col("business_id").rlike("^[0-9]"))
    labelled = businesses.withColumn("label", prevent_inlining(label))
    return classify(
        labelled.withColumns({"split": split, "traits": features}), "business_id"
    )


def _strip_quotes(attribute: str) -> Column:
    """Strip Python string quoting, so ``dry``, ``'dry'`` and ``u'dry'`` all become ``dry``."""
    return regexp_replace(attribute, "^u?'|'$", "")


def _target_encode(examples: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` with ``<key>_record``: the log-bucketed, leave-one-out odds that its reviews are cool."""
    is_training = col("split") == "train"
    label = col("label")
    is_positive = (is_training & label).cast("int")
    is_negative = (is_training & ~label).cast("int")
    label_counts = reviews.groupBy(key).agg(
        count("*").alias("_reviews"),
        F.sum(is_positive).alias("_cool"),
        F.sum(is_negative).alias("_plain"),
    )
    odds = (col("_cool") - is_positive + _PRIOR_COOL) / (
        col("_plain") - is_negative + _PRIOR_PLAIN
    )
    return (
        join_group_summary(
            examples,
            checkpoint(label_counts),
            [key],
            size="_reviews",
            spread_by="review_id",
        )
        .withColumn(f"{key}_record", when(isnotnull(key), log_bucket(odds, 4)))
        .drop(key, "_reviews", "_cool", "_plain")
    )
