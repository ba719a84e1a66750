"""Association between the words in reviews and the votes they receive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from shopclock.functions.names import WORD_PATTERN, normalize_nfc
from shopclock.operators.joins import bloom_semi_join
from shopclock.runtime import checkpoint_as_table
from shopclock.sources.tables import read_table

# Sentinel token appended to every review, so the same pass also yields the total review counts.
_ALL_REVIEWS_KEY = ""


def cool_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews with and without cool votes that contain each word, and compute the smoothed odds ratio.

    The full text is NFC-normalized, lowercased and tokenized into runs of letters and marks. Duplicate
    reviews count once. To avoid shuffling all review text for deduplication, the job counts every row
    and then cancels out the few duplicates with negative weights.
    """
    reviews = read_table(spark, data_dir, "reviews").filter("cool IS NOT NULL")
    texts = reviews.filter("text IS NOT NULL").selectExpr(
        "review_id", "cool > 0 AS is_cool", "text"
    )
    rows_per_review = reviews.groupBy("review_id").count()
    duplicate_weights = checkpoint_as_table(
        rows_per_review.filter("count > 1").selectExpr(
            "review_id", "1 - count AS weight"
        )
    )
    corrections = (
        bloom_semi_join(texts, duplicate_weights, ["review_id"])
        .distinct()
        .join(duplicate_weights, "review_id")
    )

    words = regexp_extract_all(lower(normalize_nfc(col("text"))), lit(WORD_PATTERN), 0)
    word_counts = checkpoint_as_table(
        texts.withColumn("weight", lit(1))
        .unionByName(corrections)
        .select(
            "is_cool",
            "weight",
            explode(array_append(array_distinct(words), _ALL_REVIEWS_KEY)).alias(
                "word"
            ),
        )
        .groupBy("word")
        .agg(
            expr("sum(if(is_cool, weight, 0))").alias("cool_reviews"),
            expr("sum(if(is_cool, 0, weight))").alias("other_reviews"),
        )
    )
    _, cool_total, other_total = word_counts.filter(
        col("word") == _ALL_REVIEWS_KEY
    ).first() or (None, 0, 0)
    cool_count = col("cool_reviews")
    other_count = col("other_reviews")
    odds_ratio = ((cool_count + 0.5) / (cool_total - cool_count + 0.5)) / (
        (other_count + 0.5) / (other_total - other_count + 0.5)
    )
    return word_counts.filter(col("word") != _ALL_REVIEWS_KEY).withColumn(
        "odds_ratio", odds_ratio
    )
