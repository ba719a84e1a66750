"""Coolness ratings adjusted for reviewer authority and popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, greatest, lit, log1p

from shopclock.models.authority import authority_scores
from shopclock.models.effects import business_effects
from shopclock.sources.tables import read_table


def cool_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score businesses by cool votes, weighted by the authority of the reviewers who received them."""
    return authority_scores(
        read_table(spark, data_dir, "reviews"), "cool"
    ).withColumnRenamed("degree", "reviewers")


def reviewer_adjusted_coolness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each business's coolness, controlling for reviewer popularity.

    ``coolness`` is one plus the typical number of cool votes on a review by an average reviewer.
    """
    reviews = read_table(spark, data_dir, "reviews").filter("cool IS NOT NULL")
    deduplicated = reviews.select(
        "review_id", "user_id", "business_id", "cool"
    ).distinct()
    effects = business_effects(
        deduplicated.withColumn("log_cool", log1p(greatest("cool", lit(0)))), "log_cool"
    )
    return effects.select("business_id", "review_count", exp("level").alias("coolness"))
