"""Approximate aggregations using fixed-size sketches, each with a documented error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from shopclock.domain import CITY_KEYS
from shopclock.operators.heavy_hitters import heavy_hitters
from shopclock.operators.votes import sum_votes
from shopclock.plans.inputs import read_open_listings
from shopclock.sources.tables import read_table

# 2 ** 14 registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION_BITS = 14


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exact cool vote total and approximate distinct count of cool review authors.

    Reviewers are aggregated into one HyperLogLog sketch per business before the join, then merged per city.
    """
    # Hash the id because the sketch ignores empty strings.
    user_hash = when(isnotnull("user_id"), xxhash64("user_id"))
    per_business = (
        read_table(spark, data_dir, "reviews")
        .filter("cool > 0")
        .groupBy("business_id")
        .agg(
            sum_votes(), hll_sketch_agg(user_hash, HLL_PRECISION_BITS).alias("authors")
        )
    )
    reviewer_estimate = hll_sketch_estimate(hll_union_agg("authors"))
    return (
        read_open_listings(spark, data_dir)
        .join(per_business, "business_id")
        .groupBy(*CITY_KEYS)
        .agg(
            F.sum("cool_count").alias("cool_count"),
            reviewer_estimate.alias("reviewers"),
        )
    )


def approx_coolest_businesses(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find businesses with at least ``share`` of all cool votes. Totals are accurate to within half that threshold."""
    cool_reviews = read_table(spark, data_dir, "reviews").filter(
        "cool > 0 AND business_id IS NOT NULL"
    )
    return heavy_hitters(cool_reviews, "business_id", "cool", share).toDF(
        "business_id", "cool_estimate", "all_cool"
    )
