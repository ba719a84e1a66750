"""Nearest-neighbour and similarity jobs: location imputation, nearby alternatives and similar businesses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    trim,
    when,
)

from shopclock.domain import AREA_KEYS
from shopclock.functions.names import parse_categories
from shopclock.operators.listings import filter_closed_on
from shopclock.operators.nearest import find_nearest_within
from shopclock.operators.overlap import find_most_similar
from shopclock.plans.inputs import read_open_listings
from shopclock.runtime import generate_run_dir
from shopclock.sinks.parquet_tables import overwrite_table
from shopclock.sources.tables import read_table


def repair_listing_places(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metres: float = 1000.0,
) -> DataFrame:
    """Impute blank states, cities and postal codes from the nearest listing that has all three (the donor).

    Overwrites ``businesses.parquet`` with all listings, so the reports can use the output directory as
    their ``data_dir``. ``status`` is complete, repaired, or unresolved if no donor is within
    ``metres``. Only blank values change, and repaired listings are never used as donors.
    """
    target_dir = output_dir or generate_run_dir(spark, "repaired_places")
    if target_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "the repaired listings would replace their own input; name another output folder"
        )
    businesses = read_table(spark, data_dir, "businesses")
    is_complete = ~array_contains(array(*map(_is_blank, AREA_KEYS)), True)
    donors = businesses.filter(is_complete)
    nearest = find_nearest_within(
        businesses.filter(~is_complete), donors, metres, carry=AREA_KEYS
    )

    has_donor = isnotnull("nearest")
    imputed_columns = {
        key: when(has_donor & _is_blank(key), col("nearest")[key]).otherwise(col(key))
        for key in AREA_KEYS
    }
    status = (
        when(is_complete, "complete")
        .when(has_donor, "repaired")
        .otherwise("unresolved")
    )
    repaired = businesses.join(nearest, "business_id", "left").withColumns(
        {**imputed_columns, "status": status, "donor_id": col("nearest.business_id")}
    )
    written = overwrite_table(
        repaired.drop("nearest"), f"{target_dir}/businesses.parquet"
    )
    return written.select("business_id", *AREA_KEYS, "status", "donor_id", "distance_m")


def sunday_alternatives(
    spark: SparkSession,
    data_dir: str,
    metres: float = 5000.0,
    closed_day: str = "sunday",
) -> DataFrame:
    """Match each business closed on ``closed_day`` to the nearest open one sharing a category, or nulls if none."""
    listings = read_open_listings(spark, data_dir)
    by_category = listings.withColumn(
        "category", explode(parse_categories(col("categories")))
    )
    closed = filter_closed_on(by_category, closed_day)
    candidates = by_category.filter(isnotnull(f"hours.{closed_day}"))
    nearest = find_nearest_within(closed, candidates, metres, keys=["category"])
    return (
        filter_closed_on(listings, closed_day)
        .join(nearest, "business_id", "left")
        .select(
            "business_id",
            col("nearest.business_id").alias("alternative_id"),
            "distance_m",
        )
    )


def similar_businesses(
    spark: SparkSession, data_dir: str, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the ``count`` most similar active businesses for each business, by reviewer overlap.

    Uses Jaccard similarity: the number of shared reviewers divided by the number who reviewed either business.
    """
    businesses = read_table(spark, data_dir, "businesses").selectExpr(
        "business_id", "is_open <> 0 AS is_candidate"
    )
    return find_most_similar(
        read_table(spark, data_dir, "reviews"), businesses, count, min_shared
    )


def _is_blank(part: str) -> Column:
    return coalesce(trim(part), lit("")) == ""
