"""Input readers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from shopclock.operators.listings import filter_open_listings
from shopclock.operators.votes import with_vote_counts
from shopclock.sources.tables import read_table


def read_open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the businesses that are still operating and have opening hours."""
    return filter_open_listings(read_table(spark, data_dir, "businesses"))


def read_cool_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the open listings that have at least one cool vote, with their ``cool_count``."""
    return with_vote_counts(
        read_open_listings(spark, data_dir), read_table(spark, data_dir, "reviews")
    )
