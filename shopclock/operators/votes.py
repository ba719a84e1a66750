"""Aggregate review votes per business and join them to listings.

Reviews are always aggregated before the join to avoid skew. Even a business with a third of all
reviews contributes only one row per task to the shuffle and one row to the join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shopclock.operators.ranking import best_per_group


def sum_votes(vote_type: str = "cool") -> Column:
    """Return an aggregate that sums votes as ``<vote_type>_count``, treating null and negative values as zero."""
    return F.sum(greatest(vote_type, lit(0))).alias(f"{vote_type}_count")


def aggregate_votes(
    reviews: DataFrame, vote_types: Sequence[str] = ("cool",), per: Sequence[str] = ()
) -> DataFrame:
    """Sum the votes of each business that has at least one, optionally also grouping by the ``per`` columns."""
    voted_reviews = reviews.filter(
        reduce(or_, (col(vote_type) > 0 for vote_type in vote_types))
    )
    return voted_reviews.groupBy("business_id", *per).agg(
        *(sum_votes(vote_type) for vote_type in vote_types)
    )


def with_vote_counts(
    listings: DataFrame, reviews: DataFrame, vote_type: str = "cool"
) -> DataFrame:
    """Add ``<vote_type>_count`` to the listings, dropping those with no votes of that type."""
    return listings.join(aggregate_votes(reviews, [vote_type]), "business_id")


def with_vote_counts_or_zero(
    listings: DataFrame, reviews: DataFrame, vote_type: str = "cool"
) -> DataFrame:
    """Add ``<vote_type>_count`` to all listings, defaulting to 0 for those with no votes."""
    return listings.join(
        aggregate_votes(reviews, [vote_type]), "business_id", "left"
    ).fillna({f"{vote_type}_count": 0})


def get_most_voted(
    listings: DataFrame,
    reviews: DataFrame,
    keys: Sequence[str],
    vote_type: str = "cool",
) -> DataFrame:
    """Return the ``business_id`` and ``<vote_type>_count`` of the most-voted listing in each group."""
    return best_per_group(
        with_vote_counts(listings, reviews, vote_type), keys, f"{vote_type}_count"
    )
