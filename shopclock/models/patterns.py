"""Cluster businesses by their weekly opening hours, sampled on the hour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    ceil,
    col,
    count,
    flatten,
    getbit,
    greatest,
    lit,
    sequence,
    transform,
    zeroifnull,
    zip_with,
)

from shopclock.functions import schedule
from shopclock.functions.evaluation import evaluate_once, prevent_inlining
from shopclock.operators.joins import join_group_summary
from shopclock.runtime import checkpoint

CLUSTERS = 8
SEED = 1


def cluster_weeks(listings: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Return ``cluster_id`` and ``distance`` for each business that is open on the hour at least once a week.

    Each week is encoded as a binary vector of 168 hours, and ``distance`` is the squared Euclidean
    distance to the cluster centroid. There are few distinct patterns, so k-means runs on the
    deduplicated patterns, weighted by business count.
    """
    days = transform(
        schedule.map_week(
            lambda text: evaluate_once(schedule.span_of(text), _hour_bits)
        ),
        zeroifnull,
    )
    weeks = listings.select("business_id", prevent_inlining(days).alias("days")).filter(
        array_max("days") > 0
    )
    hours = sequence(lit(0), lit(23))
    pattern = flatten(
        transform("days", lambda day: transform(hours, lambda hour: getbit(day, hour)))
    )
    patterns = checkpoint(
        weeks.groupBy("days").agg(
            count("*").alias("businesses"), array_to_vector(pattern).alias("features")
        )
    )

    clustered = _with_clusters(patterns, num_clusters)
    mean = Summarizer.mean(col("features"), col("businesses").cast("double"))
    centroids = clustered.groupBy("cluster_id").agg(vector_to_array(mean).alias("mean"))
    deltas = zip_with(vector_to_array(col("features")), "mean", lambda x, y: x - y)
    distance = aggregate(deltas, lit(0.0), lambda acc, x: acc + x * x)
    with_distance = clustered.join(
        broadcast(centroids), "cluster_id", "left"
    ).withColumn("distance", distance)
    return join_group_summary(weeks, with_distance, ["days"], size="businesses").select(
        "business_id", "cluster_id", "distance"
    )


def _with_clusters(patterns: DataFrame, num_clusters: int) -> DataFrame:
    num_patterns = patterns.count()
    if min(num_patterns, num_clusters) < 2:
        return patterns.withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=min(num_patterns, num_clusters),
        seed=SEED,
        weightCol="businesses",
        predictionCol="cluster_id",
    )
    # Spark's k-means fails if it samples fewer than k initial centroids, so run one init step per cluster.
    return kmeans.setInitSteps(num_clusters).fit(patterns).transform(patterns)


def _hour_bits(span: Column) -> Column:
    """Return a bitmask in which bit ``h`` is set if the span is open at ``h`` o'clock."""
    start_bit, end_bit = (
        F.pow(2.0, ceil(minute / 60)) for minute in schedule.same_day_range(span)
    )
    return greatest(end_bit - start_bit, lit(0)).cast("int")
