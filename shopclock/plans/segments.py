"""Cluster businesses by location and by opening hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopclock.domain import LATE_TIME
from shopclock.functions import geo, schedule
from shopclock.models.patterns import CLUSTERS, cluster_weeks
from shopclock.operators.proximity import cluster_by_proximity
from shopclock.plans.inputs import read_open_listings

WALKING_DISTANCE_METRES = 250.0


def late_night_districts(
    spark: SparkSession,
    data_dir: str,
    time: str = LATE_TIME,
    metres: float = WALKING_DISTANCE_METRES,
) -> DataFrame:
    """Group businesses open at ``time`` into districts: connected components with edges of at most ``metres``.

    Districts can cross postal and city boundaries. Each is identified by its smallest business id.
    """
    geolocated = read_open_listings(spark, data_dir).filter(
        geo.has_valid_coordinates(col("latitude"), col("longitude"))
    )
    districts = cluster_by_proximity(
        geolocated.filter(schedule.is_open_any_day(time)), "business_id", metres
    )
    return districts.toDF("business_id", "district_id", "district_size")


def schedule_clusters(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster weekly opening hours and return each business's cluster and its distance from the cluster centre."""
    return cluster_weeks(read_open_listings(spark, data_dir), clusters)
