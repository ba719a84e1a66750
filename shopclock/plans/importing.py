"""Ingest a raw export into the tables that downstream jobs read."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
)

from shopclock.sources.exports import (
    FULL_BUSINESS_FORMAT,
    FULL_REVIEW_FORMAT,
    SOURCES,
    get_latest_businesses,
    get_latest_reviews,
    read_lines,
)
from shopclock.sources.json_lines import parse_lines
from shopclock.sources.tables import read_table

# Maps each field of a listing's attributes to its key in the export.
ATTRIBUTE_KEYS = {
    "alcohol": "Alcohol",
    "wifi": "WiFi",
    "noise_level": "NoiseLevel",
    "price_range": "RestaurantsPriceRange2",
    "good_for_kids": "GoodForKids",
    "by_appointment_only": "ByAppointmentOnly",
    "business_parking": "BusinessParking",
}


def import_export(spark: SparkSession, input_dir: str, data_dir: str) -> None:
    """Start a data folder from ``business.json`` and ``review.json`` in ``input_dir``.

    Writes the tables business_lines, review_lines, businesses and reviews, which must not exist yet.
    Where an id occurs on several lines of a file, the last one counts.
    """
    for source in SOURCES:
        lines = read_lines(spark, f"{input_dir}/{source}.json")
        numbered_lines = lines.select(
            monotonically_increasing_id().alias("line_id"), "line"
        )
        numbered_lines.write.parquet(f"{data_dir}/{source}_lines.parquet")

    business_lines = parse_lines(
        read_table(spark, data_dir, "business_lines"), FULL_BUSINESS_FORMAT
    )
    attributes = struct(
        *(col("attributes")[key].alias(name) for name, key in ATTRIBUTE_KEYS.items())
    )
    businesses = get_latest_businesses(business_lines).withColumns(
        {
            "is_open": col("is_open").cast("bigint"),
            "attributes": when(isnotnull("attributes"), attributes),
        }
    )
    businesses.write.parquet(f"{data_dir}/businesses.parquet")

    review_lines = parse_lines(
        read_table(spark, data_dir, "review_lines"), FULL_REVIEW_FORMAT
    )
    reviews = get_latest_reviews(review_lines).withColumn(
        "received_at", current_timestamp()
    )
    reviews.write.parquet(f"{data_dir}/reviews.parquet")
