"""Read the archived export and load it into typed Parquet tables for repeated analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, when, year

from shopclock.domain import AREA_KEYS
from shopclock.functions import attribute_text, utc
from shopclock.functions.evaluation import prevent_inlining
from shopclock.runtime import cached, generate_run_dir
from shopclock.sinks.folders import remove_dir_on_exit
from shopclock.sinks.parquet_tables import overwrite_table, write_folder
from shopclock.sources import exports
from shopclock.sources.json_lines import parse_lines, get_rejected_lines


def read_businesses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived ``business.json`` as the reports read it: typed rows with a column per weekday."""
    businesses = exports.read_businesses(
        spark, _extract_archived_export(spark, data_dir, "business")
    )
    return businesses.select(
        col("business_id").alias("id"), "is_open", *AREA_KEYS, "hours.*"
    )


def read_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived ``review.json`` as the reports do, returning review id, business id and cool votes."""
    return exports.read_reviews(
        spark, _extract_archived_export(spark, data_dir, "review")
    ).withColumnRenamed("review_id", "id")


def load_business_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the last accepted line of each business as a row of ``loaded_businesses.parquet``.

    The table also keeps the attributes, as a map, so that new kinds need no schema change; they are
    left out of the returned rows. Bad lines go to ``rejected_business_lines.parquet``. A load
    replaces both, so loading the same export again changes nothing.
    """
    target_dir = output_dir or generate_run_dir(spark, "load_businesses")
    lines = exports.read_archived_lines(spark, data_dir, "business")
    with cached(parse_lines(lines, exports.FULL_BUSINESS_FORMAT)) as parsed:
        write_folder(
            get_rejected_lines(parsed), f"{target_dir}/rejected_business_lines.parquet"
        )
        businesses = overwrite_table(
            exports.get_latest_businesses(parsed),
            f"{target_dir}/loaded_businesses.parquet",
        )
    return businesses.drop("attributes")


def load_business_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the attributes on each business's last accepted line into ``business_attributes.parquet``.

    A row has one ``value``, without quotes, and in ``item`` its key if the attribute is a dictionary. Null and
    ``None`` give no row. An unreadable attribute gets a row of nulls, and goes with its text to
    ``unreadable_attributes.parquet``. A load replaces both, so loading the same export again changes nothing.
    """
    target_dir = output_dir or generate_run_dir(spark, "load_attributes")
    attributes = exports.get_latest_attributes(
        exports.read_archived_lines(spark, data_dir, "business")
    )
    entries = when(col("is_string"), attribute_text.decode(col("text")))
    with cached(attributes.withColumn("entries", prevent_inlining(entries))) as decoded:
        unparseable = decoded.filter("entries IS NULL").select(
            "business_id", "attribute", "text"
        )
        write_folder(unparseable, f"{target_dir}/unreadable_attributes.parquet")
        values = decoded.filter("entries IS NULL OR size(entries) > 0").select(
            "business_id", "attribute", inline_outer("entries").alias("item", "value")
        )
        return overwrite_table(values, f"{target_dir}/business_attributes.parquet")


def load_review_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the last accepted line of each review in ``loaded_reviews.parquet``, partitioned by year.

    Reviews without a readable date are kept, under a null year. Bad lines go to
    ``rejected_review_lines.parquet``. A load replaces both, so loading the same export again changes nothing.
    """
    target_dir = output_dir or generate_run_dir(spark, "load_reviews")
    lines = exports.read_archived_lines(spark, data_dir, "review")
    with cached(parse_lines(lines, exports.FULL_REVIEW_FORMAT)) as parsed:
        write_folder(
            get_rejected_lines(parsed), f"{target_dir}/rejected_review_lines.parquet"
        )
        reviews = exports.get_latest_reviews(parsed).withColumn(
            "review_year", year(utc.date_of(col("date")))
        )
        return overwrite_table(
            reviews,
            f"{target_dir}/loaded_reviews.parquet",
            partition_by=["review_year"],
        )


def _extract_archived_export(spark: SparkSession, data_dir: str, source: str) -> str:
    """Extract the archived export and return its path. The files are deleted when the application exits."""
    export_dir = generate_run_dir(spark, "export")
    path = exports.unpack_export(spark, data_dir, source, export_dir)
    remove_dir_on_exit(spark, export_dir)
    return path
