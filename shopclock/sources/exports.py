"""The raw export: the JSON-lines files ``business.json`` and ``review.json``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline_outer,
    lit,
    map_from_entries,
    struct,
    when,
    zip_with,
)

from shopclock.domain import HOURS_TYPE, WEEKDAYS
from shopclock.functions import json_text, utc
from shopclock.operators.ranking import latest_per_key
from shopclock.sources.json_lines import RecordFormat, get_accepted_records, parse_lines
from shopclock.sources.tables import read_table

SOURCES = ("business", "review")

# The export capitalises weekday names. Casting to HOURS_TYPE renames the fields by position.
EXPORT_HOURS_TYPE = (
    "struct<" + ", ".join(f"{day.capitalize()}: string" for day in WEEKDAYS) + ">"
)

# Only the fields that the reports use. Review text and other fields are skipped during parsing.
BUSINESS_FORMAT = RecordFormat(
    fields={
        "business_id": "string",
        "is_open": "bigint",
        "state": "string",
        "city": "string",
        "postal_code": "string",
        "hours": EXPORT_HOURS_TYPE,
    },
    strict=("is_open", "hours"),
)
REVIEW_FORMAT = RecordFormat(
    fields={"review_id": "string", "business_id": "string", "cool": "bigint"},
    strict=("cool",),
)

# All fields, for ingesting the export into tables.
FULL_BUSINESS_FORMAT = RecordFormat(
    fields={
        "business_id": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "latitude": "double",
        "longitude": "double",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "bigint",
        "categories": "string",
        "hours": EXPORT_HOURS_TYPE,
        "attributes": "map<string, string>",
    },
    strict=("is_open", "hours"),
    required=("business_id",),
)
ATTRIBUTES_FORMAT = replace(
    FULL_BUSINESS_FORMAT,
    fields={
        key: FULL_BUSINESS_FORMAT.fields[key]
        for key in ("business_id", "is_open", "hours", "attributes")
    },
)
FULL_REVIEW_FORMAT = RecordFormat(
    fields={
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "text": "string",
        "date": "string",
    },
    strict=("cool",),
    required=("review_id",),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column. A bare carriage return is not a line separator."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read businesses with non-null hours, including closed ones and duplicates. Invalid lines are skipped.

    Columns: business_id, is_open (boolean), state, city, postal_code, hours.
    """
    records = get_accepted_records(
        parse_lines(read_lines(spark, path), BUSINESS_FORMAT)
    )
    return _to_listings(records.filter("hours IS NOT NULL"))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews as review_id, business_id and cool, including duplicates. Invalid lines are skipped."""
    return get_accepted_records(parse_lines(read_lines(spark, path), REVIEW_FORMAT))


def read_cool_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of :func:`read_reviews` that have at least one cool vote.

    Most reviews have none, and a regex prefilter on the raw line is much faster than parsing it.
    Lines whose key may contain Unicode escapes are always parsed.
    """
    line = col("line")
    candidates = read_lines(spark, path).filter(
        line.rlike(r'"cool"\s*:\s*[1-9]') | line.rlike(r"\\u006")
    )
    return get_accepted_records(parse_lines(candidates, REVIEW_FORMAT)).filter(
        "cool > 0"
    )


def get_latest_businesses(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted record per business, from numbered lines parsed with ``FULL_BUSINESS_FORMAT``."""
    latest = latest_per_key(
        get_accepted_records(parsed, "line_id"), ["business_id"], ["line_id"]
    ).drop("line_id")
    attributes = map_from_entries(json_text.last_entries(col("attributes")))
    return _to_listings(latest).withColumn("attributes", attributes)


def get_latest_attributes(lines: DataFrame) -> DataFrame:
    """Explode each business's latest accepted record into one row per non-null attribute.

    Columns: business_id, attribute, text, is_string.
    """
    type_skeleton = from_json(
        json_text.to_type_skeleton(col("line")), "attributes string"
    )["attributes"]
    parsed = parse_lines(
        lines.withColumn("marks", from_json(type_skeleton, "map<string, string>")),
        ATTRIBUTES_FORMAT,
    )
    latest = latest_per_key(
        get_accepted_records(parsed, "line_id", "marks"), ["business_id"], ["line_id"]
    )

    def build_attribute(entry: Column, type_marker: Column) -> Column:
        is_string = json_text.has_type(type_marker["value"], "string").alias(
            "is_string"
        )
        return struct(
            entry["key"].alias("attribute"), entry["value"].alias("text"), is_string
        )

    entries, type_markers = (
        json_text.last_entries(col(name)) for name in ("attributes", "marks")
    )
    return latest.select(
        "business_id", inline_outer(zip_with(entries, type_markers, build_attribute))
    ).filter("text IS NOT NULL")


def get_latest_reviews(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted record per review, from numbered lines parsed with ``FULL_REVIEW_FORMAT``."""
    latest = latest_per_key(
        get_accepted_records(parsed, "line_id"), ["review_id"], ["line_id"]
    ).drop("line_id")
    return latest.withColumn("date", utc.parse(col("date")))


def read_archived_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the numbered lines of ``<source>.json`` from the table ``<source>_lines``."""
    return read_table(spark, data_dir, f"{source}_lines")


def unpack_export(
    spark: SparkSession, data_dir: str, source: str, export_dir: str
) -> str:
    """Write the lines archived in the table ``<source>_lines`` back out as ``<source>.json``.

    Readers strip a byte-order mark (BOM) at the start of a file, and any line may start a part file.
    Lines that begin with a BOM are prefixed with a space so they stay invalid regardless of position.
    """
    path = f"{export_dir}/{source}.json"
    line = col("line")
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit(" "), line)).otherwise(
        line
    )
    read_archived_lines(spark, data_dir, source).select(bom_safe_line).write.text(path)
    return path


def _to_listings(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"is_open": col("is_open") != 0, "hours": col("hours").cast(HOURS_TYPE)}
    )
