"""Data quality checks on the raw JSON Lines export: invalid lines, duplicates and schema drift."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from shopclock.functions import json_text
from shopclock.functions.evaluation import evaluate_once, prevent_inlining
from shopclock.runtime import generate_run_dir
from shopclock.sinks.csv_reports import write_csv
from shopclock.sinks.parquet_tables import overwrite_table
from shopclock.sources.exports import (
    BUSINESS_FORMAT,
    REVIEW_FORMAT,
    SOURCES,
    read_archived_lines,
)
from shopclock.sources.json_lines import parse_lines, get_rejected_lines

logger = logging.getLogger(__name__)

_FORMATS = {"business": BUSINESS_FORMAT, "review": REVIEW_FORMAT}

FUNNEL_OUTCOMES = {
    "business": (
        "blank",
        "rejected",
        "no_hours",
        "not_open",
        "has_sunday",
        "candidate",
    ),
    "review": ("blank", "rejected", "not_cool", "no_candidate", "counted"),
}


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every export line that the readers reject, with its position and rejection reason.

    The lines are written to ``quarantine.parquet``. Counts per source and reason are logged and
    written to ``quarantine-counts.csv``.
    """
    run_dir = output_dir or generate_run_dir(spark, "quarantine")
    rejected = reduce(
        DataFrame.union,
        (
            get_rejected_lines(_read_parsed_lines(spark, data_dir, source))
            for source in SOURCES
        ),
    )
    quarantined = overwrite_table(
        rejected.select("source", "line_id", "reason", "field", "line"),
        f"{run_dir}/quarantine.parquet",
    )
    counts = quarantined.groupBy("source", "reason").agg(count("*").alias("line_count"))
    report = write_csv(counts, f"{run_dir}/quarantine-counts.csv")
    # Safe to collect: two sources and two reasons give at most four rows.
    for source, reason, line_count in report.read(spark).collect():
        logger.info("rejected %d %s lines: %s", line_count, source, reason)
    return quarantined


def report_input_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export lines filtered out at each stage of the coolest-business report.

    Each line is assigned the first matching outcome, so a source's counts sum to its total line count.
    """
    invalid_stage = when(col("reason") == "blank", "blank").when(
        isnotnull("reason"), "rejected"
    )
    stage_exprs = {
        "business": invalid_stage.when(isnull("record.hours"), "no_hours")
        .when(zeroifnull("record.is_open") == 0, "not_open")
        .when(isnotnull("record.hours.Sunday"), "has_sunday")
        .otherwise("candidate"),
        "review": invalid_stage.when(col("record.cool") > 0, "cool").otherwise(
            "not_cool"
        ),
    }
    classified_dfs = (
        _read_parsed_lines(spark, data_dir, source).select(
            "source", stage_expr.alias("stage"), "record.business_id"
        )
        for source, stage_expr in stage_exprs.items()
    )
    stage = col("stage")
    business_id = col("business_id")
    # Pre-aggregate per business so that each window partition has only a few rows.
    per_business = (
        reduce(DataFrame.union, classified_dfs)
        .withColumn("business_id", when(stage.isin("candidate", "cool"), business_id))
        .groupBy("source", "stage", "business_id")
        .agg(count("*").alias("lines"))
    )
    has_candidate = business_id.isNotNull() & bool_or(stage == "candidate").over(
        Window.partitionBy(business_id)
    )
    outcome = (
        when(stage != "cool", stage)
        .when(has_candidate, "counted")
        .otherwise("no_candidate")
    )
    return (
        per_business.select("source", outcome.alias("outcome"), "lines")
        .unionByName(_build_zero_outcome_counts(spark))
        .groupBy("source", "outcome")
        .agg(F.sum("lines").alias("line_count"))
    )


def duplicate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business ids in the export; ``distinct_lines`` above 1 indicates conflicting versions.

    Lines are compared by SHA-256 digest, so only 32 bytes are shuffled instead of the full line.
    """
    record = json_text.parse_object(col("line"), "struct<business_id: variant>")
    return (
        read_archived_lines(spark, data_dir, "business")
        .withColumn("id", prevent_inlining(record["business_id"]))
        .filter(schema_of_variant("id") == "STRING")
        .groupBy(col("id").cast("string").alias("business_id"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(unhex(sha2("line", 256))).alias("distinct_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter("line_count > 1")
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's schema by counting lines per field and JSON type in the top two nesting levels.

    Lines that differ only in their values share a type skeleton. Skeletons are counted first, so
    only the distinct ones are exploded into fields.
    """

    def parse_entries(json: Column) -> Column:
        return evaluate_once(
            from_json(json, "map<string, string>"), json_text.last_entries
        )

    def build_field(parent: Column, field: Column, type_marker: Column) -> Column:
        return struct(
            parent.alias("parent"), field.alias("field"), type_marker.alias("mark")
        )

    line = col("line")
    name = col("key")
    value = col("value")
    top_level = array(build_field(lit(None).cast("string"), name, value))
    children = transform(
        parse_entries(value),
        lambda child: build_field(name, child["key"], child["value"]),
    )
    fields = when(
        json_text.has_type(value, "object"), concat(top_level, children)
    ).otherwise(top_level)
    return (
        reduce(DataFrame.union, (_lines(spark, data_dir, source) for source in SOURCES))
        .filter(json_text.parse_object(line, "struct<>").isNotNull())
        .groupBy("source", json_text.to_type_skeleton(line).alias("outline"))
        .agg(count("*").alias("lines"))
        .select("source", "lines", inline(parse_entries(col("outline"))))
        .select("source", "lines", inline(fields))
        .groupBy(
            "source",
            "parent",
            "field",
            json_text.type_name(col("mark")).alias("json_type"),
        )
        .agg(F.sum("lines").alias("line_count"))
    )


def _lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_archived_lines(spark, data_dir, source).withColumn(
        "source", lit(source)
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return parse_lines(_lines(spark, data_dir, source), _FORMATS[source])


def _build_zero_outcome_counts(spark: SparkSession) -> DataFrame:
    zero_counts = (
        struct(lit(source), lit(outcome), lit(0))
        for source, outcomes in FUNNEL_OUTCOMES.items()
        for outcome in outcomes
    )
    return spark.tvf.inline(array(*zero_counts)).toDF("source", "outcome", "lines")
