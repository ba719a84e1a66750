"""Schemas and readers for the six Parquet tables. Each is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shopclock.domain import HOURS_TYPE

_LINES_SCHEMA = "line_id bigint, line string"

# Explicit schemas avoid reading file footers during planning, and streaming sources require them.
SCHEMAS = {
    "businesses": f"""
        business_id string, name string, address string, city string, state string, postal_code string,
        latitude double, longitude double, stars double, review_count bigint, is_open bigint,
        attributes struct<
            alcohol: string, wifi: string, noise_level: string, price_range: string,
            good_for_kids: string, by_appointment_only: string, business_parking: string>,
        categories string, hours {HOURS_TYPE}""",
    "reviews": """
        review_id string, user_id string, business_id string, stars double,
        useful bigint, funny bigint, cool bigint, text string, date timestamp, received_at timestamp""",
    "business_updates": f"""
        update_id bigint, business_id string, changed_at timestamp, received_at timestamp,
        is_deleted boolean, name string, city string, state string, postal_code string,
        is_open bigint, hours {HOURS_TYPE}""",
    "vote_updates": """
        update_id bigint, review_id string, counted_at timestamp, received_at timestamp,
        useful bigint, funny bigint, cool bigint""",
    "business_lines": _LINES_SCHEMA,
    "review_lines": _LINES_SCHEMA,
}

# Approximate micro-batch size when processing a backlog. The default amounts to a few tasks per core.
BYTES_PER_BATCH_SETTING = "spark.shopclock.bytesPerBatch"
DEFAULT_BATCH_BYTES_PER_CORE = 512 * 1024**2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's existing and new files. Like a batch read, this fails if the table does not exist."""
    schema = read_table(spark, data_dir, table).schema
    default_max_bytes = (
        DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    max_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(default_max_bytes))
    # With the default maxFileAge, Spark would skip new files dated over a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
