"""Plain Parquet tables, either overwritten by each run or appended to by each micro-batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopclock.sinks.folders import list_completed_dirs


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``rows`` as Parquet, overwriting any existing or partial output.

    Regardless of session config, all old partitions are removed and a ``_SUCCESS`` marker is written.
    """
    required_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer = rows.write.mode("overwrite").options(**(options or {}), **required_options)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    write_folder(rows, path, partition_by)
    return read_parquet_dirs(rows.sparkSession, [path], rows.schema).select(
        *rows.columns
    )


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to the table at ``path`` idempotently: replaying a ``batch_id`` overwrites that batch."""
    write_folder(rows, f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all completed batches written by :func:`append_batch`."""
    return read_parquet_dirs(
        spark, [f"{path}/{name}" for name in list_completed_dirs(spark, path)], schema
    )
