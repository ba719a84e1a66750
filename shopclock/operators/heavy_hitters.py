"""Find the keys that account for a large share of a total, without shuffling the long tail."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from shopclock.runtime import checkpoint

# Number of rows a task buffers before merging them into its sketch.
ROWS_PER_FOLD = 500_000


def heavy_hitters(df: DataFrame, key: str, weight_col: str, share: float) -> DataFrame:
    """Return each heavy hitter's ``key``, an ``estimate`` of its summed weight, and the exact overall ``total``.

    ``key`` must be a string column and ``weight_col`` must hold positive integers. Every key with at
    least ``share`` of the total is returned, and none with less than ``share / 2``. Estimates
    undercount by at most ``share / 2`` of the total.

    Each task maintains a weighted Misra-Gries sketch of ``2 / share`` counters. Their errors are at
    most additive when the sketches are merged (Agarwal et al., "Mergeable Summaries", 2012).
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], not {share}")
    capacity = math.ceil(2 / share)
    schema = pa.schema([("key", pa.string()), ("amount", pa.int64())])

    def compact_counters(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(batches, schema)
            .group_by("key", use_threads=False)
            .aggregate([("amount", "sum")])
        )
        weights = sums["amount_sum"]
        if len(sums) > capacity:
            weights = pc.subtract(weights, weights.sort("descending")[capacity])
        return (
            pa.table([sums["key"], weights], schema=schema)
            .filter(pc.greater(weights, 0))
            .to_batches()
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, total = [], 0
        for batch in batches:
            total += pc.sum(batch["amount"]).as_py()
            counters.append(batch.cast(schema))
            if sum(map(len, counters)) > capacity + ROWS_PER_FOLD:
                counters = compact_counters(counters)
        yield from compact_counters(counters)
        yield pa.record_batch([[None], [total]], schema=schema)

    weighted_keys = df.select(key, weight_col).toDF("key", "amount")
    sketches = checkpoint(
        weighted_keys.mapInArrow(sketch_partition, "key string, amount bigint")
    )
    is_total = isnull("key")
    total = lit(sketches.filter(is_total).agg(F.sum("amount")).first()[0]).cast(
        "bigint"
    )
    return (
        sketches.filter(~is_total)
        .groupBy(col("key").alias(key))
        .agg(F.sum("amount").alias("estimate"), total.alias("total"))
        .filter(col("estimate") >= total * (share / 2))
    )
