"""Partition a corpus into shards of nearly equal byte size, clustered by metadata with a k-d tree.

Each node is split at the byte-weighted median of the dimension with the widest range. A node with an odd
shard count is split in proportion to its children's shard counts. Medians are exact: they are refined for
all nodes of a level at once, using distributed histograms over a table that excludes the texts.
Only the tree, a few numbers per shard, is collected and broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from shopclock.llm.columns import as_column, unwrap_rows, utf8_bytes, wrap_rows
from shopclock.llm.ordering import total_before
from shopclock.operators.joins import join_group_summary, join_null_safe
from shopclock.runtime import IterationCheckpoint, checkpoint_as_table

MAX_SHARDS = 1 << 20

# Duplicates of a text always stay in one shard if their total size is at most this fraction of a shard.
WHOLE_GROUP_SHARE = 0.01

# A point's sort key within a node (``place``) packs its coordinate, text hash and id hash into one long.
_COORDINATE_BITS = 16
_TEXT_BITS = 26
_COPY_BITS = 20
# Histogram bins per node. Points are aggregated into these before reaching a single task, whatever the node's size.
_BINS = 1024


@dataclass(frozen=True)
class _Split:
    """State of the median search for one node. The node's shard ids start at ``shard``."""

    shard: int
    left_shards: int
    dimension: int
    wanted: int  # target size of the left child in bytes
    low: int  # low and high are inclusive bounds on the median's sort key
    high: int
    below: int = 0  # total bytes with a sort key below ``low``
    first_right: int = -1  # first sort key of the right child, or -1 until found


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return ``doc_id``, ``size`` (UTF-8 text bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` per input row.

    The shard count is ``shards``, or by default enough for about ``target_bytes`` each. ``slot`` is a contiguous
    0-based row index within a shard, in a deterministic pseudo-random order. Numeric ``dimensions`` are min-max
    scaled, and others are ordered by hash, so that equal values are co-located. Rows with duplicate text
    use the metadata of the one with the smallest id and share a shard, unless their total size exceeds both the
    largest document and 1% of a shard, and a median falls among them.

    Null text is treated as empty. Null, NaN and infinite numbers are treated as a dimension's minimum. Ties are
    broken by hashes of text and id, so only rows equal in both can't be split. With too few rows, some
    shards stay empty. Other columns are ignored.
    """
    if not dimensions or target_bytes < 1:
        raise ValueError("sharding needs a dimension and a positive target_bytes")
    dimension_cols = list(map(as_column, dimensions))
    numeric_values = array(
        *(
            _as_number(column, field.dataType)
            for column, field in zip(
                dimension_cols, docs.select(*dimension_cols).schema
            )
        )
    )
    checkpoint = IterationCheckpoint()
    metadata = checkpoint.advance(
        docs.select(
            "doc_id",
            (octet_length(utf8_bytes()).cast("long") + 1).alias("size"),
            crc32(utf8_bytes()).alias("text_crc32"),
            xxhash64(utf8_bytes()).alias("text_hash"),
            numeric_values.alias("numbers"),
        )
    )
    size_aggregates = F.sum("size").alias("bytes"), F.max("size").alias("largest")
    stats = metadata.agg(
        *size_aggregates, *_min_max_aggregates("numbers", len(dimension_cols))
    ).first()
    shards = math.ceil((stats.bytes or 1) / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")

    max_unsplit_bytes = max(
        stats.largest or 0, WHOLE_GROUP_SHARE * (stats.bytes or 0) / shards
    )
    points = checkpoint.advance(
        _to_points(metadata, stats.lows, stats.highs, max_unsplit_bytes)
    )
    shard_counts = {0: shards}
    while splits := _find_medians(
        points, _choose_dimensions(points, shard_counts, len(dimension_cols))
    ):
        goes_right = col("place") >= col("first_right")
        shard = col("shard") + when(goes_right, col("left_shards")).otherwise(0).cast(
            "int"
        )
        points = checkpoint.advance(
            _join_splits(points, splits, "left")
            .withColumn("shard", shard)
            .select(*points.columns)
        )
        shard_counts = {
            **{split.shard: split.left_shards for split in splits},
            **{
                split.shard
                + split.left_shards: shard_counts[split.shard]
                - split.left_shards
                for split in splits
            },
        }

    hashed = points.withColumn("draw", xxhash64("doc_id", "text_crc32"))
    numbered = total_before(hashed, "shard", "draw", lit(1), "doc_id")
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` to the new directory ``path``, one file per shard, using the output of :func:`assign_shards`.

    Rows are sorted by slot, and duplicate rows are adjacent. An existing ``shard`` column is overwritten.
    """
    join_keys = ["doc_id", "text_crc32"]
    unique_assignments = (
        assignments.groupBy(*join_keys)
        .agg(F.min(struct("shard", "slot")).alias("place"))
        .select(*join_keys, "place.*")
    )
    assigned_docs = join_null_safe(
        wrap_rows(docs, doc_id=col("doc_id"), text_crc32=crc32(utf8_bytes())),
        unique_assignments,
        join_keys,
    )
    sorted_docs = assigned_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    unwrap_rows(sorted_docs, shard=col("shard")).write.partitionBy("shard").parquet(
        path
    )


def _as_number(value: Column, data_type: DataType) -> Column:
    number = (value if isinstance(data_type, NumericType) else xxhash64(value)).cast(
        "double"
    )
    return when(F.abs(number) < math.inf, number)


def _min_max_aggregates(column: str, num_dimensions: int) -> list[Column]:
    """Build the element-wise minimum (``lows``) and maximum (``highs``) aggregates of an array column."""
    agg_funcs = {"lows": F.min, "highs": F.max}
    return [
        array(*(agg_func(col(column)[i]) for i in range(num_dimensions))).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def _scale_to_coordinate(
    number: Column, low: float | None, high: float | None
) -> Column:
    normalized = coalesce(try_divide(number - low, lit(high) - low), lit(0))
    return floor(normalized * (2**_COORDINATE_BITS - 1))


def _to_points(
    metadata: DataFrame, lows: list[float], highs: list[float], max_unsplit_bytes: float
) -> DataFrame:
    """Compute integer ``coordinates`` and a ``tie_break`` for each row, and assign all rows to the root node."""
    text_groups = checkpoint_as_table(
        metadata.groupBy("text_hash").agg(
            count("*").alias("copies"),
            F.sum("size").alias("group_bytes"),
            F.min(struct("doc_id", "numbers"))["numbers"].alias("group_numbers"),
        )
    )
    coordinates = [
        _scale_to_coordinate(col("group_numbers")[i], *bounds)
        for i, bounds in enumerate(zip(lows, highs))
    ]
    duplicate_salt = when(
        col("group_bytes") > max_unsplit_bytes,
        pmod(xxhash64("doc_id"), lit(2**_COPY_BITS)),
    )
    tie_break = shiftleft(
        pmod("text_hash", lit(2**_TEXT_BITS)), _COPY_BITS
    ) + duplicate_salt.otherwise(0)
    return join_group_summary(
        metadata, text_groups, ["text_hash"], size="copies", spread_by="doc_id"
    ).select(
        *("doc_id", "size", "text_crc32"),
        array(*coordinates).alias("coordinates"),
        tie_break.alias("tie_break"),
        lit(0).alias("shard"),
    )


def _choose_dimensions(
    points: DataFrame, shard_counts: dict[int, int], num_dimensions: int
) -> list[_Split]:
    """Initialize a split on the widest dimension of each non-empty node that spans multiple shards.

    ``shard_counts`` maps each node's first shard id to its number of shards.
    """
    if max(shard_counts.values()) == 1:
        return []
    splits, tie_bits = [], _TEXT_BITS + _COPY_BITS
    node_stats = points.groupBy("shard").agg(
        F.sum("size").alias("bytes"),
        *_min_max_aggregates("coordinates", num_dimensions),
    )
    for node in node_stats.collect():
        if (shards := shard_counts.get(node.shard, 1)) > 1:
            widest_dim = max(
                range(num_dimensions), key=lambda i: node.highs[i] - node.lows[i]
            )
            low = node.lows[widest_dim] << tie_bits
            high = ((node.highs[widest_dim] + 1) << tie_bits) - 1
            splits.append(
                _Split(
                    node.shard,
                    shards // 2,
                    widest_dim,
                    node.bytes * (shards // 2) // shards,
                    low,
                    high,
                )
            )
    return splits


def _find_medians(points: DataFrame, splits: list[_Split]) -> list[_Split]:
    """Repeatedly narrow each split's range to the histogram bin containing its median, until one sort key remains."""
    splits_by_shard = {split.shard: split for split in splits}
    while pending_splits := [
        split for split in splits_by_shard.values() if split.first_right < 0
    ]:
        median_bins = (
            _join_splits(points, pending_splits, "inner")
            .filter("place BETWEEN low AND high")
            .withColumn(
                "bin", expr(f"(place - low) div ((high - low) div {_BINS} + 1)")
            )
            .groupBy("shard", "wanted", "below", "bin")
            .agg(
                F.sum("size").alias("bytes"),
                F.min("place").alias("low"),
                F.max("place").alias("high"),
            )
            .withColumn(
                "through",
                col("below")
                + F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin")),
            )
            .filter("through - bytes <= wanted AND wanted < through")
        )
        for median_bin in median_bins.collect():
            split = replace(
                splits_by_shard[median_bin.shard],
                low=median_bin.low,
                high=median_bin.high,
                below=median_bin.through - median_bin.bytes,
            )
            if split.low == split.high:
                goes_left = (
                    median_bin.through - split.wanted < split.wanted - split.below
                )
                split = replace(split, first_right=split.low + goes_left)
            splits_by_shard[median_bin.shard] = split
    return list(splits_by_shard.values())


def _join_splits(points: DataFrame, splits: list[_Split], how: str) -> DataFrame:
    """Join each point to its node's split and add its sort key, ``place``.

    There are fewer than MAX_SHARDS splits, so they can be broadcast.
    """
    splits_df = points.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(split) for split in splits])
    )
    coordinate = get("coordinates", col("dimension").cast("int"))
    sort_key = shiftleft(coordinate, _TEXT_BITS + _COPY_BITS) + col("tie_break")
    return points.join(broadcast(splits_df), "shard", how).withColumn("place", sort_key)
