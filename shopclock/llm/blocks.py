"""Shuffle billions of small records by packing them into a small number of rows.

Spark's per-row overhead would dominate operators that work per word or per phrase, so they group
documents into *blocks* of bounded size. A block sends all its records for one hash range (a *bucket*)
as a single row of packed arrays (a *message*). Spark shuffles the messages by destination address.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from shopclock.llm.arrays import unflatten_bytes, flatten_bytes, run_starts
from shopclock.llm.columns import utf8_bytes
from shopclock.operators.joins import bloom_semi_join, bloom_anti_join
from shopclock.runtime import checkpoint_as_table, get_shuffle_partitions

BLOCK_BYTES = 8 << 20

# To avoid skew, rows with the same id and text are salted if their total size exceeds this fraction of a block.
_HOT_KEY_SHARE = 1 / 16
_COPIES_PER_RUN = 10_000


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of ``block_bytes`` blocks needed. Row size includes the id, so empty documents count too."""
    return _count_blocks_by_size(docs, _row_bytes(), block_bytes)


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text")
    )


def group_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Return ``doc_id``, binary ``text`` and ``block`` grouped by block, along with the number of blocks.

    Duplicate texts are distributed like other documents, even if their ids are equal or null. All uses
    of the result within one query reuse the same exchange, so the texts are shuffled only once.
    """
    df = select_ids_and_bytes(docs).withColumn("row_hash", xxhash64("doc_id", "text"))
    key_sizes = checkpoint_as_table(
        df.groupBy("row_hash").agg(
            F.sum(_row_bytes()).alias("bytes"), count("*").alias("copies")
        )
    )
    num_blocks = max(
        _count_blocks_by_size(key_sizes, col("bytes"), block_bytes),
        get_shuffle_partitions(docs.sparkSession),
    )
    hot_keys = key_sizes.filter(
        (col("copies") > 1) & (col("bytes") > int(_HOT_KEY_SHARE * block_bytes))
    )
    if not hot_keys.isEmpty():
        numbered = _number_duplicates(bloom_semi_join(df, hot_keys, ["row_hash"]))
        salted = numbered.withColumn("row_hash", xxhash64("row_hash", "copy")).drop(
            "copy"
        )
        df = bloom_anti_join(df, hot_keys, ["row_hash"]).unionByName(salted)
    block = pmod("row_hash", lit(num_blocks)).cast("int").alias("block")
    return df.select("doc_id", "text", block).groupBy("block"), num_blocks


def _row_bytes() -> Column:
    return octet_length(utf8_bytes()).cast("long") + 8


def _count_blocks_by_size(df: DataFrame, size: Column, block_bytes: int) -> int:
    return math.ceil((df.agg(F.sum(size)).first()[0] or 1) / block_bytes)


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers identical rows from 0.

    Duplicates are counted and then re-expanded in chunks, so no single task receives them all. Unlike
    random salts, the numbers are deterministic across task retries.
    """
    last_index = col("count") - 1
    chunks = (
        df.groupBy(*df.columns)
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_RUN)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "first")
    )
    copy_indices = sequence(
        "first", least(col("first") + _COPIES_PER_RUN - 1, last_index)
    )
    return chunks.select(*df.columns, explode(copy_indices).alias("copy"))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes by their upper 32 bits, so sorted hashes map to sorted buckets."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).astype(np.int32)


class MessageCodec:
    """Codec for one message type: rows of ``address``, ``sender`` and one packed array per record field."""

    def __init__(self, **fields: DTypeLike) -> None:
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["address int", "sender int", *(f"{name} binary" for name in fields)]
        )

    def pack(self, sender: int, addresses: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Pack records into one message per distinct address, preserving their order within each message."""
        order = np.argsort(addresses, kind="stable")
        starts = run_starts(addresses[order])
        offsets = np.append(starts, len(order))
        senders = np.full(len(starts), sender, np.int32)
        messages = {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": senders,
        }
        for (name, dtype), values in zip(self.fields.items(), fields, strict=True):
            messages[name] = unflatten_bytes(
                values[order].astype(dtype, copy=False).view(np.uint8),
                offsets * dtype.itemsize,
            )
        return pa.table(messages)

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, ...]:
        """Unpack messages into an array of each record's sender, followed by one array per field."""
        fields = []
        for name, dtype in self.fields.items():
            data, offsets = flatten_bytes(messages[name])
            fields.append(data.view(dtype))
        return (
            np.repeat(
                messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
            ),
            *fields,
        )


class TextMessageCodec(MessageCodec):
    """Codec for messages whose first field is text.

    The text is compressed with Zstandard because Spark's default shuffle codec does no entropy coding.
    """

    def pack(self, sender: int, addresses: np.ndarray, *fields: np.ndarray) -> pa.Table:
        return self._recode(
            super().pack(sender, addresses, *fields),
            zstandard.ZstdCompressor().compress,
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, ...]:
        return super().unpack(
            self._recode(messages, zstandard.ZstdDecompressor().decompress)
        )

    def _recode(
        self, messages: pa.Table, convert: Callable[[bytes], bytes]
    ) -> pa.Table:
        text_field = next(iter(self.fields))
        converted = pa.array(
            map(convert, messages[text_field].to_pylist()), pa.binary()
        )
        return messages.set_column(
            messages.schema.get_field_index(text_field), text_field, converted
        )
