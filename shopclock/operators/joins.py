"""Null-safe joins, Bloom filter joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from shopclock.runtime import get_shuffle_partitions

SALT_COLUMN = "_slice"

# Groups with more rows than this are salted so that the join is spread over several tasks.
ROWS_PER_SALT_CONF = "spark.shopclock.rowsPerSlice"
DEFAULT_ROWS_PER_SALT = 1000

# Enough salts per shuffle partition to distribute even the largest group evenly.
MAX_SLICES_PER_PARTITION = 32

# Caps the broadcast list of skewed keys. A key that exceeds the cap is joined unsalted,
# and accounts for less than 1 / MAX_SLICED_GROUPS of the rows.
MAX_SLICED_GROUPS = 10_000

# Caps the broadcast Bloom filter size. The false positive rate is 1% at 5 million keys and over 50% at 50 million.
BLOOM_FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``right``, which may contain duplicate keys."""
    return join_null_safe(rows, right.select(*keys).distinct(), keys, "left_semi")


def bloom_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate :func:`semi_join` without shuffling ``rows``, allowing false positives. Key types must match."""
    return _join_bloom_filter(rows, right, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of :func:`bloom_semi_join`, also without shuffling ``rows``."""
    return _join_bloom_filter(rows, right, keys, "left_anti")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` are not in ``right``. Scans ``rows`` twice to avoid shuffling most of them."""
    false_positives = join_null_safe(
        bloom_semi_join(rows, right, keys), right.select(*keys), keys, "left_anti"
    )
    return bloom_anti_join(rows, right, keys).union(false_positives)


def _join_bloom_filter(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` against a blocked Bloom filter built from the keys of ``right``.

    Each key sets three bits in one 64-bit word, and only the non-zero words are broadcast.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str = "business_id",
) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per group, salting skewed keys to avoid straggler tasks.

    ``size`` names the column of ``summary`` that holds each group's approximate row count. Only
    skewed groups are salted, so small groups cost no more than in a plain join.

    To drop groups, filter the result rather than ``summary``: a skewed group missing from the
    summary would not be salted. Spark still pushes such a filter down below the join.
    """
    salted = assign_slices(rows, summary, keys, size, spread_by)
    return join_null_safe(
        salted, replicate_for_salts(summary, size), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def assign_slices(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Assign each row a salt by hashing ``spread_by``. Rows in small groups always get salt 0."""
    skewed_keys = (
        summary.filter(salt_count(summary, size) > 1)
        .orderBy(desc(size), *keys)
        .limit(MAX_SLICED_GROUPS)
        .select(*keys, salt_count(summary, size).alias("_slices"))
    )
    return (
        join_null_safe(rows, broadcast(skewed_keys), keys, "left")
        .withColumn(SALT_COLUMN, pmod(xxhash64(spread_by), coalesce("_slices", lit(1))))
        .drop("_slices")
    )


def replicate_for_salts(summary: DataFrame, size: str) -> DataFrame:
    """Replicate each group's row for every salt that :func:`assign_slices` may have assigned."""
    return summary.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), salt_count(summary, size) - 1))
    )


def salt_count(rows: DataFrame, size: str) -> Column:
    """Return the number of salts for a group whose row count is in the column ``size``."""
    rows_per_salt = int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT))
    )
    max_salts = MAX_SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return least(greatest(ceil(col(size) / rows_per_salt), lit(1)), lit(max_salts))
