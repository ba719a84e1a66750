"""Remove boilerplate: lines that many documents share, such as menus, footers and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shopclock.llm.columns import WHITE_SPACE, unwrap_rows, wrap_rows
from shopclock.operators.joins import join_group_summary, join_null_safe
from shopclock.runtime import checkpoint_as_table

# Use two hashes because a single 64-bit hash would collide across trillions of lines.
_LINE_KEYS = ["hash_a", "hash_b"]
# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEYS = ["doc_id", "text_hash"]


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, min_key_length: int = 1
) -> DataFrame:
    """Remove from every document the lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. Lines whose key has fewer than ``min_key_length`` code points are always kept.

    Returns every input row with its cleaned ``text``, ``n_lines`` (before removal) and ``n_dropped``, replacing
    input columns of those names. Null or empty text counts as one empty line and is left unchanged; text with
    all lines removed becomes empty. Rows with the same id count as one document, as do all rows with a null id.

    Lines are counted by 128-bit hash, and skewed line keys are salted. Only line positions are joined
    back to the documents, so the text is shuffled at most once.
    """
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    line_hashes = checkpoint_as_table(_hash_lines(wrapped, min_key_length))
    common_lines = checkpoint_as_table(
        line_hashes.groupBy(*_LINE_KEYS)
        .agg(
            count_distinct(struct("doc_id")).alias("documents"),
            count("*").alias("occurrences"),
        )
        .filter(col("documents") >= min_documents)
    )
    dropped_positions = (
        join_group_summary(
            line_hashes,
            common_lines,
            _LINE_KEYS,
            size="occurrences",
            spread_by="doc_id",
        )
        .groupBy(*_ROW_KEYS)
        .agg(collect_set("position").alias("dropped"))
    )
    joined = join_null_safe(wrapped, dropped_positions, _ROW_KEYS, "left").withColumn(
        "lines", _lines()
    )

    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return unwrap_rows(
        joined,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")


def _hash_lines(wrapped: DataFrame, min_key_length: int) -> DataFrame:
    return (
        wrapped.select(*_ROW_KEYS, posexplode(_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length(left("line", lit(min_key_length))) == min_key_length)
        .withColumn("key", _ascii_lower(col("line")))
        .select(
            *_ROW_KEYS,
            "position",
            xxhash64("key").alias("hash_a"),
            xxhash64(lit(1), "key").alias("hash_b")
        )
    )


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
