"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count, struct

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def utf8_bytes(text_col: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def word_count(text_col: str = "text") -> Column:
    """Count the words in the text column, delimited by ASCII whitespace. Null text has a count of zero."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap_rows(wrapped: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows` and add ``result_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")
