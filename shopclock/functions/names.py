"""Column expressions for user-entered text: city names, category lists and review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    trim,
    when,
)

# A word is a run of Unicode letters and combining marks.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC with Spark's bundled ICU library, avoiding a Python UDF.

    Spark treats Java calls as nondeterministic: select the result as a column before joining on it or aggregating it.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    # Skip ASCII, which is already NFC, and nulls, which ICU does not accept.
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Convert a name to Unicode NFC, lowercase and trim it, and collapse repeated spaces."""
    return regexp_replace(trim(lower(normalize_nfc(name))), " +", " ")


def parse_categories(categories: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries."""
    return array_remove(array_distinct(split(trim(categories), " *, *")), "")
