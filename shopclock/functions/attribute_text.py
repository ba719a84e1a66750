"""Parse the export's attribute strings: a scalar such as ``True`` or ``u'dry'``, or a dictionary of scalars."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    when,
    zip_with,
)

from shopclock.functions.evaluation import evaluate_once
from shopclock.functions.json_text import deduplicate_keys_keep_last

_SCALAR = r" *+(u?'[^'\\]*+'|[A-Za-z0-9]++) *+"
_ENTRY = f"{_SCALAR}:{_SCALAR}"
_DICTIONARY = rf" *+\{{(?:{_ENTRY}(?:,{_ENTRY})*+| *+)\}} *+"


def decode(text: Column) -> Column:
    """Parse the text into an array of unquoted ``(key, value)`` structs, or null if it is malformed.

    A standalone scalar has a null key. Duplicate keys keep their last value, and entries whose value
    is an unquoted ``None`` are dropped.
    """

    def build_entry(key: Column, value: Column) -> Column:
        return struct(
            _strip_quotes(key).alias("key"),
            _strip_quotes(nullif(value, lit("None"))).alias("value"),
        )

    keys, values = (regexp_extract_all(text, lit(_ENTRY), group) for group in (1, 2))
    dict_entries = evaluate_once(
        zip_with(keys, values, build_entry),
        lambda entries: deduplicate_keys_keep_last(entries, entries["key"]),
    )
    scalar_entries = array(build_entry(lit(None), trim(text)))
    entries = when(text.rlike(rf"^{_SCALAR}\z"), scalar_entries).when(
        text.rlike(rf"^{_DICTIONARY}\z"), dict_entries
    )
    return F.filter(entries, lambda entry: entry["value"].isNotNull())


def _strip_quotes(scalar: Column) -> Column:
    return regexp_replace(scalar, r"^u?'|'\z", "")
