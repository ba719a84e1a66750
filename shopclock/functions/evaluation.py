"""Prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read the resulting column instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter that uses it, but never an exploded one.
    """
    return explode(array(value))
