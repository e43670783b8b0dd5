"""Helpers that prevent repeated evaluation of an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate a column once per row, however often it is referenced downstream. Use only as a top-level projection.

    Catalyst's predicate pushdown inlines a projected expression at every reference in the filter. Generators are
    never inlined, so wrapping the expression in one prevents this.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if several conditional branches reference it."""
    return transform(array(value), func)[0]
