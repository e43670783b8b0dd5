"""Column functions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    greatest,
    lit,
    size,
    sqrt,
)


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def peak_index(vector: Column) -> Column:
    """Return the zero-based index of the largest component (argmax). Ties resolve to the lowest index."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Return whether the vector is non-zero, has the expected size and contains only finite values."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    max_abs = greatest(array_max(vector), -array_min(vector))
    # When the value is not found, array_contains returns null instead of false only if the array contains a null.
    has_no_null = array_contains(vector, float("inf")).eqNullSafe(False)
    return (
        has_no_null
        & (size(vector) == dimensions)
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
