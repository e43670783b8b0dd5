"""Masking functions for sensitive data. Each takes a column and its type, so policies can use them interchangeably."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, right, sha2, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

MaskFunction = Callable[[Column, DataType], Column]

CARD_PREFIX = "XXXX-XXXX-XXXX-"
_STRING_TYPE = StringType()


def hashed(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Return the value's SHA-256 hex digest, which still works as a join or grouping key. Nulls are preserved."""
    return sha2(
        value if isinstance(data_type, BinaryType) else value.cast("string"), 256
    )


def last_four(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Return ``XXXXX`` plus the last four characters. Values short enough to be fully exposed are hashed instead."""
    text = value.cast("string")
    masked = concat(lit("XXXXX"), right(text, lit(4)))
    return when(length(text) > 4, masked).otherwise(hashed(value, data_type))


def card_number(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Mask all but the last four characters of a card number. Nulls are preserved."""
    return concat(lit(CARD_PREFIX), right(value.cast("string"), lit(4)))


def type_default(value: Column, data_type: DataType) -> Column:
    """Return the type's default (empty, zero, false or the epoch), which also hides whether the value was null."""
    match data_type:
        case StringType() | BinaryType():
            default_value = ""
        case NumericType() | BooleanType():
            default_value = 0
        case DateType() | TimestampType() | TimestampNTZType():
            default_value = "1970-01-01T00:00:00Z"
        case _:
            default_value = None
    return lit(default_value).cast(data_type)
