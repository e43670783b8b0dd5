"""Exact arithmetic, so that sums and rounding are deterministic regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    concat,
    exp,
    lit,
    pmod,
    raise_error,
    when,
)

MONEY_TYPE = "decimal(18,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _as_decimal(value: Column, data_type: str) -> Column:
    """Cast to decimal, raising on NaN, infinity or overflow so such values aren't silently dropped from aggregates."""
    range_error = raise_error(
        concat(value.cast("string"), lit(f" is outside the range of {data_type}"))
    )
    return coalesce(value.try_cast(data_type), when(value.isNotNull(), range_error))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half up."""
    return (_as_decimal(amount, MONEY_TYPE) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY_TYPE`` amount."""
    return (cents.cast("decimal(20,0)") * lit("0.01").cast("decimal(2,2)")).cast(
        MONEY_TYPE
    )


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers exactly and round half away from zero. Return null unless the denominator is positive."""
    scale_factor = 10**digits
    dividend = numerator.cast("long")
    divisor = denominator.cast("long")
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0,
        call_function(
            "div", dividend * (2 * scale_factor) + rounding_offset, divisor * 2
        )
        / scale_factor,
    )


def exact_sum(value: Column, digits: int) -> Column:
    """Sum a double column as decimals to avoid floating-point error, then round half up."""
    return F.round(F.sum(_as_decimal(value, "decimal(28,10)")), digits).cast("double")


def exact_mean(value: Column, digits: int) -> Column:
    """Average a double column as decimals to avoid floating-point error, then round half up."""
    return F.round(avg(_as_decimal(value, "decimal(28,15)")), digits).cast("double")


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-log_odds))
