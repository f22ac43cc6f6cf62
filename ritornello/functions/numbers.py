"""Exact arithmetic for ratios, percentages and monetary amounts. Rounding is always half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullif,
    try_divide,
)

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return call_function("div", numerator, lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers or decimals and round to `scale` decimal places. Return null if the denominator is zero.

    Floating-point division can misround ties, and decimal division would round twice. Truncating the exact quotient
    to `scale + 1` places preserves the only digit that affects rounding.
    """
    unscaled = integer_divide(
        numerator * lit(Decimal(10 ** (scale + 1))), nullif(denominator, lit(0))
    )
    return F.round(unscaled * lit(Decimal(1).scaleb(-scale - 1)), scale)


def rounded_mean(total: Column, count: Column, result_type: str) -> Column:
    """Divide a total with up to two decimal places by a count and cast to a decimal type with a scale of at most 6.

    Three times as fast as `rounded_ratio`. The quotient has a scale of 20, which is sufficient for counts up to 10^13.
    """
    return (total.cast(TOTAL_TYPE) / count).cast(result_type)


def percent(part: Column, total: Column, scale: int) -> Column:
    return rounded_ratio(part * 100, total, scale)


def format_percent(part: Column, total: Column, scale: int) -> Column:
    """Format a ratio as a locale-independent percentage such as `6.3%`. Return null if `total` is zero."""
    return concat(percent(part, total, scale).cast("string"), lit("%"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def apply_share(amount: Column, share: Decimal) -> Column:
    """Multiply `amount` by `share` and round to the nearest cent."""
    return (amount * lit(share)).cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str, result_type: str = TOTAL_TYPE) -> Column:
    """Return an aggregate that sums the amounts, defaulting to 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(result_type)
