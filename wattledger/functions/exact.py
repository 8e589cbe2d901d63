"""Deterministic arithmetic on meter values and monetary amounts, independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions import ColumnOrName, as_column


def to_thousandths(value: ColumnOrName) -> Column:
    """Scale a value with up to three decimals to an integer, e.g. kWh to Wh."""
    return (as_column(value) * 1000).cast("long")


def from_thousandths(thousandths: ColumnOrName) -> Column:
    """Convert integer thousandths to a decimal; the inverse of :func:`to_thousandths`."""
    return as_column(thousandths) * F.lit(Decimal("0.001"))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of three-decimal values as ``decimal(18,3)``.

    Summing integer thousandths is about twice as fast as summing high-precision decimals.
    """
    return from_thousandths(F.sum(to_thousandths(value))).cast("decimal(18,3)")


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of three-decimal values as a double.

    This uses a single division of two integers, so mathematically equal means compare equal.
    """
    return F.try_divide(F.sum(to_thousandths(value)), F.count(value) * 1000)


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ. Rounding can give a constant nonzero variance."""
    return F.min(value) < F.max(value)


def sum_squared_deviations(
    count: Column, value_sum: Column, square_sum: Column
) -> Column:
    """Compute the sum of squared deviations from the mean, given exact sums of values and squares.

    To avoid catastrophic cancellation, the sums are shifted by an approximate mean in decimal
    arithmetic before they are cast to double.
    """
    approx_mean = F.try_divide(value_sum.cast("double"), count).cast("decimal(11,3)")
    shifted_sum = (value_sum - count * approx_mean).cast("decimal(24,3)")
    shifted_square_sum = square_sum - approx_mean * (value_sum + shifted_sum).cast(
        "decimal(24,3)"
    )
    return shifted_square_sum.cast("double") - F.try_divide(
        F.pow(shifted_sum, 2), count
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def round2(value: ColumnOrName) -> Column:
    """Round a decimal to two places, half away from zero."""
    return as_column(value).cast("decimal(18,2)")


def ratio2(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide decimals and round to two places, half away from zero. Return null for a zero divisor.

    Spark's decimal division rounds, and double rounding would turn 0.0049999 into 0.01.
    """
    scaled = integer_divide(
        as_column(numerator) * 1000, F.nullif(as_column(denominator), F.lit(0))
    )
    return round2(from_thousandths(scaled))


def mean2(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of decimals rounded to two places, half away from zero."""
    return ratio2(F.sum(value), F.count(value))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is zero."""
    return F.try_divide(
        (as_column(numerator) * 100).cast("double"),
        as_column(denominator).cast("double"),
    )


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(as_column(value) < 0, 0).otherwise(as_column(value))


def uniform_hash(*values: ColumnOrName, seed: int) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) + 1) / float(
        2**53
    )
