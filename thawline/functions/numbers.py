"""Numeric parsing of raw values and rounding rules for the published statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thawline.series import ICE, NO_DATA_VALUE

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_HALF_TOLERANCE = 1e-6


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``nan``, ``Infinity`` and ``12d``.

    The first branch is a fast path for short plain numbers, which cannot overflow and make up nearly all values.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(_DECIMAL_NUMBER_PATTERN) & is_finite(number), number
    )


def is_ice(text: Column) -> Column:
    return text.eqNullSafe(ICE)


def null_if_sentinel(value: Column) -> Column:
    """Replace the no-data sentinel logged by a failed sensor with null."""
    return F.when(value != NO_DATA_VALUE, value)


def round_whole(value: Column) -> Column:
    """Round half to even. Values within tolerance of a half snap to it, so summation order cannot change the result."""
    nearest_half = F.rint(value * 2) / 2
    snapped = F.when(
        F.abs(value - nearest_half) <= _HALF_TOLERANCE, nearest_half
    ).otherwise(value)
    return F.rint(snapped) + 0.0


def round_micro(value: Column) -> Column:
    """Round to six decimal places to remove floating-point noise before a comparison."""
    return F.when(F.abs(value) < 1e15, F.rint(value * 1e6) / 1e6).otherwise(value)


def positive_log10(value: Column) -> Column:
    return F.when(value > 0, F.log10(value))


def sorted_median(values: Column) -> Column:
    """Return the median of an array sorted in ascending order, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def median_of_five(a: Column, b: Column, c: Column, d: Column, e: Column) -> Column:
    """Return the median of five values. Dropping the min and max of any four reduces it to a median of three."""
    return median_of_three(
        F.greatest(F.least(a, b), F.least(c, d)),
        F.least(F.greatest(a, b), F.greatest(c, d)),
        e,
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def earliest_time_of_max(value: Column, ts: Column) -> Column:
    """Aggregate to the earliest timestamp of the maximum value. ``max_by`` would break ties nondeterministically."""
    return F.min(
        F.when(value.isNotNull(), F.struct((-value).alias("negated"), ts.alias("time")))
    )["time"]
