"""Rounding rules: one for ingested values and one for computed results.

Stored measures have two decimal places, so results are computed in whole hundredths. These are
held in doubles, whose sums and half-way quotients are exact up to 2**52, or about two trillion
temperatures per group. Beyond that, doubles only lose precision, whereas an integer or decimal
would overflow and let one extreme reading fail the job for every station. Groups that can reach
this limit, such as network-wide pressures, also use `wide_total` and `wide_mean`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    rint,
    shiftright,
    try_divide,
    try_sum,
    when,
)

_MAX_EXACT_DOUBLE = float(2**52)


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite. Null for null input."""
    return F.abs(value) < float("inf")


def round_measure(value: Column) -> Column:
    """Round the exact binary value to two decimal places, half to even, like Python's ``round``.

    For example, 2.675 gives 2.67 and 0.125 gives 0.12. Scaling by 100 handles nearly every case.
    A product of exactly x.5 may be the result of floating-point rounding, so it falls back to
    slower, exact decimal formatting. NaN and infinities return null.
    """
    scaled = value * 100
    nearest = rint(scaled)
    is_unambiguous = (F.abs(scaled - nearest) < 0.5) & (
        F.abs(scaled) < _MAX_EXACT_DOUBLE
    )
    formatted = call_function("format_number", value, lit("0.00"))
    return when(is_unambiguous, nearest / 100).when(
        is_finite(value), formatted.try_cast("double")
    )


def to_hundredths(value: Column | str) -> Column:
    """Convert a two-decimal value, or a sum or difference of such values, to whole hundredths."""
    return rint((col(value) if isinstance(value, str) else value) * 100)


def snap_to_hundredths(value: Column) -> Column:
    """Remove floating-point error from a sum or difference of two-decimal values."""
    return to_hundredths(value) / 100


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Divide ``total`` hundredths by ``count``, rounding to two decimals, half away from zero."""
    return F.round(try_divide(total, count)) / 100


def exact_mean(value: Column | str) -> Column:
    """Aggregate two-decimal values into a two-decimal mean, e.g. 1.00 and 1.01 give 1.01."""
    return mean_of_hundredths(F.sum(to_hundredths(value)), F.count(value))


def wide_total(value: Column | str) -> Column:
    """Sum one station's values in hundredths, as a decimal that can be re-aggregated exactly.

    Return null if any value is too large to be represented exactly in hundredths.
    """
    total = try_sum(to_hundredths(value).try_cast("long")).cast("decimal(26, 0)")
    return when(F.max(F.abs(to_hundredths(value))) < _MAX_EXACT_DOUBLE, total)


def wide_mean(total: Column | str, count: Column | str) -> Column:
    """Aggregate `wide_total` sums and their counts into an exact mean. Null if any sum is null."""
    grand_total = F.sum(total)
    total_count = F.sum(count)
    rounded = call_function(
        "div", F.abs(grand_total) + shiftright(total_count, 1), total_count
    )
    signed = when(grand_total < 0, -rounded).otherwise(rounded)
    return when(F.count(total) == F.count("*"), signed / 100)
