"""Least-squares slope that avoids precision loss on large integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def least_squares_slope(y: Column, x: Column) -> Column:
    """Aggregate the slope of ``y`` on ``x``, both non-null longs; null if ``x`` is constant.

    Offsets and microsecond timestamps are very large relative to their range, so floating-point
    error can give a flat line a slightly positive slope. The sums are therefore computed as
    decimals and then shifted by the group's minimum values. Only groups that overflow 38 digits
    fall back to floating point.
    """
    decimal_x = x.cast("decimal(19, 0)")
    decimal_y = y.cast("decimal(19, 0)")
    exact_slope = F.try_divide(
        _co_moment(decimal_x, decimal_y), _co_moment(decimal_x, decimal_x)
    )
    return F.coalesce(exact_slope, F.try_divide(F.covar_pop(y, x), F.var_pop(x)))


def _co_moment(a: Column, b: Column) -> Column:
    """Compute the population covariance times the squared row count; null on overflow."""
    multiply = F.try_multiply
    subtract = F.try_subtract
    n = F.count("*")
    shifted_a = F.sum(a) - n * F.min(a)
    shifted_b = F.sum(b) - n * F.min(b)
    shifted_ab = subtract(
        subtract(F.try_sum(a * b), multiply(F.min(a), F.sum(b))),
        multiply(F.min(b), shifted_a),
    )
    return subtract(multiply(n, shifted_ab), multiply(shifted_a, shifted_b)).cast(
        "double"
    )
