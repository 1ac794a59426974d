"""Ratios reported as rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded half up; NULL for a NULL or 0 divisor.

    Spark rounds the decimal value of the double, so 0.25 is 0.3 at one place.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100
    return F.when(denominator != 0, F.round(ratio, places))


def mean_of_tenths(values: Column) -> Column:
    """Mean of one-decimal values, rounded half up to one decimal, exactly.

    The values are summed as integer tenths, and the half-up rounding of
    sum / count is done in integers, so the result does not depend on the
    order in which a distributed sum adds the values. NULLs are ignored;
    NULL if there are none. Meant for non-negative values such as percents.
    """
    tenths = F.round(values * 10).cast("long")
    total, n = F.sum(tenths), F.count(tenths)
    return F.when(n > 0, F.floor((total * 2 + n) / (n * 2)) / 10)


def exact(value: Column) -> Column:
    """A double as the decimal number it is written as, so that sums and comparisons hold exactly.

    Six places after the point and 18 digits before it; a greater number gives NULL. Sums and small
    multiples of such numbers still fit Spark's 38 digits without losing places.
    """
    return value.try_cast("decimal(24,6)")
