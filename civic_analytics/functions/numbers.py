"""Exact rounding of means.

A mean of values with few decimals can land exactly on a half (1.255), and a floating-point sum
may then round the wrong way. These helpers keep the arithmetic in integers: values are scaled to
whole numbers, summed as longs, and the rounded quotient is an exact integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_quotient(num: Column, den: Column) -> Column:
    """round(num / den) with halves rounded up, for long ``num`` >= 0 and ``den`` > 0, exactly."""
    whole = F.call_function("div", num, den)
    return whole + F.when((num - whole * den) * 2 >= den, 1).otherwise(0)


def rounded_mean(value: Column, scale: int = 0, places: int = 2) -> Column:
    """Aggregate: mean of non-negative values having at most ``scale`` decimals, rounded half up
    to ``places`` decimals without floating-point error; NULL over no values."""
    ints = F.round(value * (10**scale)).cast("long") if scale else value.cast("long")
    total = F.sum(ints)
    n = F.count(value)
    if places >= scale:
        q = half_up_quotient(total * (10 ** (places - scale)), n)
    else:
        q = half_up_quotient(total, n * (10 ** (scale - places)))
    return F.when(n > 0, q / F.lit(10**places))
