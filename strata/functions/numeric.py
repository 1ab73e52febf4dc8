"""Exact decimal arithmetic for percentages and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero, as a double.

    Both sides become DECIMAL(20,0), whose quotient keeps 18 fractional
    digits, so 201 of 20,000 gives exactly 1.005 and rounds to 1.01; only the
    rounded value becomes a double. A zero or NULL denominator gives NULL.
    """
    n = (num.cast("long") * F.lit(factor)).cast("decimal(20,0)")
    q = F.try_divide(n, den.cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")
