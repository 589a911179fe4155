"""Rounding helpers that match half-to-even reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals.

    Spark's ``round`` rounds half up, so 6.25 becomes 6.3 where a report that
    rounds half to even shows 6.2.  ``rint`` on the scaled value rounds half to
    even in binary floating point.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def exact_sum(col: Column) -> Column:
    """Sum of a bigint column as decimal(38,0): no overflow, no rounding."""
    return F.sum(col.cast("decimal(38,0)"))


def floor_div(total: Column, count: Column) -> Column:
    """``floor(total / count)`` computed exactly in decimal; NULL when count is 0."""
    return F.when(count > 0, F.floor(total.cast("decimal(38,0)") / count).cast("bigint"))
