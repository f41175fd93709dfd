"""Numeric column expressions with the rounding and clamping rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale: 0.545 -> 0.55 and 0.575 -> 0.57 at 2 places.

    This is the rounding of NumPy/pandas on doubles. Spark's ``round`` rounds half up
    and ``bround`` works on the decimal value, and both differ on such inputs.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = F.lit(float(10 ** places))
    return F.rint(c * scale) / scale


def clip(col: Column | str, low: float, high: float) -> Column:
    """Clamp to [low, high]; a null stays null (``least``/``greatest`` would skip it)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(c, F.lit(float(low))), F.lit(float(high))))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """True division that gives null instead of failing when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
