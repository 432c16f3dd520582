"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double half away from zero on its decimal value.

    Spark's ``round`` on a double rounds the shortest decimal form of the
    value with HALF_UP, so 1.005 becomes 1.01 and -2.5 becomes -3.0. The
    ``+ 0.0`` turns a negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), places) + F.lit(0.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing, as a pandas mean would."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
