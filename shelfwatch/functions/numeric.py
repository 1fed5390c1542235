"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round the way NumPy does: scale, round half to even, unscale.

    ``rint`` rounds the scaled double to the nearest even integer, which
    reproduces NumPy's result bit for bit where Spark's ``round`` (half up on
    the decimal value) and ``bround`` do not.  Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def text_to_double(text: Column) -> Column:
    """Number from text that reads as a decimal number, else NULL (never NaN)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer floor division that rounds toward minus infinity."""
    d = F.lit(denominator)
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")
