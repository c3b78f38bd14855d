"""Exact rounding of ratios, once, with halves away from zero.

Averages and shares are rounded from the exact integer sum and count. Dividing first (in double or in a
6-place decimal) and rounding afterwards can round twice and move a half the wrong way.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = T.DecimalType(38, 0)


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``), exact on 38-digit integers."""
    return F.call_function("div", a, b)


def round_ratio(
    numerator: Column,
    denominator: Column,
    places: int,
    out_type: T.DecimalType,
    numerator_scale: int = 0,
) -> Column:
    """round(numerator / denominator, places), halves away from zero, computed in integers.

    ``numerator`` may carry up to ``numerator_scale`` decimal places (2 for money sums); the
    denominator is a count. Computed as floor((2|n| + d) / 2d) on n scaled to whole units of
    10^-places, with the sign restored. Null when the denominator is zero or null.
    """
    if places < numerator_scale:
        raise ValueError("places must be at least numerator_scale")
    whole = (numerator * F.lit(10**numerator_scale)).cast(_INTEGER)
    num = whole * F.lit(10 ** (places - numerator_scale)).cast(_INTEGER)
    den = denominator.cast(_INTEGER)
    two = F.lit(2).cast(_INTEGER)
    magnitude = _div(two * F.abs(num) + den, two * den).cast(_INTEGER)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    value = signed * F.lit(Decimal(1).scaleb(-places))  # exact: shifts the decimal point
    return F.when(den > 0, value.cast(out_type))


def cents(c: Column) -> Column:
    """A 2-place decimal amount as whole cents."""
    return (c * F.lit(100)).cast(_INTEGER)
