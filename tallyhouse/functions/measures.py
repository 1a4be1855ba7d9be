"""Exact rates, shares and means.

Ratios are rounded half up (away from zero) exactly once, using Spark's
integral ``div`` on exact integers and decimals, so a result never depends
on floating-point rounding or on an intermediate decimal scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    precision: int,
    multiplier: int = 1,
) -> Column:
    """``round(multiplier * numerator / denominator, scale)``, half away from zero.

    ``numerator`` is an exact integer or decimal and ``denominator`` a
    positive count. The result is ``decimal(precision, scale)``; it is NULL
    when either side is NULL or the denominator is 0.
    """
    num = _col(numerator)
    den = _col(denominator)
    scaled = num * F.lit(multiplier * 10**scale)
    # floor((2|x| + d) / 2d) is |x| / d rounded half up, for d > 0.
    magnitude = F.call_function("div", F.abs(scaled) * 2 + den, den * 2)
    q = F.when(den > 0, F.signum(scaled).cast("long") * magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (q.cast("decimal(20,0)") * unit).cast(f"decimal({precision},{scale})")


def pct(part: Column | str, whole: Column | str, scale: int = 2, precision: int = 5) -> Column:
    """Percentage ``100 * part / whole`` rounded half up."""
    return half_up_ratio(part, whole, scale, precision, multiplier=100)


def safe_mean(total: Column | str, count: Column | str, scale: int, precision: int) -> Column:
    """Mean ``total / count`` rounded half up; NULL when nothing was counted."""
    return half_up_ratio(total, count, scale, precision)


def count_true(flag: Column | str) -> Column:
    """Rows where a boolean flag is true; NULL when every flag is NULL."""
    return F.sum(_col(flag).cast("int")).cast("long")
